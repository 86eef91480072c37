"""A table kept in parts, such as days or hash ranges, that are replaced one by one.

Each write puts the new parts into a folder of their own and then publishes a
new manifest, a small file that names the current folder of every part.
Readers follow the newest complete manifest: they see all parts of a write or
none, and they open only the folders of the parts they ask for.  Folders that
are no longer named stay until the store's own retention removes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.sources import serving_store

class PartTable:
    """The table under ``root`` with columns ``schema`` (DDL), split by the column ``key``.

    Parts are named by the text of their key: ``2026-11-02`` for a date.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self._known: tuple[str | None, dict[str, str | None]] = (None, {})

    def folders(self) -> dict[str, str | None]:
        """Each part's current folder under ``root``; None for a part without rows."""
        path = serving_store.current_version(self.spark, f"{self.root}/manifest")
        if path != self._known[0]:  # a manifest never changes
            self._known = (path, json.loads(serving_store.read_text(self.spark, f"{path}/parts.json")))
        return dict(self._known[1])

    def replace(self, rows: DataFrame, parts: Iterable[str] | None = None, gather: bool = True) -> None:
        """Put ``rows`` in place of the parts they belong to, and of all ``parts``, which may be left empty.

        With ``gather`` a part's rows are brought together first, so that each
        part gets few files; adaptive execution splits large parts again.
        """
        written = serving_store.new_version_path(f"{self.root}/data")
        rows = rows.hint("rebalance", F.col(self.key)) if gather else rows
        rows.write.partitionBy(self.key).parquet(written)
        names = serving_store.folder_names(self.spark, written, f"{self.key}=")
        version = written.rsplit("/", 1)[1]
        current = self.folders() | dict.fromkeys(map(str, parts or []))
        current |= {name.split("=", 1)[1]: f"data/{version}/{name}" for name in names}
        manifest = serving_store.new_version_path(f"{self.root}/manifest")
        serving_store.write_text(self.spark, f"{manifest}/parts.json", json.dumps(current, indent=0, sort_keys=True))
        serving_store.write_text(self.spark, f"{manifest}/_SUCCESS", "")

    def read(self, wanted: Callable[[str], bool] = lambda part: True) -> DataFrame:
        """The rows of all parts whose name is ``wanted``; other parts are not opened."""
        paths = [f"{self.root}/{folder}" for part, folder in self.folders().items() if folder and wanted(part)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        names = self.spark.createDataFrame([], self.schema).columns
        return self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(*paths).select(*names)
