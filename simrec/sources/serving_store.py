"""The serving table of neighbour lists, stored as versioned Parquet.

Each overwrite writes a complete new version folder; readers always pick the
newest version whose write committed (Spark leaves ``_SUCCESS`` behind on
commit), so a reader never sees a half-written table and a failed publish
leaves the previous version in service.  ``append`` writes a new version with
the current rows and the added ones.  A JDBC table can stand in for the folder through
:func:`write_jdbc` / :func:`read_jdbc`.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; an existing one is an error."""
    fs, hpath = file_system(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def folder_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that begin with ``prefix``, in order."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    found = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(name for name in found if name.startswith(prefix))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under ``root``, oldest first."""
    root = root.rstrip("/")
    versions = [f"{root}/{name}" for name in folder_names(spark, root, _PREFIX)]
    return [v for v in versions if _exists(spark, f"{v}/_SUCCESS")]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def new_version_path(root: str) -> str:
    """A fresh version folder name that sorts after every earlier one."""
    return f"{root.rstrip('/')}/{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, mode: str = "overwrite") -> str:
    """Write ``df`` as the serving table under ``root``; returns the version path.

    ``overwrite`` writes a new version that replaces the old one for readers
    once complete; ``append`` keeps the current rows in the new version.
    """
    spark = df.sparkSession
    if mode == "append":
        target = current_version(spark, root)
        if target is not None:
            df = spark.read.parquet(target).unionByName(df)
    elif mode != "overwrite":
        raise ValueError(f"unknown publish mode {mode!r}")
    target = new_version_path(root)
    df.write.mode("errorifexists").parquet(target)
    return target


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest committed version of the table under ``root``."""
    target = current_version(spark, root)
    if target is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(target)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, batch_size: int = 1000,
               num_partitions: int | None = None) -> None:
    """Write lists to a JDBC table with batched inserts from the executors.

    ``overwrite`` truncates and refills the table, which readers can observe
    half-filled; the versioned folder is the atomic alternative.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if num_partitions:
        props.setdefault("numPartitions", str(num_partitions))
    if mode == "overwrite":
        props.setdefault("truncate", "true")
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read a JDBC table, in parallel when ``predicates`` split it."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
