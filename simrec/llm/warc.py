"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` plans one partition per archive and
reads record headers first.  Filters on ``record_type`` and ``target_uri`` are
taken over by the source: the payloads of records they exclude are passed over,
never kept or decoded, and ``option("payload", "false")`` does so for all.  Writing
with the same format makes one archive per task.

Records are gzip members of their own, as usual for ``.warc.gz`` files.  Paths
may be anything ``pyarrow.fs`` opens; on a cluster they must be shared.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, InputPartition, WriterCommitMessage

from simrec.session import cut_lineage

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")

#: Column names and the headers that hold them.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length"}

#: What stands around a column's value in its header: record ids are URIs, digests name their algorithm.
AROUND = {"record_id": ("<urn:record:", ">"), "refers_to": ("<urn:record:", ">"), "payload_digest": ("sha256:", "")}

#: Begins the id of a record whose own is null.
NO_ID = "<urn:record-without-id:"

#: Says that a revisited payload is the same by its digest.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Archives are read in pieces of so many bytes.
PIECE = 1 << 20


def opened(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def header_value(column: str, value: str) -> str:
    """A column's value on one header line; characters that would end it are percent-encoded."""
    before, after = AROUND.get(column, ("", ""))
    return before + value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A") + after


def original_value(column: str, value: str) -> str:
    before, after = AROUND.get(column, ("", ""))
    if value.startswith(before) and value.endswith(after):
        value = value[len(before):len(value) - len(after)]
    return value.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def record_bytes(row) -> bytes:
    """One record as a gzip member."""
    payload = bytes(row["payload"] or b"")
    lines = ["WARC/1.1", f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"]
    for column, header in HEADERS.items():
        if row[column] is not None:
            lines.append(f"{header}: {header_value(column, str(row[column]))}")
    if row["record_id"] is None:  # every record needs an id; this one reads as null again
        lines.append(f"WARC-Record-ID: {NO_ID}{uuid.uuid4()}>")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {PROFILE}")
    lines.append(f"Content-Length: {len(payload)}")
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    raw = "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"
    return packer.compress(raw) + packer.flush()


def read_records(file, wanted, payloads: bool) -> Iterator[tuple]:
    """Records of an open archive whose headers ``wanted`` accepts.

    A record is unpacked up to the end of its headers; its payload only if asked for.
    """
    rest = b""
    while True:
        rest = rest or file.read(PIECE)
        if not rest:
            return
        unpacker, parts, size, head, body = zlib.decompressobj(31), [], 0, None, 0
        while not unpacker.eof:
            if not rest:
                rest = file.read(PIECE)
                if not rest:
                    raise ValueError("the archive ends within a record")
            piece = unpacker.decompress(rest, 0 if head else 4096)
            rest = unpacker.unconsumed_tail or unpacker.unused_data
            if head is None or head[0]:
                parts.append(piece)
                size += len(piece)
            if head is None:
                raw = b"".join(parts)
                end = raw.find(b"\r\n\r\n")
                if end >= 0:
                    lines = (line.partition(":") for line in raw[:end].decode().split("\r\n")[1:])
                    fields = {name.strip().lower(): value.strip(" \t") for name, _, value in lines}
                    values = {c: original_value(c, fields[h.lower()]) if h.lower() in fields else None for c, h in HEADERS.items()}
                    if (values["record_id"] or "").startswith(NO_ID):
                        values["record_id"] = None
                    accepted = wanted(values)
                    head, body = (accepted and payloads, accepted, values, int(fields["content-length"])), end + 4
                    parts = [raw]
        if head and head[1]:
            content = b"".join(parts)[body:body + head[3]] if head[0] else None
            values = head[2]
            size_said = values["payload_bytes"]
            yield (values["record_id"], values["record_type"], values["target_uri"], values["refers_to"],
                   values["payload_digest"], int(size_said) if size_said is not None else None, content)


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.payloads = options.get("payload", "true").lower() == "true"
        self.equal: list[tuple[str, str]] = []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, EqualTo) and f.attribute in (("record_type",), ("target_uri",)):
                self.equal.append((f.attribute[0], f.value))
            else:
                yield f

    def partitions(self) -> list[Archive]:
        fs, path = opened(self.path)
        found = fs.get_file_info(pafs.FileSelector(path, recursive=False))
        return [Archive(f.path) for f in found if f.base_name.endswith(".warc.gz")] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[tuple]:
        if not partition.path:
            return
        fs, _ = opened(self.path)
        with fs.open_input_stream(partition.path, compression=None) as file:
            yield from read_records(file, lambda v: all(v[c] == x for c, x in self.equal), self.payloads)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceWriter):
    """Each task writes a file under a name of its own, which counts once the job commits it."""

    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, rows) -> Written:
        fs, folder = opened(self.path)
        fs.create_dir(folder, recursive=True)
        path = f"{folder}/{uuid.uuid4().hex}.part"
        with fs.open_output_stream(path, compression=None) as file:
            for row in rows:
                file.write(record_bytes(row))
        return Written(path)

    def commit(self, messages) -> None:
        fs, _ = opened(self.path)
        for i, message in enumerate(m for m in messages if m):
            fs.move(message.path, f"{message.path.rsplit('/', 1)[0]}/{i:06d}-{uuid.uuid4().hex[:8]}.warc.gz")

    def abort(self, messages) -> None:
        fs, _ = opened(self.path)
        for message in messages:
            if message:
                fs.delete_file(message.path)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let it take filters over."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def as_records(pages: DataFrame, page_id: str, uri: str, content: str, least_bytes: int = 100) -> DataFrame:
    """Pages as WARC records; pages with equal payloads of ``least_bytes`` or more revisit the one with the smallest id.

    A null content is an empty payload.  Rows with a null id keep a null record
    id and are never revisited.
    """
    payload = F.encode(F.coalesce(F.col(content), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).alias("_id"), F.col(uri).alias("target_uri"), payload.alias("_payload"))
    rows = rows.withColumn("payload_digest", F.sha2("_payload", 256)).withColumn("payload_bytes", F.octet_length("_payload").cast("long"))
    # Only digests that occur again are looked up, so the payloads themselves need not be grouped.
    digests = cut_lineage(rows.select("_id", "payload_digest", "payload_bytes"))
    first = (digests.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    # Found from ids and digests alone; the payloads then join by id, so that a common page doesn't gather in one task.
    revisits = (digests.where(F.col("payload_bytes") >= least_bytes).select("_id", "payload_digest").join(first, "payload_digest")
                .where(F.col("_first") != F.col("_id")).distinct())
    again = F.col("_first").isNotNull()
    return rows.join(revisits, ["_id", "payload_digest"], "left").select(
        F.col("_id").cast("string").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(again, F.col("_first").cast("string")).alias("refers_to"), "payload_digest", "payload_bytes",
        F.when(~again, F.col("_payload")).alias("payload"))
