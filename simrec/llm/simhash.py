"""Near-duplicate documents by SimHash, searched with the pigeonring principle.

Put the 64 bits of a fingerprint on a ring of four segments.  If two
fingerprints differ in at most three bits, some segment starts a chain whose
running differences stay within their proportional share: none in the first
segment, one in the first two.  So a pair is only compared if it agrees on one
whole segment and on the next but for one bit, 31 bits in all, instead of the
16 bits of the plain pigeonhole argument.  That keeps groups of unrelated
fingerprints small however many there are.

Equal fingerprints are one node.  Within a group of candidates only links that
join two so far unconnected parts are kept, so copies never turn into all their
pairs, and groups of any size are compared in blocks over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.llm.texts import slices, small_batches
from simrec.operators.graph import component_labels
from simrec.session import cut_lineage

SEGMENTS, SEGMENT_BITS = 4, 16
MAX_DISTANCE = 3

#: A group of candidates is compared in blocks of about this many fingerprints.
BLOCK = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles; 0 without words."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((digest(b" ".join(words[i:i + shingle]), 42) for i in range(n)), dtype=np.uint64, count=n)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """The columns of ``docs`` but for the text, and its ``fingerprint`` as a signed long.

    Words are what ASCII white space separates, with A-Z lowered.  A null text
    counts as empty; texts without words share fingerprint 0.
    """
    kept = [f for f in docs.schema if f.name != text]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["fingerprint long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(kept))
            for start, end in slices(column):
                texts = column.slice(start, end - start).cast(pa.large_binary()).to_pylist()
                found = np.array([fingerprint(t or b"", shingle) for t in texts], dtype=np.uint64)
                out = [c.slice(start, end - start) for c in batch.columns[:len(kept)]]
                yield pa.RecordBatch.from_arrays([*out, pa.array(found.view(np.int64))], names=[*(f.name for f in kept), "fingerprint"])

    return docs.select(*[f.name for f in kept], text).mapInArrow(run, schema)


def similar_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links that connect all distinct ``fingerprint`` values at most three bits apart.

    Returns ``a, b`` with a link for every pair needed to join what belongs
    together; a pair already joined by others within its group may be left out.
    """
    full = F.col("fingerprint")
    keys = []
    for first in range(SEGMENTS):
        # Turn the ring so that the chain starts at the lowest bit.
        turned = full if first == 0 else (
            F.shiftrightunsigned(full, first * SEGMENT_BITS).bitwiseOR(F.shiftleft(full, 64 - first * SEGMENT_BITS)))
        chain = turned.bitwiseAND(F.lit((1 << 2 * SEGMENT_BITS) - 1))
        for bit in range(SEGMENT_BITS, 2 * SEGMENT_BITS):
            # Blanking one bit of the second segment lets it differ there.
            blank = chain.bitwiseAND(F.lit(((1 << 2 * SEGMENT_BITS) - 1) ^ (1 << bit)))
            keys.append(blank + F.lit((first * SEGMENT_BITS + bit) << 2 * SEGMENT_BITS))
    # Each fingerprint becomes 64 rows, so the few bytes read here deserve many tasks.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = fingerprints.repartition(tasks).select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = probes.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
    # Groups of two need no further look; only larger ones gather their members.
    few = sizes.where("n = 2").select(F.col("lo").alias("a"), F.col("hi").alias("b"))
    near = few.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    many = sizes.where("n > 2").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Spark takes the exploded rows for as few bytes as the fingerprints they come from, so without the hint it may broadcast them.
    members = (probes.hint("merge").join(many, "key").withColumn("own", block).withColumn("other", other)
               .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint"))
    # Sorted by group, so that one task handles many small groups without a call for each.
    links = members.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(_forests, "a long, b long")
    return near.unionByName(links).distinct()


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows with equal ``key, i, j``, which come one after the other."""
    rest = np.zeros((4, 0), dtype=np.int64)
    for batch in batches:
        rows = np.concatenate((rest, [c.to_numpy().astype(np.int64) for c in batch.columns]), axis=1)
        if not rows.shape[1]:
            continue
        starts = _starts(rows)
        rest = rows[:, starts[-1]:]  # the last group may go on in the next batch
        yield _links(rows[3, :starts[-1]], starts[:-1])
    yield _links(rest[3], _starts(rest))


def _starts(rows: np.ndarray) -> np.ndarray:
    new = np.ones(rows.shape[1], dtype=bool)
    new[1:] = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
    return np.flatnonzero(new)


def _links(values: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    links: set[tuple[int, int]] = set()
    for group in np.split(values, starts[1:]):
        links.update(_forest(group))
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _forest(group: np.ndarray) -> list[tuple[int, int]]:
    """Links of at most three bits that connect the group's fingerprints, without circles."""
    waiting, links = np.unique(group), []
    while len(waiting):
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            at = front.pop()
            near = np.bitwise_count((waiting ^ at).view(np.uint64)) <= MAX_DISTANCE
            found, waiting = waiting[near], waiting[~near]
            front.extend(found)
            links.extend((int(min(at, x)), int(max(at, x))) for x in found)
    return links


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Documents are linked when their fingerprints differ in at most three bits;
    components follow links of links.  Rows with a null id get a component too,
    whose id is null if no linked row has one; repeated ids keep a row each.
    An empty table gives an empty result.
    """
    small_batches(docs)
    marked = cut_lineage(with_fingerprints(docs.select(doc_id, text), text, shingle))
    nodes = marked.groupBy("fingerprint").agg(F.min(doc_id).alias("_least"))
    links = cut_lineage(similar_fingerprints(nodes.select("fingerprint")))
    parts = component_labels(links.select(F.col("a").alias("item_key"), F.col("b").alias("neighbour_key")))
    linked = parts.select(F.col("item_key").alias("fingerprint"), F.col("component").alias("_part"))
    # Only linked fingerprints are regrouped; the others are their own component.
    # All sides grow with the documents, so none is gathered for a broadcast.
    joined = nodes.join(linked.hint("merge"), "fingerprint", "left")
    least = joined.where("_part is not null").groupBy("_part").agg(F.min("_least").alias("_first"))
    classes = joined.join(least.hint("merge"), "_part", "left").select("fingerprint", F.coalesce("_first", "_least").alias("component_id"))
    return marked.join(classes.hint("merge"), "fingerprint").select(doc_id, "fingerprint", "component_id")
