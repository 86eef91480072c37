"""Words of a text, as column expressions and as arrays inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: every ASCII character that is no letter or digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Texts are handled in slices of about this many bytes to bound a task's memory.
SLICE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def filled(text: str | Column) -> Column:
    """The text, a null one being empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The lower-case words of a text, in order; none for an empty text."""
    return F.filter(F.split(F.lower(text), SEPARATORS), lambda w: w != "")


def table(spark, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_batches(df: DataFrame, rows: int = 1000) -> None:
    """Let Python tasks of the session get whole texts in small batches, which bounds their memory."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut an array of texts into row ranges of about ``most`` bytes, one row at least."""
    sizes = np.cumsum(np.array(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield start, end
        start = end


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash all words of many texts at once: 64-bit hashes and the text each one is from.

    Words are runs of ASCII letters, digits and non-ASCII bytes, A-Z lowered.
    One pass over the joined bytes gives every word's polynomial hash from
    running sums, so no word ever becomes a Python object.
    """
    joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    code = _WORD_BYTES[joined]
    inside = code > 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    with np.errstate(over="ignore"):
        powers = np.multiply.accumulate(np.full(len(joined), _MULTIPLIER, dtype=np.uint64))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(code.astype(np.uint64) * powers, dtype=np.uint64)))
        # Dividing by the first letter's power makes the hash independent of the place.
        inverse = np.multiply.accumulate(np.full(len(joined), _INVERSE, dtype=np.uint64))
        hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    return hashes, np.searchsorted(np.cumsum(lengths), starts, side="right")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (the SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _word_bytes() -> np.ndarray:
    codes = np.zeros(256, dtype=np.uint8)
    for b in range(256):
        if chr(b).isascii() and chr(b).isalnum() or b >= 128:
            codes[b] = ord(chr(b).lower()) if b < 128 else b
    return codes


_WORD_BYTES = _word_bytes()
