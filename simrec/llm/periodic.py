"""Runs of words that repeat with a period, such as looping generator output.

A run is a stretch of words in which words ``period`` apart are equal, at least
``shortest`` words and two periods long, and which no neighbouring word extends.

Most text has no run and is sorted out by frequency.  Every word of a run lies
in a passage of ``shortest / 2`` words that occurs again in the run.  A word
whose passages are too rare within the current segment therefore splits it,
which makes other passages rarer in the pieces, and so on until nothing changes.

The segments that survive are scanned lag by lag.  At lag ``p`` a run has ``p``
or more matches in a row, one of which is at a multiple of ``p`` words from the
segment's start, so only these places are tried.  From each match the stretch of
equal words is measured in both directions by doubling steps.  A segment of n
words costs about n log n tries, whatever it holds.

All texts of a slice are handled in the same array operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from simrec.llm.texts import mixed, slices, small_batches

#: A run has at least this many words.
SHORTEST = 12

#: Places tried at once, which bounds a task's memory.
MOST_TRIED = 1 << 20

_ODD = 0x9E3779B97F4A7C15

RUNS = "array<struct<start:long,length:long,period:long>>"


def _ranked(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs, from 0."""
    return np.unique(first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1]


def _often(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each pair of numbers occurs more than once.

    Pairs are counted in hashed cells, so a rare one may pass as frequent now and then but not the reverse.
    """
    cells = 1 << (8 * len(first) + 1).bit_length()
    with np.errstate(over="ignore"):
        cell = mixed(first.astype(np.uint64) * np.uint64(_ODD) + second.astype(np.uint64)) & np.uint64(cells - 1)
    cell = cell.astype(np.int64)
    return np.bincount(cell, minlength=cells)[cell] > 1


def _in_passages(words: np.ndarray, segment: np.ndarray, size: int) -> np.ndarray:
    """Whether each word lies in a passage of ``size`` words that occurs more than once in its segment."""
    n = max(len(words) - size + 1, 0)
    inside = np.flatnonzero(segment[:n] == segment[len(words) - n:])
    passage = np.zeros(len(inside), np.uint64)
    with np.errstate(over="ignore"):
        for step in range(size):
            passage = passage * np.uint64(_ODD) + words[inside + step].astype(np.uint64) + np.uint64(1)
    often = inside[_often(segment[inside], passage)]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[often] += 1
    edges[often + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def surviving(words: np.ndarray, segment: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray]:
    """Places and segments of the words that frequency alone cannot rule out.

    ``words`` holds a number for each word, ``segment`` the number of its text, ascending.
    """
    place = np.arange(len(words))
    while len(place):
        # Single words are counted first: that is cheap and rules out most passages.
        keep = _often(segment, words[place])
        if keep.all():
            keep = _in_passages(words[place], segment, shortest // 2)
            if keep.all():
                break
        place, segment = place[keep], segment[keep]
        # Words that were not neighbours are now in different segments; short segments hold no run.
        cut = np.ones(len(place), np.int64)
        cut[1:] = (place[1:] != place[:-1] + 1) | (segment[1:] != segment[:-1])
        segment = np.cumsum(cut) - 1
        long = np.bincount(segment, minlength=1)[segment] >= shortest
        place, segment = place[long], segment[long]
    return place, segment


class _Stretches:
    """How far the words from two places on (or back) are equal."""

    def __init__(self, words: np.ndarray, segment: np.ndarray):
        # Between segments stands a word of its own, so no stretch crosses.
        self.levels = [words]
        longest = int(np.bincount(segment).max(initial=1))
        while 1 << len(self.levels) <= longest:
            step = 1 << (len(self.levels) - 1)
            last = self.levels[-1]
            self.levels.append(_ranked(last, np.append(last[step:], np.zeros(min(step, len(last)), last.dtype))))

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` (the later one) on."""
        n, size = np.zeros(len(a), np.int64), len(self.levels[0])
        for k in range(len(self.levels) - 1, -1, -1):
            step, level = 1 << k, self.levels[k]
            same = (b + n + step <= size)
            same &= level[np.minimum(a + n, size - 1)] == level[np.minimum(b + n, size - 1)]
            n += same * step
        return n

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words up to and with ``a`` (the earlier one) and ``b``."""
        n = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            step, level = 1 << k, self.levels[k]
            same = a - n - step + 1 >= 0
            same &= level[np.maximum(a - n - step + 1, 0)] == level[np.maximum(b - n - step + 1, 0)]
            n += same * step
        return n


def _tries(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a place and a lag: for each segment and lag, the places at multiples of the lag."""
    lags = sizes // 2
    which = np.repeat(np.arange(len(sizes)), lags)
    lag = 1 + np.arange(len(which)) - np.repeat(np.cumsum(lags) - lags, lags)
    n = (sizes[which] - 1) // lag
    upto = np.cumsum(n)
    first = 0
    while first < len(n):
        last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + MOST_TRIED)))
        part = slice(first, last)
        step = np.arange(int(n[part].sum())) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
        each = np.repeat(lag[part], n[part])
        yield np.repeat(starts[which[part]], n[part]) + step * each, each
        first = last


def find_runs(words: np.ndarray, text_of: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Rows of start, length and period of all runs, by start and period.

    ``words`` holds a number for each word of one or more texts, ``text_of``
    the ascending number of its text.
    """
    place, segment = surviving(words, text_of, shortest)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    new = np.concatenate(([True], segment[1:] != segment[:-1]))
    # Put a unique word in front of each segment.
    at = np.arange(len(place)) + np.cumsum(new)
    spaced = np.zeros(len(place) + int(new.sum()), np.int64)
    spaced[at] = words[place]
    gaps = at[new] - 1
    spaced[gaps] = int(words.max()) + 1 + np.arange(len(gaps))
    origin = np.zeros(len(spaced), np.int64)
    origin[at] = place
    sizes = np.diff(np.append(gaps, len(spaced))) - 1
    stretches, runs = _Stretches(spaced, segment), []
    for a, lag in _tries(gaps + 1, sizes):
        hit = spaced[a] == spaced[a + lag]
        a, lag = a[hit], lag[hit]
        b = a + lag
        start = a - stretches.back(a, b) + 1
        length = b + stretches.ahead(a, b) - start
        good = length >= np.maximum(shortest, 2 * lag)
        runs.append(np.unique(np.column_stack([origin[start[good]], length[good], lag[good]]), axis=0))
    runs = np.concatenate(runs)
    # The same stretch also matches at multiples of its period; the smallest lag is the period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _looped(runs: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` words only repeats the first period of some run."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def collapse_runs(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, digest: bool = False) -> DataFrame:
    """The columns of ``docs`` but for the text, with the text's ``runs`` and its ``collapsed`` form.

    Words are what ASCII white space separates.  ``runs`` lists start (word
    number from 0), length and smallest period of each run, by start and period.
    The collapsed text keeps one period of every run, its words joined by one
    space; with ``digest`` it is given as ``collapsed_sha256`` only.

    Null and empty texts have no runs and collapse to the empty text.  Other
    columns pass as they are, nulls and repeated rows included; columns named
    like the new ones are replaced.
    """
    small_batches(docs)
    last = "collapsed_sha256" if digest else "collapsed"
    kept = [f for f in docs.schema if f.name not in (text, "runs", last)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"runs {RUNS}", f"{last} string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept))
            for start, end in slices(texts):
                runs, collapsed = _collapsed(texts.slice(start, end - start), shortest)
                if digest:
                    collapsed = pa.array([hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in collapsed], pa.string())
                out = [c.slice(start, end - start) for c in batch.columns[:len(kept)]]
                yield pa.RecordBatch.from_arrays([*out, runs, collapsed], names=[*(f.name for f in kept), "runs", last])

    return docs.select(*[f"`{f.name}`" for f in kept], text).mapInArrow(run, schema)


def _collapsed(texts: pa.Array, shortest: int) -> tuple[pa.Array, pa.Array]:
    """The runs and the collapsed form of each text."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words, text_of = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(words, "")  # white space at either end leaves an empty piece
    words, text_of = words.filter(real), text_of[real.to_numpy(zero_copy_only=False)]
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = find_runs(ids, text_of, shortest)
    keep = ~_looped(runs, len(ids))
    n_kept = np.bincount(text_of[keep], minlength=len(texts))
    kept = pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(n_kept))), words.filter(pa.array(keep)))
    first = np.searchsorted(text_of, np.arange(len(texts)))
    run_of = text_of[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
    starts = runs[:, 0] - first[run_of]
    rows = pa.StructArray.from_arrays([pa.array(c) for c in (starts, runs[:, 1], runs[:, 2])], names=["start", "length", "period"])
    offsets = np.searchsorted(run_of, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, rows), pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())
