"""Toxicity scores from class-conditional Kneser-Ney language models.

One model is learnt from toxic and one from ordinary texts.  Each takes a
discount off every count and hands it to one backoff distribution that both
classes share: how many different words each word follows in the whole corpus.
Expressions too rare to tell the classes apart thus count alike for both.

A text is judged by the difference of its two log-likelihoods per word, over
the whole text and over its most telling passages, since a few words can make a
long text toxic.  A logistic regression on labelled texts that the models have
not seen turns these figures into a probability.

Words and pairs of words stand for themselves as 64-bit hashes.  Pairs are
counted over all texts, in buckets that any number of tasks can share.  Tasks
that judge texts get only the words that tell the classes apart.  These occur
in the labelled sample, whose size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.llm.learning import fit_logistic
from simrec.llm.texts import mixed, slices, small_batches, word_hashes
from simrec.session import cut_lineage

#: Taken off the number of texts that hold a word; words in no more texts of a class say nothing about it.
DISCOUNT = 3.0

#: Lengths of the passages that are compared besides the whole text.
PASSAGES = (1, 4)

#: At most so many labelled texts teach the classes; the shared backoff counts come from all texts.
MOST_LABELLED = 200_000

#: Pairs of words are dealt into this many buckets for each part of the input, so that a bucket's size does not grow.
BUCKETS_A_PART = 16

#: A task passes its pairs on when it holds so many.
MOST_HELD = 1_500_000


def places(hashes: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Each word's place among the sorted ``telling`` words; their number stands for any other word."""
    if not len(telling):
        return np.zeros(len(hashes), np.int32)
    at = np.searchsorted(telling, hashes)
    return np.where(telling[np.minimum(at, len(telling) - 1)] == hashes, at, len(telling)).astype(np.int32)


def _distinct(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different rows of two columns: a hash, and the place of a pair's second word."""
    keys, place = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.lexsort((place, keys))
    keys, place = keys[order], place[order]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (place[1:] != place[:-1])))
    return keys[new], place[new]


def _merged(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of many parts, of which only a few are held at once."""
    held, n, most = [], 0, MOST_HELD
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= most:
            held = [_distinct(held)]
            n = len(held[0][0])
            most = max(MOST_HELD, 2 * n)
    return _distinct(held)


def _packed(keys: np.ndarray, place: np.ndarray, bits: int) -> pa.RecordBatch:
    """A row for each bucket: gaps between its sorted hashes, and places, byte by byte so that they compress well."""
    shift = np.uint64(64 - bits)
    bucket = (keys >> shift).astype(np.int32)
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    gaps = np.diff(keys, prepend=np.uint64(0))
    gaps[starts] = keys[starts]
    ends = [*starts[1:].tolist(), len(keys)]
    bytes_of = np.concatenate([gaps.view(np.uint8).reshape(-1, 8), place.view(np.uint8).reshape(-1, 4)], axis=1)
    codec = pa.Codec("zstd")
    coded = [codec.compress(bytes_of[a:b].T.tobytes(), asbytes=True) for a, b in zip(starts.tolist(), ends, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pa.array(ends - starts, pa.int32()), pa.array(coded, pa.binary())],
                                      names=["bucket", "n", "coded"])


def _unpacked(n: int, coded: bytes) -> tuple[np.ndarray, np.ndarray]:
    bytes_of = np.frombuffer(pa.Codec("zstd").decompress(coded, 12 * n, asbytes=True), np.uint8).reshape(12, n).T
    gaps, place = (np.ascontiguousarray(b) for b in (bytes_of[:, :8], bytes_of[:, 8:]))
    return np.cumsum(gaps.view(np.uint64).ravel(), dtype=np.uint64), place.view(np.int32).ravel()


def words_before(texts: DataFrame, telling: np.ndarray) -> np.ndarray:
    """How many different words stand before each telling word, and last before all other words together.

    The start of a text counts as a word.  ``texts`` has one column.
    """
    bits = max(6, (BUCKETS_A_PART * texts.rdd.getNumPartitions()).bit_length())

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for _, part in _texts(batches):
            word, text_of = word_hashes(part)
            if not len(word):
                continue
            before = np.zeros_like(word)
            before[1:] = np.where(text_of[1:] == text_of[:-1], word[:-1], np.uint64(0))
            place, before = places(word, telling), mixed(before)
            # A telling word is known by its place, so the word before it is enough and repeats, which packs well.
            held.append(_distinct([(np.where(place < len(telling), before, before + word), place)]))
            n += len(held[-1][0])
            if n >= MOST_HELD:
                yield _packed(*_distinct(held), bits)
                held, n = [], 0
        if held:
            yield _packed(*_distinct(held), bits)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(telling) + 1, np.int64)
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for _, same in groupby(rows, lambda row: row[0]):
            np.add.at(counts, _merged(_unpacked(n, coded) for _, n, coded in same)[1], 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["place", "n"])

    pairs = texts.mapInArrow(pair, "bucket int, n int, coded binary").repartition("bucket").sortWithinPartitions("bucket")
    found = pairs.mapInArrow(tally, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(telling) + 1, np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many ordinary and toxic texts hold each word; the label is the first column."""
    for part, texts in _texts(batches):
        word, text_of = word_hashes(texts)
        known, place = np.unique(word, return_inverse=True)
        once = np.unique(text_of * max(len(known), 1) + place)
        toxic = part.column(0).to_numpy()[once // max(len(known), 1)] == 1
        counts = [np.bincount(once[own] % max(len(known), 1), minlength=len(known)) for own in (~toxic, toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), *map(pa.array, counts)], names=["word", "ordinary", "toxic"])


def log_ratios(held: np.ndarray, totals: np.ndarray, discounted: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each telling word the log of its probability in toxic texts over that in ordinary ones, and 0 for other words.

    ``held`` has a row for ordinary and one for toxic texts; ``totals`` and
    ``discounted`` are each class's sums over all words, ``before`` is from
    ``words_before``.
    """
    totals = np.maximum(totals, 1)
    # Both classes back off with one weight, else words unknown to both would favour the class with fewer texts.
    weight = max((discounted / totals).mean(), 1e-6)
    chances = (held - np.minimum(held, DISCOUNT)) / totals[:, None] + weight * before[:-1] / max(before.sum(), 1)
    return np.append(np.log(chances[1] / chances[0]), 0).astype(np.float32)


def figures(texts: list[bytes], telling: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Per text: the log-likelihood difference per word of the whole text and of its most toxic passages; 0 without words."""
    word, text_of = word_hashes(texts)
    said = ratios[places(word, telling)].astype(np.float64)
    n = np.bincount(text_of, minlength=len(texts))
    out = [np.bincount(text_of, said, minlength=len(texts)) / np.maximum(n, 1)]
    sums, first = np.concatenate(([0], np.cumsum(said))), (np.cumsum(n) - n)[text_of]
    at = np.arange(len(word))
    for length in PASSAGES:
        most = np.full(len(texts), -np.inf)
        np.maximum.at(most, text_of, (sums[at + 1] - sums[np.maximum(at + 1 - length, first)]) / length)
        out.append(np.where(n > 0, most, 0))
    return np.column_stack(out)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of each batch with their texts, which are the last column."""
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        for start, end in slices(column):
            part = column.slice(start, end - start).cast(pa.large_binary()).fill_null(b"")
            yield batch.slice(start, end - start), part.to_pylist()


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", most_labelled: int = MOST_LABELLED) -> DataFrame:
    """The columns of ``docs`` and ``toxicity``, the probability that a text is toxic.

    Only ``labels`` teaches the classes (by ``doc_id``, 1 or 0; other labels
    and repeated ids beyond the first are left out); at most ``most_labelled``
    of its rows are used, picked by a hash.  A quarter of them calibrates the
    score.  Null and empty texts get a score like any other, rows with a null
    id too.  Unless both classes have labelled texts every score is 0.
    A column named ``toxicity`` is replaced.
    """
    small_batches(docs)
    docs = docs.drop("toxicity")
    known = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("int").alias("_label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(most_labelled)
             .withColumn("_check", F.pmod(F.xxhash64("_id", F.lit("check")), F.lit(4)) == 0))
    known = cut_lineage(known)
    # The sample's size is bounded by most_labelled, so it may go to every task.
    taught = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
              .join(F.broadcast(known.where("not _check")), "_id").select("_label", "_text"))
    held = cut_lineage(taught.mapInArrow(_holders, "word long, ordinary long, toxic long")
                       .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    classes = ("ordinary", "toxic")
    sums = held.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in classes],
                    *[F.coalesce(F.sum(F.least(c, F.lit(DISCOUNT))), F.lit(0)) for c in classes]).first()
    # Other words lose all their counts to the discount, so they are as likely in either class.
    known_words = held.where(F.greatest(*classes) > DISCOUNT).toArrow()
    telling = known_words["word"].to_numpy().view(np.uint64)
    order = np.argsort(telling)
    telling = telling[order]
    ratios = log_ratios(np.stack([known_words[c].to_numpy()[order] for c in classes]).astype(float),
                        np.array(sums[:2], float), np.array(sums[2:], float), words_before(docs.select(text), telling))
    names = [f"_f{i}" for i in range(1 + len(PASSAGES))]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _texts(batches):
            found = figures(texts, telling, ratios)
            yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(c) for c in found.T]], names=[*part.schema.names, *names])

    kept = [c for c in docs.columns if c != text]
    ordered = docs.select(*kept, text)
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema] + [f"{n} double" for n in names])
    judged = ordered.mapInArrow(judge, fields)
    trial = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
             .join(F.broadcast(known.where("_check")), "_id").select("_label", "_text"))
    sample = trial.mapInArrow(judge, "_label int, _text string, " + ", ".join(f"{n} double" for n in names)).select("_label", *names).collect()
    truth = np.array([r["_label"] for r in sample])
    if len(set(truth.tolist())) < 2:
        return judged.select(*docs.columns, F.lit(0.0).alias("toxicity"))
    x = np.array([[r[n] for n in names] for r in sample])
    weights = fit_logistic(x, truth, ridge=1e-5)
    total = sum((F.col(n) * float(w) for n, w in zip(names, weights[1:], strict=True)), F.lit(float(weights[0])))
    return judged.select(*docs.columns, (1 / (1 + F.exp(-total))).alias("toxicity"))
