"""Spelling variants: words that differ in one letter, found in a searchable index of all suffixes.

If two words differ by one inserted, deleted or replaced letter, they agree on
one half.  Each word therefore looks for others twice: it matches its second
half exactly and goes on leftwards across the first, allowing one error there,
and then the same with all words mirrored.

The index holds the suffixes of all words in order, each word ending in a
delimiter.  Those that begin with some letters are an interval of ranks, and the
letters in front of the suffixes tell the interval for one more letter to the
left.  Intervals of few suffixes are compared word by word; only larger ones
branch into the letters of the alphabet, so words that very many others share a
half with cost no more than their true neighbours.

Words that agree on a half meet in one bucket, which has an index of its own of
bounded size.  A half shared by too many words is dealt into several indexes,
all of which are asked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.llm.texts import slices, small_batches
from simrec.session import cut_lineage

WORD = "[a-zÀ-ÿ]+"

#: Words an index holds, on average.
INDEX_WORDS = 40_000

#: Intervals of so many suffixes or fewer are compared word by word.
FEW = 48

#: Words that ask an index at once, which bounds a task's memory.
ASKING = 1 << 14


class SuffixIndex:
    """All suffixes of a list of words, searched from right to left."""

    def __init__(self, words: list[str]):
        self.starts, letters = _letters(words)
        self.ends = np.append(self.starts[1:], len(letters)) - 1  # where each word's delimiter stands
        self.alphabet, self.text = np.unique(letters, return_inverse=True)
        self.size = len(self.text)
        self.word_of = np.repeat(np.arange(len(words)), self.ends - self.starts + 1)
        end = self.ends[self.word_of]
        rank, step, place = self.text, 1, np.arange(self.size)
        while step <= int((self.ends - self.starts).max()):  # compare 1, 2, 4, ... letters, up to the delimiter
            after = np.where(place + step <= end, rank[np.minimum(place + step, self.size - 1)], 0)
            rank = np.unique(rank.astype(np.int64) * (int(rank.max()) + 1) + after, return_inverse=True)[1]
            step *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        before = self.text[self.suffixes - 1]  # the first word follows the last delimiter
        rows = np.argsort(before, kind="stable")
        self.steps = before[rows].astype(np.int64) * self.size + rows

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with one more letter on the left."""
        key = letter.astype(np.int64) * self.size
        return np.searchsorted(self.steps, key + low), np.searchsorted(self.steps, key + high)

    def one_letter_off(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asking word and an indexed one that lacks one of its letters or has another in its place.

        The last ``exact`` letters of each asking word are taken as they are.  Pairs may be repeated.
        """
        starts, letters = _letters(words)
        known = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        letters = np.where(self.alphabet[known] == letters, known, len(self.alphabet))
        found = [np.zeros((2, 0), np.int64)]
        # Words with equal endings ask one after the other, which keeps the index in the processor's cache.
        for first in range(0, len(words), ASKING):
            own = np.arange(first, min(first + ASKING, len(words)))
            found.extend(self._search(own, letters, starts, exact[own]))
        return tuple(np.concatenate(found, axis=1))

    def _search(self, word: np.ndarray, letters: np.ndarray, starts: np.ndarray, exact: np.ndarray) -> Iterator[np.ndarray]:
        ends = np.append(starts[1:], len(letters)) - 1
        left = (ends - starts)[word]  # letters still to match
        until = left - exact
        low, high = np.zeros(len(word), np.int64), np.full(len(word), len(self.starts))  # delimiters sort first
        while True:
            go = np.flatnonzero((left > until) & (high - low > FEW))
            if not len(go):
                break
            low[go], high[go] = self.extend(letters[starts[word[go]] + left[go] - 1], low[go], high[go])
            left[go] -= 1
        wrong = np.zeros(len(word), bool)
        while len(word):
            # Intervals shrunk early may still have exact letters to match; comparing words covers them.
            few = high - low <= FEW
            yield self._compared(word[few], left[few], low[few], high[few], wrong[few], until[few], letters, starts)
            word, left, low, high, wrong, until = (x[~few] for x in (word, left, low, high, wrong, until))
            if not len(word):
                break
            done = left == 0
            yield self._ended(word[done & wrong], low[done & wrong], high[done & wrong])
            word, left, low, high, wrong, until = (x[~done] for x in (word, left, low, high, wrong, until))
            word, left, low, high, wrong, until = self._steps(word, left, low, high, wrong, until, letters, starts)

    def _steps(self, word, left, low, high, wrong, until, letters, starts):
        """One letter further: as it is, left out, or replaced."""
        letter = letters[starts[word] + left - 1]
        near = self.extend(letter, low, high)
        states = [(word, left - 1, *near, wrong, until)]
        right = np.flatnonzero(~wrong)
        error = np.ones(len(right), bool)
        states.append((word[right], left[right] - 1, low[right], high[right], error, until[right]))
        for other in range(1, len(self.alphabet)):
            own = right[letter[right] != other]
            states.append((word[own], left[own] - 1, *self.extend(np.full(len(own), other), low[own], high[own]),
                           error[:len(own)], until[own]))
        states = [np.concatenate(s) for s in zip(*states, strict=True)]
        alive = states[3] > states[2]
        return [s[alive] for s in states]

    def _ended(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Indexed words that begin where the match ends."""
        first, last = self.extend(np.zeros(len(word)), low, high)
        n = last - first
        at = np.repeat(first, n) + np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        return np.stack([np.repeat(word, n), self.word_of[self.suffixes[self.steps[at]]]])

    def _compared(self, word, left, low, high, wrong, until, letters, starts) -> np.ndarray:
        """Check each suffix of small intervals against the letters left of the match."""
        n = high - low
        at = np.repeat(low, n) + np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        place = self.suffixes[at]
        word, left, wrong, until = (np.repeat(x, n) for x in (word, left, wrong, until))
        start = self.starts[self.word_of[place]]
        rest = place - start
        fits = np.where(wrong, left == rest, (left == rest) | (left == rest + 1))
        word, left, wrong, until, start, rest = (x[fits] for x in (word, left, wrong, until, start, rest))
        own = starts[word]
        same = _equal_back(letters, own, left, self.text, start, rest)
        # The error lies before the letters that had to match.
        hit = np.where(wrong, same == left, (same < left) & (left - same <= until))
        word, left, wrong, start, own, same = (x[hit] for x in (word, left, wrong, start, own, same))
        # Whether a letter is replaced or left out, as many letters remain before it in both words.
        more = np.maximum(left - same - 1, 0)
        good = wrong | (_equal_back(letters, own, more, self.text, start, more) == more)
        return np.stack([word[good], self.word_of[start[good]]])


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and the code points of all words, each followed by a delimiter."""
    letters = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return np.cumsum(sizes) - sizes, letters


def _equal_back(a: np.ndarray, a_start: np.ndarray, a_size: np.ndarray,
                b: np.ndarray, b_start: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """How many letters at the ends of two stretches are equal."""
    n, most = np.zeros(len(a_start), np.int64), np.minimum(a_size, b_size)
    go = np.flatnonzero(most > 0)
    while len(go):
        k = n[go] + 1
        go = go[a[a_start[go] + a_size[go] - k] == b[b_start[go] + b_size[go] - k]]
        n[go] += 1
        go = go[n[go] < most[go]]
    return n


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7) -> DataFrame:
    """How often each ``word`` of at least ``shortest`` letters occurs in all texts, as ``n``.

    Words are runs of ASCII and Latin-1 letters; only A-Z is lowered.
    """
    small_batches(docs)
    pattern = re.compile(f"{WORD[:-1]}{{{shortest},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(0)):
                texts = batch.column(0).slice(start, end - start).cast(pa.large_binary()).fill_null(b"").to_pylist()
                counts = Counter(pattern.findall(b"\n".join(texts).lower().decode()))
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                                 names=["word", "n"])

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(counts: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """Pairs ``a, b`` of words one letter apart, each pair once, with their counts ``n_a`` and ``n_b``."""
    total = counts.count()
    # Each row is a word in one reading direction with the half that must agree.  A word is also listed under
    # the half of a word one letter longer, for the longer word does the asking.
    size, forms = F.length("word"), []
    for mirrored in (False, True):
        spelt = F.reverse("word") if mirrored else F.col("word")
        for more in (0, 1):
            half = F.floor((size + more + (0 if mirrored else 1)) / 2).cast("int")
            forms.append(F.struct(F.lit(mirrored).alias("mirrored"), spelt.alias("spelt"), half.alias("half"), F.lit(more == 0).alias("asks")))
    ways = (counts.select("n", F.explode(F.array(*forms)).alias("f")).select("n", "f.*")
            .groupBy("mirrored", "spelt", "half").agg(F.first("n").alias("n"), F.max("asks").alias("asks"))
            .withColumn("key", F.expr("right(spelt, half)")))
    buckets = max(1, round(3 * total / index_words))
    # Few halves can be that common: no more than there are indexes.
    common = (ways.groupBy("mirrored", "key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > index_words)
              .select("mirrored", "key", F.ceil(F.col("_n") / index_words).cast("int").alias("_parts")))
    own = F.pmod(F.xxhash64("spelt"), F.col("_parts")).cast("int")
    dealt = (ways.join(common, ["mirrored", "key"], "left").fillna(1, ["_parts"]).withColumn("own", own)
             .withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("_parts") - 1)).otherwise(F.array("own"))))
             .select("mirrored", F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket"), "part", "spelt", "n",
                     F.when(F.col("asks"), F.col("half")).alias("half"), (F.col("part") == F.col("own")).alias("listed")))

    def search(rows: pa.Table) -> pa.Table:
        mirrored = rows["mirrored"][0].as_py()
        spelt, n = rows["spelt"].to_pylist(), rows["n"].to_numpy()
        listed, half = rows["listed"].to_numpy(), rows["half"].fill_null(0).to_numpy()
        known: dict[str, int] = {}
        for i in np.flatnonzero(listed).tolist():
            known.setdefault(spelt[i], i)
        asking = sorted(np.flatnonzero(half).tolist(), key=lambda i: spelt[i][::-1])
        pairs = np.zeros((2, 0), np.int64)
        if known and asking:
            words, places = list(known), np.fromiter(known.values(), np.int64, len(known))
            a, b = SuffixIndex(words).one_letter_off([spelt[i] for i in asking], half[asking])
            pairs = np.stack([np.array(asking, np.int64)[a], places[b]])
        turn = slice(None, None, -1 if mirrored else 1)
        a, b = ([spelt[i][turn] for i in side.tolist()] for side in pairs)
        return pa.table({"a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()), "n_a": n[pairs[0]], "n_b": n[pairs[1]]})

    found = dealt.groupBy("mirrored", "bucket", "part").applyInArrow(search, "a string, b string, n_a long, n_b long")
    first = F.col("a") < F.col("b")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.when(first, F.col("n_a")).otherwise(F.col("n_b")).alias("n_a"),
                        F.when(first, F.col("n_b")).otherwise(F.col("n_a")).alias("n_b")).distinct()


def group_spellings(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """The words of all texts with the more usual spelling that each one seems to be a slip of.

    Returns a row for each ``word`` of at least ``shortest`` letters that occurs
    ``least`` times or more, with its count ``n``; ``n_near``, the number of such
    words one letter apart; ``form``, the most frequent of these (of equals the
    first in code-point order) if it occurs at least ``times`` as often, and its
    count ``form_n``, else both null; and ``root``, where following the forms
    ends, the word itself if it has none.  Null and empty texts have no words.
    """
    counts = cut_lineage(word_counts(docs, text, shortest).where(F.col("n") >= least))
    pairs = near_words(counts)
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))))
    rows = counts.unionByName(pairs.select(both.alias("p")).select("p.*"), allowMissingColumns=True)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near")))
    words = rows.groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= F.lit(times) * F.col("n")
    words = cut_lineage(words.select("word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                                     F.when(usual, -F.col("best.n")).alias("form_n")))
    links = words.where("form is not null").select("word", "form")
    roots, ahead = links.select("word", F.col("form").alias("root")), links.toDF("root", "_next")
    # Counts grow with each step, so the way to the root is short.
    while True:
        further = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"))
        roots = further.select("word", "root")
        if further.where("_next is not null").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
