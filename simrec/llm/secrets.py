"""Secrets in texts: fixed patterns, and a conditional random field for the rest.

The patterns always count.  The random field is a linear chain over tokens with
the tags outside, begin and inside.  It weighs a token's shape, the words beside
its place and what kind of file the text is, and the best tags for a passage are
found by Viterbi.  It learns from the patterns' own finds in a bounded sample of
texts, among numbers that are no secrets, and so finds secrets of like shape and
company that no pattern covers.

A secret holds no white space.  The random field sees the passages between white
space that hold a digit, and those without one where a long run of letters is
announced: by an equals sign, a colon, a quote or a word such as "passphrase".
Other words are prose and outside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.llm.texts import filled, slices, small_batches

#: The kinds in the order in which spans at one place are listed.
KINDS = ["assign", "access", "hex", "tagged"]

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: Each keyword holds one of these, which are quick to look for.
HINTS = ("passw", "secret", "token", "api")

PASSAGE = re.compile(r"(?<!\S)\S{8,}+")
DIGIT = re.compile(r"[0-9]")
LETTERS = re.compile(r"[^A-Za-z]?[A-Za-z+/_.-]{8,}")
#: A long run of letters after a sign that announces a value.
SIGNED = re.compile(r"[=:\"'][A-Za-z+/_.-]{8,}")
#: What stands before a passage whose first run is announced.
CUE = re.compile(r"(?:[=:\"']|(?:passw(?:or)?d|passphrase|pwd|secret|token|key|credentials?)(?:\s+is)?)\s*$", re.I)
TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
WORD_CELLS = 64

#: So many texts teach the random field.
SAMPLE = 2000


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the patterns' matches, each kind from the left without overlaps."""
    found = []
    low = text.lower()
    if any(h in low for h in HINTS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _word_cell(word: str) -> int:
    """A stable small hash of a word's letters."""
    value = 0
    for c in word.lower()[:16]:
        value = (value * 31 + ord(c)) % 1_000_003
    return value % WORD_CELLS


#: Features: a constant, 13 of shape, 3 of the file, then the words before and after the passage.
SHAPES, FILE = 14, 3
FEATURES = SHAPES + FILE + 2 * WORD_CELLS


def features(text: str, tokens: list[re.Match], file: list[bool], first: int = 0, last: int | None = None) -> list[list[int]]:
    """The features that hold for each token of a passage, or for those from ``first`` to before ``last``."""
    start = tokens[0].start()
    before = text[max(0, start - 40):start].split()
    words = [_word_cell(w) for w in before[-2:]]
    out = []
    for i in range(first, len(tokens) if last is None else min(last, len(tokens))):
        t = tokens[i][0]
        digits = sum(c in "0123456789" for c in t)
        letters = len(t) - digits if t[0].isalnum() else 0
        held = [
            True, digits > 0 and letters > 0, digits == len(t), letters == len(t), not t[0].isalnum(),
            len(t) >= 8, len(t) >= 12, len(t) >= 16, len(t) >= 24, t != t.lower() and t != t.upper(), t == t.upper() and letters > 0,
            letters > 0 and digits > 0 and all(c in "0123456789abcdefABCDEF" for c in t), i > 0 and tokens[i - 1][0] in "=:\"'", i == 0]
        own = [k for k, h in enumerate([*held, *file]) if h]
        near = words if i == 0 else [*words[-1:], _word_cell(tokens[i - 1][0])]
        own += [SHAPES + FILE + w for w in near]
        if i + 1 < len(tokens):
            own.append(SHAPES + FILE + WORD_CELLS + _word_cell(tokens[i + 1][0]))
        out.append(own)
    return out


def file_features(text: str) -> list[bool]:
    """Whether the text looks like settings or code, like a table, or is short."""
    return [text.count("=") + text.count("{") > len(text) / 200, text.count("|") > len(text) / 50, len(text) < 500]


class Field:
    """A linear-chain conditional random field: token weights for each tag, and weights of tag pairs."""

    def __init__(self) -> None:
        self.tokens = np.zeros((FEATURES, 3))
        self.pairs = np.zeros((3, 3))

    def scores(self, own: list[list[int]]) -> np.ndarray:
        return np.array([self.tokens[k].sum(axis=0) for k in own])

    def allowed(self) -> np.ndarray:
        """Pair weights, with no way from outside to inside."""
        pairs = self.pairs.copy()
        pairs[OUTSIDE, INSIDE] = -1e9
        return pairs

    def best(self, scores: np.ndarray) -> list[int]:
        """The most likely tags of tokens with the given ``scores``, by Viterbi."""
        pairs = self.allowed()
        at = scores[0] + pairs[OUTSIDE]
        steps = []
        for s in scores[1:]:
            ways = at[:, None] + pairs
            steps.append(ways.argmax(axis=0))
            at = ways.max(axis=0) + s
        tags = [int(at.argmax())]
        for step in reversed(steps):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def fit(self, passages: list[tuple[list[list[int]], list[int]]], rounds: int = 12, rate: float = 0.2, decay: float = 1e-4) -> None:
        """Raise the likelihood of the given tags by stochastic gradient steps."""
        order = np.random.default_rng(7)
        for r in range(rounds):
            step = rate / (1 + r)
            for i in order.permutation(len(passages)):
                own, tags = passages[i]
                single, double = self._expected(own)
                for t, k in enumerate(own):
                    change = -single[t]
                    change[tags[t]] += 1
                    self.tokens[k] += step * change
                seen = np.zeros((3, 3))
                np.add.at(seen, ([OUTSIDE, *tags[:-1]], tags), 1)
                self.pairs += step * (seen - double)
            self.tokens *= 1 - decay * len(passages) * step / 10 if decay * len(passages) * step < 10 else 0.5

    def _expected(self, own: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each token's tag and expected counts of tag pairs, forward and backward."""
        scores, pairs = self.scores(own), self.allowed()
        moves, steps = np.exp(np.maximum(pairs, -50)), np.exp(scores - scores.max(axis=1, keepdims=True))
        moves[OUTSIDE, INSIDE] = 0
        n = len(own)
        ahead, back = np.zeros((n + 1, 3)), np.ones((n, 3))
        ahead[0, OUTSIDE] = 1
        for t in range(n):
            ahead[t + 1] = (ahead[t] @ moves) * steps[t]
            ahead[t + 1] /= ahead[t + 1].sum()
        for t in range(n - 1, 0, -1):
            back[t - 1] = moves @ (steps[t] * back[t])
            back[t - 1] /= back[t - 1].sum()
        single = ahead[1:] * back
        single /= single.sum(axis=1, keepdims=True)
        double = np.zeros((3, 3))
        for t in range(n):
            both = ahead[t][:, None] * moves * (steps[t] * back[t])
            double += both / both.sum()
        return single, double


#: The features of so many tokens are held at once.
PIECE = 200


def _announced(text: str, start: int, end: int) -> bool:
    """Whether a passage without a digit holds a long run of letters where a value is expected."""
    passage = text[start:end]
    return SIGNED.search(passage) is not None or LETTERS.match(passage) is not None and CUE.search(text[max(0, start - 40):start]) is not None


def passages(text: str) -> Iterator[tuple[list[re.Match], Iterator[list[list[int]]]]]:
    """The tokens of every passage that could hold a secret, and their features piece by piece."""
    file = None
    for match in PASSAGE.finditer(text):
        if not DIGIT.search(text, *match.span()) and not _announced(text, *match.span()):
            continue
        file = file or file_features(text)
        tokens = list(TOKEN.finditer(text, match.start(), match.end()))
        yield tokens, (features(text, tokens, file, i, i + PIECE) for i in range(0, len(tokens), PIECE))


def learn(texts: list[str]) -> Field:
    """Fit the random field to the patterns' finds in sample texts."""
    taught = []
    for text in texts:
        spans = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        spans += [(a, b) for kind, a, b in base_spans(text) if kind != "assign" and not text[a:b].isdigit()]
        for tokens, pieces in passages(text):
            tags, open_ = [], None
            for t in tokens:
                span = next((s for s in spans if s[0] <= t.start() and t.end() <= s[1]), None)
                tags.append(OUTSIDE if span is None else INSIDE if span == open_ else BEGIN)
                open_ = span
            taught += [(own, tags[i * PIECE:(i + 1) * PIECE]) for i, own in enumerate(pieces)]
    field = Field()
    field.tokens[0, OUTSIDE] = 1  # without evidence a token is outside
    field.fit(taught)
    return field


def find_spans(text: str, field: Field) -> list[tuple[str, int, int]]:
    """All spans of a text: the patterns', and what the random field tags elsewhere."""
    base = base_spans(text)
    added = []
    for tokens, pieces in passages(text):
        tags = field.best(np.concatenate([field.scores(own) for own in pieces]))
        for i, tag in enumerate(tags):
            if tag == BEGIN:
                end = i + 1
                while end < len(tags) and tags[end] == INSIDE:
                    end += 1
                start, stop = tokens[i].start(), tokens[end - 1].end()
                if stop - start >= 8 and not any(a < stop and start < b for _, a, b in base):
                    added.append(("tagged", start, stop))
    return in_order(base + added)


MASK = "[SECRET]"


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with a mark in place of every span; spans that overlap share one."""
    parts, at = [], 0
    for _, start, stop in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, stop)
    return "".join([*parts, text[at:]])


def lessons(texts: DataFrame, most: int) -> list[str]:
    """At most ``most`` different texts with long runs of letters or digits, picked by a hash.

    The hash first thins the texts out to about twice as many as wanted and
    copies are merged, so the driver gets no more texts from a larger table.
    """
    telling = F.col("text").rlike("[0-9A-Za-z]{16}|[0-9]{6}")
    share = min(1.0, 2 * most / max(1, texts.where(telling).count()))
    place = F.xxhash64("text")
    few = texts.where(place <= int(share * 2**53) * 2**11 - 2**63 - 1).where(telling).distinct()
    return [r["text"] for r in few.orderBy(place).limit(most).collect()]


def find_secrets(docs: DataFrame, text: str = "text", sample: int = SAMPLE, mask: bool = False) -> DataFrame:
    """The columns of ``docs`` and ``secrets``, an array of ``kind, start, stop`` in order.

    Offsets count code points; ends are exclusive.  With ``mask`` each secret
    is replaced in the text.  Null and empty texts have no secrets and stay as
    they are.  ``sample`` texts with long runs of letters or digits, picked by
    a hash, teach the random field; without any it tags nothing.  A column named
    ``secrets`` is replaced.
    """
    small_batches(docs)
    docs = docs.drop("secrets")
    field = learn(lessons(docs.select(filled(text).alias("text")), sample))
    names = docs.columns
    place = names.index(text)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["secrets array<struct<kind:string,start:int,stop:int>>"])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(place)):
                part = batch.slice(start, end - start)
                columns, texts = part.columns, part.column(place).to_pylist()
                found = [find_spans(t or "", field) for t in texts]
                if mask:
                    columns[place] = pa.array([masked(t, s) if s else t for t, s in zip(texts, found, strict=True)], pa.string())
                rows = [[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in spans] for spans in found]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, kind)], names=[*names, "secrets"])

    return docs.mapInArrow(run, schema)
