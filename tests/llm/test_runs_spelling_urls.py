"""Repeating runs, spelling variants and URL rules against plain Python versions."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from simrec.llm import periodic, spelling, urlrules


def plain_runs(words, shortest):
    """Every run of a short list of words by trying all periods from all places."""
    runs, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            stop = start + period
            while stop < n and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(shortest, 2 * period):
                runs.setdefault((start, stop - start), period)
            start = max(stop - period, start) + 1
    return sorted((s, length, p) for (s, length), p in runs.items())


def random_words(rng):
    """Few different words, with loops put in, so that runs overlap and nest."""
    words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 3)):
        loop = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))]
        words += loop * rng.randint(1, 4) + loop[:rng.randint(0, len(loop))]
        words += [str(rng.random()) for _ in range(rng.randint(0, 4))]
    return words


@pytest.mark.parametrize("shortest", [2, 7, 12])
def test_runs_equal_trying_everything(shortest, monkeypatch):
    rng = random.Random(shortest)
    monkeypatch.setattr(periodic, "MOST_TRIED", 50)
    texts = [random_words(rng) for _ in range(300)]
    runs, collapsed = periodic._collapsed(pa.array([" ".join(t) for t in texts]), shortest)
    for words, found, left in zip(texts, runs.to_pylist(), collapsed.to_pylist(), strict=True):
        expected = plain_runs(words, shortest)
        assert [(r["start"], r["length"], r["period"]) for r in found] == expected
        looped = {i for s, length, p in expected for i in range(s + p, s + length)}
        assert left == " ".join(w for i, w in enumerate(words) if i not in looped)


def test_runs_of_odd_rows(spark):
    loop = " ".join(["one two three"] * 5)
    long = " ".join(str(i) for i in range(60_000)) + " " + " ".join(["x"] * 60_000)
    rows = [(1, None, "a"), (1, "", None), (None, f"\t{loop}\n", "b"), (2, "\u00a0 ".join("ab" * 9), "c"), (3, long, "d")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = sorted(periodic.collapse_runs(docs).collect(), key=lambda r: len(r["collapsed"]))
    assert [len(r["runs"]) for r in found] == [0, 0, 1, 1, 1]
    by_text = {r["collapsed"]: r["runs"] for r in found}
    assert tuple(by_text["one two three"][0]) == (0, 15, 3)
    assert [tuple(r["runs"][0]) for r in found if r["doc_id"] == 3] == [(60_000, 60_000, 1)]
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def one_letter_apart(a, b):
    """Whether deleting, adding or replacing one letter of ``a`` gives ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:]


def invented_words(rng, n):
    """Made-up words of few letters, many of them one letter apart."""
    return sorted({"".join(rng.choice("abé") for _ in range(rng.randint(7, 10))) for _ in range(n)})


@pytest.mark.parametrize("few", [0, 3, 1000])
def test_index_finds_all_words_one_letter_off(few, monkeypatch):
    monkeypatch.setattr(spelling, "FEW", few)
    monkeypatch.setattr(spelling, "ASKING", 37)
    words = invented_words(random.Random(few), 400)
    found = set()
    for turn in (1, -1):
        turned = [w[::turn] for w in words]
        exact = np.array([(len(w) + (turn == 1)) // 2 for w in words])
        a, b = spelling.SuffixIndex(turned).one_letter_off(turned, exact)
        found |= {(words[i], words[j]) for i, j in zip(a.tolist(), b.tolist(), strict=True)}
    assert found == {(a, b) for a in words for b in words if len(a) >= len(b) and one_letter_apart(a, b)}


@pytest.mark.parametrize("index_words", [20, 40_000])
def test_near_words_whatever_the_size_of_the_indexes(spark, index_words):
    words = invented_words(random.Random(5), 300)
    counts = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = [tuple(r) for r in spelling.near_words(counts, index_words).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b, i, j) for i, a in enumerate(words) for j, b in enumerate(words) if a < b and one_letter_apart(a, b)}


def test_spelling_groups_of_odd_rows(spark):
    # Misspelt on purpose.
    texts = ["language " * 300 + "Languagé langage", None, "", "langage LANGAGE " * 12, "langag langag langage", "short short", "x" * 3000 + " " + "x" * 3000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r["word"]: r for r in spelling.group_spellings(docs, shortest=6).collect()}
    counts = Counter(w for t in texts if t for w in t.lower().split())
    assert {w: r["n"] for w, r in found.items()} == {w: n for w, n in counts.items() if n > 1 and len(w) >= 6}
    assert (found["langag"]["form"], found["langag"]["root"], found["langag"]["form_n"]) == ("langage", "language", 26)
    assert (found["langage"]["form"], found["langage"]["n_near"]) == ("language", 2)
    assert (found["language"]["form"], found["language"]["root"], found["language"]["n_near"]) == (None, "language", 1)
    assert found["x" * 3000]["root"] == "x" * 3000
    assert spelling.group_spellings(docs.limit(0)).count() == 0


def plain_verdict(url, rules):
    rest = (url or "").partition("://")[2]
    cut = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_url_rules_equal_trying_every_rule(spark):
    rng = random.Random(3)

    def host():
        return ".".join(rng.choice(["a", "b", "c-d", "c", "ü"]) for _ in range(rng.randint(1, 4)))

    rules = [(host(), rng.choice(["", "/", "/a", "/a/", "/b/a"]), rng.choice(["block", "allow"])) for _ in range(60)]
    urls = [f"http://{host().upper()}{rng.choice(['', '/', '/a', '/a/b', '/b/a?x=/a', '#/a'])}" for _ in range(800)]
    urls += [None, "", "a.b/a", "://a", "x://.a/", "http://a./a", "http://b..a/", "http://a/://b/a"] + ["http://a.b/a/"] * 500
    frame = spark.createDataFrame([(i // 2, u, "kept") for i, u in enumerate(urls)], "id int, url string, other string").withColumn("rule", F.lit(None).cast("string"))
    table = spark.createDataFrame([*rules, (None, "/", "block"), ("", "/", "block")], "host string, path string, verdict string")
    found = urlrules.judge_urls(frame, table)
    assert found.columns == ["id", "other", "host", "path", "rule", "verdict"]
    expected = Counter((i // 2, "kept", *plain_verdict(u, rules)) for i, u in enumerate(urls))
    assert Counter(map(tuple, found.collect())) == expected
    assert urlrules.judge_urls(frame.limit(0), table).count() == 0
    assert {r["verdict"] for r in urlrules.judge_urls(frame, table.limit(0)).collect()} == {"allow"}

