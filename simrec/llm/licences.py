"""Licence notices in texts: exact phrases and an exact set-similarity join.

A text meets a licence template if a window of its words, somewhat longer than
the template, contains at least a given share of the template's distinct words.
Line breaks do not matter, since notices are often wrapped.  Words are put in one
global order, rarest in the corpus first, which gives two filters that lose
nothing:

* prefix: a window that meets the threshold holds one of the template's first
  ``size - needed + 1`` words, so only places around these are looked at;
* position: if that word is the rarest one a window shares, all others come
  after it in the order, and the windows around the place must hold enough of these;
* length: windows have a fixed length, so only places within it are compared.

Everything is column expressions.  Templates are a short list given by the
caller; texts are never shuffled.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.llm.texts import SEPARATORS, filled, words

#: Phrases whose words must stand one after the other, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Windows are longer than their template by this factor, for words put in between.
ROOM = 1.5



class Template(NamedTuple):
    """A usual notice.  A window with most of its words gets the label, if it also holds all ``telling`` phrases and no ``barred`` word."""

    label: str
    text: str
    telling: tuple[str, ...] = ()
    barred: tuple[str, ...] = ()


_COMMONS = "licensed under a creative commons attribution 4 0 international license"
_GPL = ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
        "as published by the free software foundation either {} of the license or at your option any later version")

#: Some licences differ in one word or number, which must therefore be there.
TEMPLATES = [
    Template("apache-2", "licensed under the apache license version 2 0", ("apache", "version 2")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by", _COMMONS, ("attribution",), ("noncommercial", "sharealike", "noderivatives", "noderivs")),
    Template("cc-by-nc", _COMMONS.replace("attribution", "attribution noncommercial"), ("noncommercial",), ("sharealike", "noderivatives", "noderivs")),
    Template("cc-by-nc-sa", _COMMONS.replace("attribution", "attribution noncommercial sharealike"), ("noncommercial", "sharealike")),
    Template("cc-by-sa", _COMMONS.replace("attribution", "attribution sharealike"), ("sharealike",), ("noncommercial",)),
    Template("gpl-2", _GPL.format("version 2"), ("version 2",), ("lesser", "affero")),
    Template("gpl-2", "licensed under the gnu general public license version 2", ("general public license version 2",), ("lesser", "affero")),
    Template("gpl-3", _GPL.format("version 3"), ("version 3",), ("lesser", "affero")),
    Template("gpl-3", "licensed under the gnu general public license version 3", ("general public license version 3",), ("lesser", "affero")),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
]

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"


def phrase_starts(text_words: str, phrase: str) -> Column:
    """Word positions (from 0) at which all words of ``phrase`` follow one another."""
    parts = phrase.split(" ")
    at = F.sequence(F.lit(0), F.size(text_words) - F.lit(len(parts)))

    def matches(i: Column) -> Column:
        found = F.get(F.col(text_words), i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(F.col(text_words), i + k) == part)
        return found

    return F.when(F.size(text_words) >= len(parts), F.filter(at, matches)).otherwise(F.array().cast("array<int>"))


def _loose(phrase: str) -> str:
    """A pattern that finds ``phrase`` in a raw text, in any letter case."""
    return f"(?<!{_WORD})" + SEPARATORS.join(f"(?i:{w})" for w in phrase.split(" ")) + f"(?!{_WORD})"


def word_frequencies(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, int]:
    """In how many texts each word of a short vocabulary stands, over all texts."""
    held = F.array_intersect(words(filled(text)), F.lit(vocabulary))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return {r["word"]: r["n"] for r in counts.collect()}


def template_matches(text_words: str, anchors: str, templates: list[Template], orders: list[list[str]], threshold: float) -> Column:
    """Label and share of each template that a window of a text's words contains to ``threshold``.

    ``orders`` has each template's distinct words, the corpus's rarest first.
    ``anchors`` are the places (``at``, from 0) and words of all prefix words in the text.
    """
    found = []
    for template, order in zip(templates, orders, strict=True):
        share = _best_share(text_words, anchors, template, order, threshold)
        found.append(F.when(share >= threshold - 1e-9, F.struct(F.lit(template.label).alias("label"), share.alias("share"))))
    return F.array_compact(F.array(*found))


def width(template: Template) -> int:
    """The length of a template's windows."""
    return math.ceil(ROOM * len(template.text.split(" ")))


def _best_share(text_words: str, anchors: str, template: Template, order: list[str], threshold: float) -> Column:
    """The largest share of a template in a window around its prefix words; null if none can meet the threshold."""
    size, needed, every = width(template), _needed(order, threshold), F.lit(order)

    def shared(start: Column, length: int, wanted: Column) -> Column:
        return F.size(F.array_intersect(F.slice(text_words, start + 1, F.lit(length)), wanted))

    def first(anchor: Column) -> Column:
        return F.greatest(anchor["at"] - (size - 1), F.lit(0))

    def enough(anchor: Column) -> Column:
        # If this is the window's rarest word, all it shares is from here on in the order.
        rank = F.array_position(every, anchor["word"]).cast("int")
        return rank.between(1, len(order) - needed + 1) & (shared(first(anchor), 2 * size - 1, F.slice(every, F.greatest(rank, F.lit(1)), F.lit(len(order)))) >= needed)

    def told(start: Column) -> Column:
        window = F.concat(F.lit(" "), F.array_join(F.slice(text_words, start + 1, F.lit(size)), " "), F.lit(" "))
        good = [F.contains(window, F.lit(f" {t} ")) for t in template.telling] + [~F.contains(window, F.lit(f" {t} ")) for t in template.barred]
        return reduce(and_, good, F.lit(True))

    def best(anchor: Column) -> Column:
        starts = F.sequence(first(anchor), anchor["at"])
        return F.array_max(F.transform(starts, lambda i: F.when((shared(i, size, every) >= needed) & told(i), shared(i, size, every))))

    return F.array_max(F.transform(F.filter(anchors, enough), best)) / F.lit(float(len(order)))


def _prefix(order: list[str], threshold: float) -> list[str]:
    return order[:len(order) - _needed(order, threshold) + 1]


def _needed(order: list[str], threshold: float) -> int:
    return math.ceil(threshold * len(order) - 1e-9)


def find_licences(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: list[Template] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Licence notices of every whole text.

    Returns the columns of ``docs`` but for the text, and: ``n_words``;
    ``places`` (word positions of all exact phrases); ``base_labels`` and
    ``labels`` (arrays, distinct and sorted; the latter with the template
    matches); ``score``, the best template containment, 1 for a phrase.  A null
    or empty text has no words, places or labels and scores 0.  Columns named like
    the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "n_words", "places", "base_labels", "labels", "score")]
    vocabulary = sorted({w for t in templates for w in t.text.split(" ")})
    seen = word_frequencies(docs, text, vocabulary)
    orders = [sorted(set(t.text.split(" ")), key=lambda w: (seen.get(w, 0), w)) for t in templates]
    # Only texts with a word of some template's prefix can hold a matching window.
    prefixes = sorted({w for o in orders for w in _prefix(o, threshold)})

    body = filled(text)
    hit = body.rlike("|".join(map(_loose, phrases)))
    maybe = body.rlike(f"(?<!{_WORD})(?i:{'|'.join(prefixes)})(?!{_WORD})")
    own_words = F.when(hit | maybe, words(body)).otherwise(F.array().cast("array<string>"))
    marked = docs.select(*kept, F.regexp_count(body, F.lit(f"{_WORD}+")).cast("long").alias("n_words"),
                         hit.alias("_hit"), own_words.alias("_words"))
    places = F.filter(F.transform("_words", lambda w, i: F.when(F.array_contains(F.lit(prefixes), w), F.struct(i.alias("at"), w.alias("word")))),
                      lambda a: a.isNotNull())
    marked = marked.withColumn("_anchors", places)
    none = F.array().cast("array<int>")
    starts = {p: F.when(F.col("_hit"), phrase_starts("_words", p)).otherwise(none) for p in phrases}
    matches = template_matches("_words", "_anchors", templates, orders, threshold)
    found = marked.select(*kept, "n_words", *[s.alias(f"_at{i}") for i, s in enumerate(starts.values())], matches.alias("_matches"))
    base = F.array_compact(F.array(*[F.when(F.size(f"_at{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values())]))
    return found.select(
        *kept, "n_words", F.array_sort(F.concat(*[f"_at{i}" for i in range(len(phrases))])).alias("places"),
        F.array_sort(F.array_distinct(base)).alias("base_labels"),
        F.array_sort(F.array_union(base, F.col("_matches.label"))).alias("labels"),
        F.when(F.size(base) > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("_matches.share"), F.lit(0.0))).alias("score"))
