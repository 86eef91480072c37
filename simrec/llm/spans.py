"""Places of pattern matches in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of an array of spans; offsets count code points, ends are exclusive.
SPANS = "array<struct<kind:string,start:int,stop:int,value:string,before:string,after:string>>"


#: Lengths are added up in blocks of this size, so that a span's place never takes a walk over the whole text.
BLOCK = 256


def no_spans() -> Column:
    return F.array().cast(SPANS)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda n, x: n + x)


def matches(text: Column, kind: str, pattern: str, context: int = 24) -> Column:
    """All matches of ``pattern`` from the left, without overlaps, and up to ``context`` characters around each.

    The pieces of text between the matches give the offsets: splitting at the
    pattern and extracting it walk the text in the same steps.
    """
    def measured(t: Column) -> Column:
        sizes = F.zip_with(F.slice(t["gaps"], 1, F.size(t["found"])), t["found"], lambda g, v: F.length(g) + F.length(v))
        return F.struct(t["found"].alias("found"), t["gaps"].alias("gaps"), sizes.alias("sizes"))

    def summed(t: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.shiftright(F.size(t["found"]), 8))
        return F.struct(t.alias("t"), F.transform(blocks, lambda b: _total(F.slice(t["sizes"], b * BLOCK + 1, F.lit(BLOCK)))).alias("totals"))

    def started(s: Column) -> Column:
        return F.struct(s["t"].alias("t"), F.transform(s["totals"], lambda _, b: _total(F.slice(s["totals"], F.lit(1), b))).alias("before"))

    def placed(s: Column) -> Column:
        t = s["t"]

        def span(value: Column, i: Column) -> Column:
            block, gap = F.shiftright(i, 8), F.get(t["gaps"], i)
            start = F.get(s["before"], block) + _total(F.slice(t["sizes"], block * BLOCK + 1, i - block * BLOCK)) + F.length(gap)
            return _with(start, lambda at: F.struct(
                F.lit(kind).alias("kind"), at.alias("start"), (at + F.length(value)).alias("stop"), value.alias("value"),
                F.right(gap, F.lit(context)).alias("before"), F.left(F.get(t["gaps"], i + 1), F.lit(context)).alias("after")))

        return F.transform(t["found"], span)

    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    return _with(both, lambda t: F.when(F.size(t["found"]) == 0, no_spans()).otherwise(
        _with(measured(t), lambda m: _with(summed(m), lambda s: _with(started(s), placed)))))


def listed(spans: Column, order: list[str]) -> Column:
    """``kind:start:end`` of each span, comma-joined, by start and then kind as in ``order``."""
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(order), s["kind"]).alias("rank"),
        s["stop"].alias("stop"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
