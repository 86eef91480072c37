"""Access-log line shape and request-parameter decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from simrec.functions.urlcodec import url_decode_lenient

# The play-log line: a dotted IPv4-like client address at the very start,
# then anything, then 'logger' + any one character + 'php?', the query (the
# shortest text up to the next ' HTTP'), and the rest of the line.  '.' never
# crosses a line break, and the whole text must match.
LINE_PATTERN = r"\A(\d+\.\d+\.\d+\.\d+).*?logger.php\?(.*?) HTTP.*\z"

# The server's receive time in the first bracket, e.g. [05/Nov/2026:18:15:56 +0800].
LOG_TIME_PATTERN = r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def line_matches(line: Column) -> Column:
    """True when the line has the play-log shape; NULL lines never match."""
    return F.coalesce(line.rlike(LINE_PATTERN), F.lit(False))


def client_ip(line: Column) -> Column:
    return F.when(line_matches(line), F.regexp_extract(line, LINE_PATTERN, 1))


def request_query(line: Column) -> Column:
    return F.when(line_matches(line), F.regexp_extract(line, LINE_PATTERN, 2))


def log_time(line: Column) -> Column:
    """The bracketed receive time of a matching line, as an instant."""
    text = F.regexp_extract(line, LOG_TIME_PATTERN, 1)
    return F.when(line_matches(line),
                  F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)))


def decode_query(query: Column) -> Column:
    """Decode a query string into a map of parameter names to values.

    Pairs split on '&' and ';' and at their first '='.  A pair without '='
    has a NULL value and a pair with an empty name is skipped.  Names and
    values are form-decoded as UTF-8; when a name repeats, the last pair wins.
    An empty query gives an empty map and a NULL query gives NULL.
    """
    pairs = F.split(query, "[&;]", -1)
    entries = F.transform(
        F.filter(pairs, lambda p: F.substring_index(p, "=", 1) != F.lit("")),
        lambda p: F.struct(
            url_decode_lenient(F.substring_index(p, "=", 1)).alias("name"),
            F.when(F.instr(p, "=") > 0,
                   url_decode_lenient(F.substr(p, F.instr(p, "=") + 1))).alias("value")))
    # Keep each name's last pair: drop a pair when a later pair has its name.
    return let(entries, lambda es: F.map_from_entries(F.filter(
        es, lambda e, i: ~F.exists(F.slice(es, i + 2, F.size(es)),
                                   lambda later: later["name"] == e["name"]))))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable.

    Higher-order functions re-evaluate captured expressions for every array
    element; binding the value through a one-element array avoids that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def param(params: Column, name: str) -> Column:
    """Value of one parameter, NULL when absent."""
    return F.try_element_at(params, F.lit(name))


def has_param(params: Column, name: str) -> Column:
    return F.array_contains(F.map_keys(params), F.lit(name))
