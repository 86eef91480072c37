"""URL decoding with the two failure policies the jobs need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' that does not start a two-digit hex escape.
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"
# The UTF-8 escape of U+FFFD, the replacement character.
_ESCAPED_REPLACEMENT = r"(?i)%EF%BF%BD"
_REPLACEMENT = "\ufffd"


def url_decode_lenient(value: Column) -> Column:
    """Form-decode as UTF-8: '+' is a space, a stray '%' stays as written.

    Invalid UTF-8 byte sequences become U+FFFD, as form decoders do.
    """
    return F.try_url_decode(F.regexp_replace(value, _STRAY_PERCENT, "%25"))


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern, -1)) - F.lit(1)


def url_decode_strict(value: Column) -> Column:
    """Form-decode as UTF-8, or NULL when an escape is broken or not UTF-8.

    The JVM decoder turns each invalid byte sequence into U+FFFD, so the text
    is valid exactly when it holds no more U+FFFD than the input spelled out,
    raw or escaped.
    """
    decoded = F.try_url_decode(value)
    expected = _count(value, _REPLACEMENT) + _count(value, _ESCAPED_REPLACEMENT)
    # The decoder lets through escapes such as '%+1' and digits of other scripts.
    broken = value.rlike(_STRAY_PERCENT)
    return F.when(~broken & (_count(decoded, _REPLACEMENT) == expected), decoded)


def url_encode(value: Column) -> Column:
    """Form-encode as UTF-8 (a space becomes '+')."""
    return F.url_encode(value)
