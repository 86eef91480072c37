"""Reading top-level fields of the JSON play message as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"

# Strict JSON: no single quotes, no NaN/Infinity, no leading zeros.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}


def parse_object(msg: Column, fields: list[str] | tuple[str, ...]) -> Column:
    """Parse ``msg`` into a struct of the named top-level fields as text.

    Strings come unquoted, other values as their JSON text; absent fields and
    JSON nulls are NULL; when a field repeats, its last value wins.  The
    struct also carries the raw text in ``_corrupt`` when parsing failed.
    """
    ddl = ", ".join(f"`{f}`: string" for f in dict.fromkeys(fields))
    schema = f"struct<{ddl + ', ' if ddl else ''}{CORRUPT}: string>"
    return F.from_json(msg, schema, JSON_OPTIONS)


# What precedes a number outside of strings, and the number.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_quoted(msg: Column) -> Column:
    """``msg`` with quotes around its numbers, so that parsing keeps their digits; NULL if no field is a number.

    Parsing a number would turn ``7.10`` into ``7.1`` and ``-0`` into ``0``.
    The result may be valid where ``msg`` is not, so only ``msg`` tells that.
    """
    return F.when(msg.rlike(r'"\s*:\s*-?[0-9]'), F.regexp_replace(msg, _NUMBER, '$1"$2"'))


def as_written(text: Column, quoted: Column) -> Column:
    """A field's value with numbers as the message spells them.

    ``text`` is its value in the parsed message, ``quoted`` that in the parsed
    :func:`numbers_quoted`.  Objects and arrays stay as they are.
    """
    return F.when(quoted.isNull() | text.rlike(r"\A[\[{]"), text).otherwise(quoted)


def object_keys(msg: Column) -> Column:
    """Top-level keys of a JSON object, repeats included; NULL otherwise."""
    return F.json_object_keys(msg)


def is_object(msg: Column, parsed: Column, keys: Column) -> Column:
    """True when ``msg`` is a valid JSON object."""
    # As the only element of an array, an object cannot have text after it.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), msg, F.lit("]"))) == 1, F.lit(False))
    return (msg.isNotNull() & keys.isNotNull() & parsed.isNotNull()
            & parsed[CORRUPT].isNull() & alone)


def count_key(keys: Column, name: str) -> Column:
    return F.size(F.filter(keys, lambda k: k == F.lit(name)))


# One top-level value of a flat JSON object: a string, a bracketed value or a scalar.
_VALUE = r'("(?:[^"\\]|\\.)*"|\{[^{}]*\}|\[[^\[\]]*\]|[^,{}\[\]\s]+)'


def all_values_text(msg: Column, name: str, null_text: str = "null") -> Column:
    """Every value of a repeated key, in order, as text (JSON null as ``null_text``)."""
    pattern = '"' + name + r'"\s*:\s*' + _VALUE
    raw = F.regexp_extract_all(msg, F.lit(pattern), 1)
    return F.transform(raw, lambda v: F.coalesce(
        F.from_json(F.concat(F.lit('{"v":'), v, F.lit("}")), "struct<v: string>")["v"],
        F.lit(null_text)))


def is_decimal_text(text: Column) -> Column:
    """True for plain or exponent decimal notation, e.g. '0.5', '-2', '1.2e-3'."""
    return text.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z")
