"""The SDK's payload obfuscation: URL encoding over a character substitution.

The substitution is its own inverse.  It swaps '"' and '_', swaps the sixteen
characters '/0123456789:;<=>' with 'A' to 'P' in order, and rotates 'a' to 'z'
by 13.  Every other character, non-ASCII included, stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from simrec.functions.urlcodec import url_decode_strict, url_encode

_LOWER = "abcdefghijklmnopqrstuvwxyz"
# The substitution table as two aligned strings: SUBST_FROM[i] maps to SUBST_TO[i].
SUBST_FROM = '"_' + "/0123456789:;<=>" + "ABCDEFGHIJKLMNOP" + _LOWER
SUBST_TO = '_"' + "ABCDEFGHIJKLMNOP" + "/0123456789:;<=>" + _LOWER[13:] + _LOWER[:13]


def substitute(text: Column) -> Column:
    """Apply the character substitution (it undoes itself)."""
    return F.translate(text, SUBST_FROM, SUBST_TO)


def decode_payload(payload: Column) -> Column:
    """Plain JSON text of a payload; NULL for NULL or undecodable payloads."""
    return substitute(url_decode_strict(payload))


def encode_text(text: Column) -> Column:
    """Obfuscated payload form of plain text."""
    return url_encode(substitute(text))
