"""Small text predicates and tokenisers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header_key(key: Column | str) -> Column:
    """True when the text is 'key' ignoring ASCII case only.

    translate() folds just the three ASCII capitals, so look-alike Unicode
    letters that lower() would fold are not treated as a header.
    """
    return F.translate(_col(key), "KEY", "key") == F.lit("key")


def not_header_key(key: Column | str) -> Column:
    """Keep predicate: NULL keys are kept, header keys dropped."""
    k = _col(key)
    return k.isNull() | ~is_header_key(k)


def has_field_from(fields: Column, position: int) -> Column:
    """After dropping trailing empty parts, does a part exist at 1-based position?

    This is the field count rule of a Java-style split: trailing empty strings
    do not count, inner empty strings do.
    """
    return F.exists(F.slice(fields, position, 1 << 30), lambda part: part != F.lit(""))


def ascii_tokens(text: Column | str) -> Column:
    """Split on runs of ASCII white space (the caller drops empty tokens)."""
    return F.split(_col(text), ASCII_SPACE_RUN)
