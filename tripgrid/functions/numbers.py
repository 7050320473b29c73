"""Lenient number parsing for untrusted text.

ANSI mode is on by default in Spark, so a plain cast of bad text fails the
job; these helpers use a shape check plus try_cast and turn anything
unreadable into NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest finite double; a between() on it rejects NULL, NaN and both infinities.
_MAX_DOUBLE = 1.7976931348623157e308

# Optional sign, digits with at most one point, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Optional sign and base-10 digits.
INTEGER_NUMBER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters stripped from both ends of a number: U+0000 through U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def strip_control(text: Column | str) -> Column:
    """Remove characters at or below U+0020 from both ends."""
    return F.btrim(_col(text), F.lit(CONTROL_AND_SPACE))


def is_finite(value: Column | str) -> Column:
    """Not NULL, not NaN and not infinite."""
    return _col(value).between(-_MAX_DOUBLE, _MAX_DOUBLE)


def decimal_text_to_double(text: Column | str) -> Column:
    """A finite double from text shaped as an ASCII decimal number, else NULL."""
    t = _col(text)
    value = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    return F.when(is_finite(value), value)


def lenient_double(text: Column | str) -> Column:
    """As decimal_text_to_double, after stripping control characters and spaces."""
    return decimal_text_to_double(strip_control(text))


def integer_text_to_int(text: Column | str) -> Column:
    """A 32-bit int from optionally signed digits, else NULL (overflow included)."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_NUMBER), t.try_cast("int"))


def lenient_int(text: Column | str) -> Column:
    """As integer_text_to_int, after stripping control characters and spaces."""
    return integer_text_to_int(strip_control(text))


def plain_digits(value: Column | str) -> tuple[Column, Column]:
    """The digits of a finite double before and after its decimal point, without exponent or sign.

    They are the fewest digits that read back as the same double; the part
    after the point is empty for whole numbers.
    """
    text = F.abs(_col(value)).cast("string")
    exponent = F.coalesce(F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int"), F.lit(0))
    mantissa = F.regexp_replace(text, r"(\.0)?(E.*)?$", "")
    point = F.length(F.split_part(mantissa, F.lit("."), F.lit(1))) + exponent
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    whole = F.when(point > 0, F.rpad(digits, point, F.lit("0"))).otherwise(F.lit("0"))
    rest = F.when(point > 0, F.substring(digits, point + 1, F.length(digits))).otherwise(
        F.concat(F.repeat(F.lit("0"), -point), digits)
    )
    return whole, rest


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities by NULL."""
    v = _col(value)
    return F.when(is_finite(v), v)
