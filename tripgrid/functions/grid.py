"""Grid snapping and the text labels of cells and routes.

A coordinate is snapped by rounding its shortest decimal text half away from
zero to a fixed number of places.  Spark's cast from double to decimal does
exactly that (it goes through the double's decimal text and rounds HALF_UP),
and the resulting decimal prints with exactly that many places and never as
'-0.00000'.  Grouping happens on the decimals, which are stored as longs
inside Spark's binary rows; the text labels are built after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid import settings as S
from tripgrid.functions import numbers

# Widest decimal that Spark still keeps in a single long.
_GRID_DIGITS = 18


def grid_type(precision: int) -> T.DecimalType:
    return T.DecimalType(_GRID_DIGITS, precision)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snap(value: Column | str, precision: int) -> Column:
    """Snap a double to the grid; NULL for NULL, NaN, infinite or out-of-range values."""
    return _col(value).try_cast(grid_type(precision))


def fits(value: Column | str, precision: int) -> Column:
    """True when a finite double can be snapped without overflowing the grid type.

    Written on the raw double so that it can be pushed into the scan.
    """
    bound = float(10 ** (_GRID_DIGITS - precision) - 1)
    return _col(value).between(-bound, bound)


def coordinate_text(value: Column | str, precision: int) -> Column:
    """Text of a double snapped to the grid, with exactly ``precision`` places; NULL unless finite."""
    # Doubles too large for the grid type have fewer decimals than the grid, so nothing is left to round.
    whole, rest = numbers.plain_digits(value)
    wide = F.concat(F.when(_col(value) < 0, "-").otherwise(""), whole, F.lit("."), F.rpad(rest, precision, F.lit("0")))
    return F.when(numbers.is_finite(value), F.coalesce(snap(value, precision).cast("string"), wide))


def wide_route(coordinates: Sequence[str], precision: int) -> Column:
    """The raw coordinates too large for the grid type, in a struct with one field for each end's part; NULL if all fit.

    Routes are grouped by their snapped coordinates and this struct, so no finite
    coordinate is too large to count.  Doubles of that size have fewer decimals
    than the grid, so nothing is left to round.
    """
    inside = F.lit(True)
    for c in coordinates:
        inside = inside & fits(c, precision)
    return F.when(~inside, F.struct(*(F.when(~fits(c, precision), F.col(c)).alias(c) for c in coordinates)))


def cell_label(lon: Column | str, lat: Column | str) -> Column:
    """'lon,lat' from two snapped coordinates."""
    return F.concat_ws(",", *(_col(c).cast("string") for c in (lon, lat)))


def route_label(plon: str, plat: str, dlon: str, dlat: str, wide: str, precision: int = S.ROUTE_PRECISION) -> Column:
    """'plon,plat,dlon,dlat' from four snapped coordinates and those too large to snap; A to B differs from B to A."""
    places = F.lit("0." + "0" * precision)
    raw = (F.call_function("format_number", F.col(wide)[c], places) for end in S.ENDS.values() for c in end)
    snapped = (F.col(c).cast("string") for c in (plon, plat, dlon, dlat))
    return F.concat_ws(",", *(F.coalesce(*texts) for texts in zip(snapped, raw, strict=True)))
