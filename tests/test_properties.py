"""Property tests: the Spark expressions agree with plain-Python statements of the same rules."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripgrid.functions import grid
from tripgrid.sources.trip_lines import parse_trip_lines

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _lenient_double(field: str | None):
    if field is None:
        return None
    t = field.strip("".join(chr(c) for c in range(0x21)))
    if not _NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _lenient_int(field: str | None):
    if field is None:
        return None
    t = field.strip("".join(chr(c) for c in range(0x21)))
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def _parse(line: str):
    """Plain-Python statement of the trip line rules."""
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if fields and fields[0].translate(str.maketrans("KEY", "key")) == "key":
        return None
    if len(fields) < 7:
        return None
    def get(i):
        return fields[i] if i < len(fields) else None

    return (
        fields[0], _lenient_double(fields[1]), fields[2], _lenient_double(fields[3]), _lenient_double(fields[4]),
        _lenient_double(fields[5]), _lenient_double(fields[6]), _lenient_int(get(7)),
    )


# Made-up field texts mixing valid numbers with the kinds of dirt seen in exports.
_fields = st.one_of(
    st.sampled_from(["", " ", "key", "KEY", "abc", "NaN", "-", "$12.50", "40.7.1", "−3", "1,5", "1e400", "\r", "7\r",
                     " -73.98", "+5", ".5", "5.", "2013-01-01 20:00:00 UTC", "3000000000", "1e3"]),
    st.floats(allow_nan=False, allow_infinity=False, width=64).map(repr),
    st.integers(-(2**40), 2**40).map(str),
)
_lines = st.lists(_fields, min_size=0, max_size=11).map(",".join)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_lines, min_size=1, max_size=30))
def test_line_parser_matches_plain_rules(spark, lines):
    df = spark.createDataFrame([("f", i, ln) for i, ln in enumerate(lines)], "file_name string, byte_offset bigint, line string")
    got = {r.byte_offset: tuple(r)[2:] for r in parse_trip_lines(df).collect()}
    expected = {i: p for i, p in ((i, _parse(ln)) for i, ln in enumerate(lines)) if p is not None}
    assert got.keys() == expected.keys()
    for i, row in expected.items():
        for a, b in zip(got[i], row):
            assert a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=0, abs_tol=0))


def _snap_text(x: float, p: int) -> str:
    d = Decimal(repr(x)).quantize(Decimal(1).scaleb(-p), rounding=ROUND_HALF_UP)
    if d == 0:
        d = abs(d)
    return f"{d:.{p}f}"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(
    st.integers(-180_000_000, 180_000_000).map(lambda n: n / 1_000_000),
    st.integers(-1_800_000, 1_800_000).map(lambda n: n / 10_000 + 0.00005),
    st.floats(min_value=-1000, max_value=1000, allow_nan=False),
), min_size=1, max_size=50))
def test_snapping_matches_decimal_rounding_of_the_shortest_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(grid.coordinate_text("x", 5).alias("a"), grid.coordinate_text("x", 4).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(_snap_text(v, 5), _snap_text(v, 4)) for v in values]
