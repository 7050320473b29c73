"""The trip analyses in plain Python, one trip at a time, as an independent statement of their results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

from tripgrid import settings as S

ENDS = [c for end in ("pickup", "dropoff") for c in S.ENDS[end]]
_EXACT = Context(prec=400)


def snap(value: float, places: int) -> str:
    """The coordinate's shortest decimal text, rounded half away from zero."""
    rounded = Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP, _EXACT)
    return f"{abs(rounded) if rounded == 0 else rounded:f}"


def cell(trip, end: str) -> str:
    return ",".join(snap(trip[c], S.CELL_PRECISION) for c in S.ENDS[end])


def route(trip, places: int = S.ROUTE_PRECISION) -> str:
    return ",".join(snap(trip[c], places) for c in ENDS)


def _usable(trip, columns) -> bool:
    return all(trip[c] is not None and math.isfinite(trip[c]) and trip[c] != 0 for c in columns)


def _inside(trip, end: str, box: S.Box) -> bool:
    lon, lat = (trip[c] for c in S.ENDS[end])
    return box.lon_min <= lon <= box.lon_max and box.lat_min <= lat <= box.lat_max


def month(trip, year: str) -> int | None:
    """The pickup month of a trip that counts in the year, or None."""
    clock, header = trip["pickup_datetime"] or "", (trip["key"] or "").replace("K", "k").replace("E", "e").replace("Y", "y") == "key"
    return int(clock[5:7]) if not header and clock[:4] == year and clock[5:7] in {f"{m:02d}" for m in range(1, 13)} else None


def fare_fits(trip, rules: S.Rules) -> bool:
    fare = trip["fare_amount"]
    return fare is not None and rules.fare_low < fare <= rules.fare_high


def keyed(trip, rules: S.Rules = S.Rules()):
    """(analysis, month, location_type, label, fare) for every analysis that takes the trip."""
    at = month(trip, str(rules.year))
    if at is None:
        return
    if _usable(trip, ENDS):
        yield "routes", at, None, route(trip), None
        if fare_fits(trip, rules):
            yield "expensive_routes", at, None, route(trip), trip["fare_amount"]
        if _inside(trip, "pickup", rules.box) and _inside(trip, "dropoff", rules.box):
            yield "locations", at, S.PICKUP, cell(trip, "pickup"), None
            yield "locations", at, S.DROPOFF, cell(trip, "dropoff"), None
    hours = range(rules.first_hour, rules.last_hour + (24 if rules.last_hour < rules.first_hour else 0) + 1)
    if trip["pickup_datetime"][11:13] in {f"{h % 24:02d}" for h in hours} and _usable(trip, S.ENDS["dropoff"]) and _inside(trip, "dropoff", rules.box):
        yield "nightlife", at, None, cell(trip, "dropoff"), None


def monthly(trips, rules: S.Rules = S.Rules()) -> dict[tuple, tuple]:
    """(trip_count, max_fare) per (analysis, month, location_type, label)."""
    counts, fares = Counter(), defaultdict(float)
    for trip in trips:
        for *key, fare in keyed(trip, rules):
            counts[tuple(key)] += 1
            if fare is not None:
                fares[tuple(key)] = max(fares[tuple(key)], fare)
    return {key: (None, fares[key]) if key[0] == "expensive_routes" else (n, None) for key, n in counts.items()}


def rankings(trips, rules: S.Rules = S.Rules(), k: int = S.TOP_K) -> set[tuple]:
    """(analysis, location_type, rank, label, trip_count, max_fare): the top k of every analysis and type."""
    totals = defaultdict(dict)
    for (analysis, _, kind, label), (count, fare) in monthly(trips, rules).items():
        before = totals[analysis, kind].get(label, (None, None))
        totals[analysis, kind][label] = (count + (before[0] or 0), None) if count else (None, max(fare, before[1] or 0))
    out = set()
    for (analysis, kind), labels in totals.items():
        best = sorted(labels, key=lambda label: (-(labels[label][0] or labels[label][1]), label.encode()))
        out |= {(analysis, kind, rank, label, *labels[label]) for rank, label in enumerate(best[:k], 1)}
    return out
