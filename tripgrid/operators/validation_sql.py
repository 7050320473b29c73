"""DuckDB SQL that states the validation report (test oracle)."""

from __future__ import annotations

from tripgrid.operators import projections_sql as Q

_ALL = Q.ALL_COLS
_DROP = Q.DROPOFF_COLS
_BOX_ALL = Q.in_box([Q.PICKUP_COLS, Q.DROPOFF_COLS])
_BOX_DROP = Q.in_box([Q.DROPOFF_COLS])


def _reason(hour: bool, cols, box: str | None, fare: bool) -> str:
    parts = [
        f"WHEN NOT coalesce({Q.NOT_HEADER}, false) THEN 'header'",
        f"WHEN NOT coalesce({Q.IN_YEAR}, false) THEN 'year'",
        f"WHEN NOT coalesce({Q.VALID_MONTH}, false) THEN 'month'",
    ]
    if hour:
        parts.append(f"WHEN NOT coalesce({Q.NIGHT}, false) THEN 'hour'")
    parts.append(f"WHEN NOT coalesce({Q.finite(cols)}, false) THEN 'missing_coordinate'")
    parts.append(f"WHEN NOT coalesce({Q.nonzero(cols)}, false) THEN 'zero_coordinate'")
    if box:
        parts.append(f"WHEN NOT coalesce({box}, false) THEN 'outside_box'")
    if fare:
        parts.append(f"WHEN NOT coalesce({Q.FARE_OK}, false) THEN 'fare'")
    return "CASE " + " ".join(parts) + " ELSE 'kept' END"


# For each analysis, rows per first failing check (or 'kept').
TRIP_REJECT_COUNTS_SQL = f"""
WITH r AS (
  SELECT 'routes' AS analysis, {_reason(False, _ALL, None, False)} AS reason FROM rides
  UNION ALL SELECT 'expensive_routes', {_reason(False, _ALL, None, True)} FROM rides
  UNION ALL SELECT 'locations', {_reason(False, _ALL, _BOX_ALL, False)} FROM rides
  UNION ALL SELECT 'nightlife', {_reason(True, _DROP, _BOX_DROP, False)} FROM rides
)
SELECT analysis, reason, CAST(count(*) AS BIGINT) AS row_count FROM r GROUP BY analysis, reason
"""
