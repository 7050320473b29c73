r"""DuckDB SQL that states how saved monthly and totals lines parse (test oracle)."""

from __future__ import annotations

from tripgrid.sources.trip_lines_sql import DECIMAL_SHAPE, INTEGER_SHAPE, TRIM, field_count

MONTHS = ", ".join(f"'{m:02d}'" for m in range(1, 13))
_SPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _tokens(table: str) -> str:
    return (
        f"SELECT file_name, line_no, split_part(file_name, '/', 1) AS folder, "
        f"regexp_split_to_array({TRIM.format(x='line')}, '{_SPACE_RUN}') AS tok FROM {table}"
    )


def _values(fares_folder: str) -> str:
    v = "tok[2]"
    fare = f"CASE WHEN regexp_full_match({v}, '{DECIMAL_SHAPE}') AND isfinite(TRY_CAST({v} AS DOUBLE)) THEN TRY_CAST({v} AS DOUBLE) END"
    count = f"CASE WHEN regexp_full_match({v}, '{INTEGER_SHAPE}') THEN CAST(TRY_CAST({v} AS INTEGER) AS BIGINT) END"
    return (
        f"CASE WHEN folder <> '{fares_folder}' THEN {count} END AS trip_count, "
        f"CASE WHEN folder = '{fares_folder}' THEN {fare} END AS max_fare"
    )


# Saved monthly lines: month, optional endpoint type, label and value per kept line.
PARSE_MONTHLY_LINES_SQL = f"""
WITH t AS ({_tokens('monthly_lines')}),
p AS (SELECT *, string_split(tok[1], '__') AS parts FROM t WHERE len(tok) >= 2),
q AS (SELECT *, {field_count('parts')} AS np, {_values('route_fares_by_month')} FROM p)
SELECT file_name, line_no, folder, CAST(parts[1] AS INTEGER) AS month,
       CASE WHEN folder = 'locations_by_month' THEN parts[2] END AS location_type,
       CASE WHEN folder = 'locations_by_month' THEN parts[3] ELSE parts[2] END AS label,
       trip_count, max_fare
FROM q
WHERE parts[1] IN ({MONTHS})
  AND np >= CASE WHEN folder = 'locations_by_month' THEN 3 ELSE 2 END
  AND (trip_count IS NOT NULL OR max_fare IS NOT NULL)
"""

# Saved totals lines: optional endpoint type, label and value per kept line.
PARSE_TOTALS_LINES_SQL = f"""
WITH t AS ({_tokens('totals_lines')}),
p AS (SELECT *, string_split(tok[1], '__') AS parts FROM t WHERE len(tok) >= 2),
q AS (SELECT *, {field_count('parts')} AS np, {_values('route_fares_totals')} FROM p)
SELECT file_name, line_no, folder,
       CASE WHEN folder = 'locations_totals' THEN parts[1] END AS location_type,
       CASE WHEN folder = 'locations_totals' THEN parts[2] ELSE tok[1] END AS label,
       trip_count, max_fare
FROM q
WHERE (folder <> 'locations_totals' OR np >= 2)
  AND (trip_count IS NOT NULL OR max_fare IS NOT NULL)
"""
