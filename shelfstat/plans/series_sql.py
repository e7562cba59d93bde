"""Reference SQL (DuckDB dialect) for the series jobs with exact results."""

from __future__ import annotations

HORIZON_DAYS = 365

FORECAST_DATES_SQL = f"""WITH obs AS (SELECT DISTINCT ID, ds FROM unit_series),
last AS (SELECT ID, max(ds) AS last_ds FROM obs GROUP BY ID),
fut AS (
  SELECT ID, CAST(last_ds + CAST(g.i AS INTEGER) AS DATE) AS ds
  FROM last CROSS JOIN range(1, {HORIZON_DAYS} + 1) AS g(i)),
dates AS (SELECT ID, ds, TRUE AS observed FROM obs UNION ALL SELECT ID, ds, FALSE FROM fut)
SELECT ID, ds, CAST(row_number() OVER (PARTITION BY ID ORDER BY ds) - 1 AS BIGINT) AS "Index", observed
FROM dates"""

SERIES_INDEX_SQL = """SELECT ID, ds, y, CAST(row_number() OVER (PARTITION BY ID ORDER BY ds) - 1 AS BIGINT) AS "Index"
FROM unit_series"""
