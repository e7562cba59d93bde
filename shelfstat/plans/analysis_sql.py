"""Reference SQL (DuckDB dialect) for the jobs that explain growth and check the feed."""

from __future__ import annotations

from shelfstat.plans.sell_through_sql import RAW_PARSED, dec_sum_sql, prelude, total_sql

_ENDED = "CAST(week + CAST((7 - isodow(week)) AS INTEGER) AS DATE)"
_CLEAN = f"WITH {RAW_PARSED},\nclean AS (SELECT DISTINCT * FROM raw_parsed)"


def _period_sum(period: str, measure: str) -> str:
    return total_sql(f"CASE WHEN period = '{period}' THEN {measure} END")


GROWTH_DRIVERS_SQL = f"""{prelude()},
articles AS (
  SELECT franchise, sku, {_period_sum('LY', 'st_units')} AS u0, {_period_sum('LY', 'st_retail_usd')} AS s0,
         {_period_sum('TTM', 'st_units')} AS u1, {_period_sum('TTM', 'st_retail_usd')} AS s1
  FROM included WHERE franchise IS NOT NULL GROUP BY franchise, sku)
SELECT franchise, round(sum(s1 - s0), 4),
  round(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN s1 - u1 * s0 / u0 ELSE 0 END), 4),
  round(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN (u1 - u0) * s0 / u0 ELSE 0 END), 4),
  round(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN 0 ELSE s1 - s0 END), 4)
FROM articles GROUP BY franchise"""

SAME_WEEK_LAST_YEAR_SQL = f"""{_CLEAN},
sold AS (SELECT {_ENDED} AS ended, * FROM clean WHERE week IS NOT NULL),
newest AS (SELECT max(ended) AS last FROM sold),
both_sides AS (
  SELECT ended AS report, franchise, st_units AS u, st_retail_usd AS s, NULL AS lu, NULL AS ls FROM sold
  UNION ALL SELECT ended + 364, franchise, NULL, NULL, st_units, st_retail_usd FROM sold),
sums AS (
  SELECT CAST(report AS DATE) AS report, franchise, {total_sql('u')} AS u, {total_sql('lu')} AS lu, {total_sql('s')} AS s, {total_sql('ls')} AS ls
  FROM both_sides CROSS JOIN newest
  WHERE franchise IS NOT NULL AND report <= last AND report > last - 364 GROUP BY 1, 2)
SELECT report, franchise, u, lu, s, ls,
  CASE WHEN lu <> 0 THEN (u - lu) / lu END, CASE WHEN ls <> 0 THEN (s - ls) / ls END
FROM sums"""

GROWTH_HISTORY_SQL = f"""{_CLEAN},
weeks AS (SELECT week, row_number() OVER (ORDER BY week) AS n FROM (SELECT DISTINCT week FROM clean WHERE week IS NOT NULL)),
grain AS (
  SELECT n, franchise, {dec_sum_sql('st_units')} AS u, {dec_sum_sql('st_retail_usd')} AS s
  FROM clean JOIN weeks USING (week) WHERE franchise IS NOT NULL GROUP BY n, franchise),
sums AS (
  SELECT w.week, franchise,
    CAST(COALESCE(sum(s) FILTER (w.n - g.n >= 52), 0) AS DOUBLE) AS s0, CAST(COALESCE(sum(s) FILTER (w.n - g.n < 52), 0) AS DOUBLE) AS s1,
    CAST(COALESCE(sum(u) FILTER (w.n - g.n >= 52), 0) AS DOUBLE) AS u0, CAST(COALESCE(sum(u) FILTER (w.n - g.n < 52), 0) AS DOUBLE) AS u1
  FROM grain AS g JOIN weeks AS w ON w.n >= g.n AND w.n - g.n < 104 GROUP BY w.week, franchise),
totals AS (SELECT week, CAST(sum(CAST(s0 AS DECIMAL(28,6))) AS DOUBLE) AS t0, CAST(sum(CAST(s1 AS DECIMAL(28,6))) AS DOUBLE) AS t1 FROM sums GROUP BY week)
SELECT week, franchise, s0, s1, u0, u1, CASE WHEN s0 <> 0 THEN (s1 - s0) / s0 END, CASE WHEN u0 <> 0 THEN (u1 - u0) / u0 END,
  CASE WHEN t0 <> 0 THEN (s1 - s0) / t0 END, CASE WHEN t1 <> 0 THEN s1 / t1 END
FROM sums JOIN totals USING (week)"""

PRICE_RESPONSE_SQL = f"""{prelude()},
weekly AS (
  SELECT franchise, sku, week, {total_sql('st_units')} AS u, {total_sql('st_retail_usd')} AS s FROM included
  WHERE franchise IS NOT NULL AND sku IS NOT NULL AND st_units IS NOT NULL AND st_retail_usd IS NOT NULL GROUP BY ALL),
points AS (SELECT franchise, sku, ln(s / u) AS x, ln(u) AS y FROM weekly WHERE u >= 0.001 AND s >= 0.001),
apart AS (SELECT franchise, x - avg(x) OVER (PARTITION BY franchise, sku) AS x, y - avg(y) OVER (PARTITION BY franchise, sku) AS y FROM points)
SELECT franchise, count(*), round(CASE WHEN sum(x * x) >= 1e-9 THEN sum(x * y) / sum(x * x) END, 8) FROM apart GROUP BY franchise"""

REPORTING_GAPS_SQL = f"""WITH {RAW_PARSED},
reported AS (
  SELECT DISTINCT retailer, franchise, {_ENDED} AS ended FROM raw_parsed
  WHERE week IS NOT NULL AND retailer IS NOT NULL AND franchise IS NOT NULL),
spans AS (SELECT *, lead(ended) OVER (PARTITION BY retailer, franchise ORDER BY ended) AS following FROM reported)
SELECT retailer, franchise, CAST(ended + 7 AS DATE), CAST(following - 7 AS DATE), (following - ended) // 7 - 1 FROM spans WHERE following - ended > 7"""

FRANCHISE_SPELLINGS_SQL = f"""{_CLEAN},
names AS (
  SELECT franchise, lower(trim(nfc_normalize(franchise))) AS plain, count(*) AS n, {total_sql('st_units')} AS u, {total_sql('st_retail_usd')} AS s
  FROM clean WHERE franchise IS NOT NULL GROUP BY franchise)
SELECT franchise, first_value(franchise) OVER (PARTITION BY plain ORDER BY n DESC, franchise), n, u, s
FROM names QUALIFY count(*) OVER (PARTITION BY plain) > 1"""

__all__ = [
    "FRANCHISE_SPELLINGS_SQL",
    "GROWTH_DRIVERS_SQL",
    "GROWTH_HISTORY_SQL",
    "PRICE_RESPONSE_SQL",
    "REPORTING_GAPS_SQL",
    "SAME_WEEK_LAST_YEAR_SQL",
]
