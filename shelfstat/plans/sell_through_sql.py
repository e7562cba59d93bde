"""Reference SQL (DuckDB dialect) for the sell-through jobs.

Each constant states, over tables registered as views under their own names,
what one job returns. Tests run them on DuckDB and compare with the Spark
jobs. They state the same rules as the operators: lenient parsing, exact
copies removed over all columns, periods by rank among distinct weeks,
decimal sums that are 0 over only nulls, null ratios at a zero base.
"""

from __future__ import annotations


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


_ISO = r"^(\d{4}-\d{1,2}-\d{1,2})( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$"
_US = r"^\d{1,2}/\d{1,2}/\d{4}$"
_NUM = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"


def date_text_sql(c: str) -> str:
    t = _trim(c)
    return (
        f"CASE WHEN regexp_matches({t}, '{_ISO}') "
        f"THEN CAST(try_strptime(regexp_extract({t}, '{_ISO}', 1), '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_matches({t}, '{_US}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END"
    )


def number_text_sql(c: str) -> str:
    t = _trim(c)
    return (
        f"CASE WHEN regexp_matches({t}, '{_NUM}') AND abs(TRY_CAST({t} AS DOUBLE)) < 1e22 "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def finite_sql(c: str) -> str:
    return f"CASE WHEN isfinite({c}) AND abs({c}) < 1e22 THEN {c} END"


def total_sql(c: str) -> str:
    return f"CAST(COALESCE(SUM(CAST({c} AS DECIMAL(28,6))), 0) AS DOUBLE)"


def dec_sum_sql(c: str) -> str:
    return f"COALESCE(SUM(CAST({c} AS DECIMAL(28,6))), 0)"


RAW_PARSED = f"""raw_parsed AS (
  SELECT {date_text_sql('week_end')} AS week, year, retailer, franchise, sku, description, stores,
         {number_text_sql('st_units')} AS st_units, {number_text_sql('st_retail_usd')} AS st_retail_usd
  FROM sell_through_raw)"""

RAW_PARSED_NO_YEAR = f"""raw_parsed AS (
  SELECT {date_text_sql('week_end')} AS week, retailer, franchise, sku, description, stores,
         {number_text_sql('st_units')} AS st_units, {number_text_sql('st_retail_usd')} AS st_retail_usd
  FROM sell_through_raw)"""

TYPED_PARSED = f"""raw_parsed AS (
  SELECT CAST(week_end AS DATE) AS week, year, retailer, franchise, sku,
         {finite_sql('st_units')} AS st_units, {finite_sql('st_retail_usd')} AS st_retail_usd
  FROM sell_through_typed)"""


def periods_sql(weeks_from: str = "raw_parsed", period_weeks: int = 52) -> str:
    return f"""weeks AS (SELECT DISTINCT week FROM {weeks_from} WHERE week IS NOT NULL),
lookup AS (
  SELECT week, CASE WHEN rn <= {period_weeks} THEN 'TTM' ELSE 'LY' END AS period
  FROM (SELECT week, row_number() OVER (ORDER BY week DESC) AS rn FROM weeks) AS ranked
  WHERE rn <= {2 * period_weeks})"""


LABELLED = """clean AS (SELECT DISTINCT * FROM raw_parsed),
labelled AS (
  SELECT c.*, CASE WHEN c.week IS NULL THEN NULL ELSE COALESCE(l.period, 'PY') END AS period
  FROM clean AS c LEFT JOIN lookup AS l ON c.week = l.week),
included AS (SELECT * FROM labelled WHERE period IN ('TTM', 'LY'))"""


def prelude(parsed: str = RAW_PARSED, period_weeks: int = 52) -> str:
    return f"WITH {parsed},\n{periods_sql('raw_parsed', period_weeks)},\n{LABELLED}"


def analytical_sql(key: str = "franchise", source: str = "included", head: str | None = None) -> str:
    head = head if head is not None else prelude()
    return f"""{head},
sums AS (
  SELECT {key},
    {dec_sum_sql("CASE WHEN period = 'LY' THEN st_retail_usd END")} AS ly_s,
    {dec_sum_sql("CASE WHEN period = 'TTM' THEN st_retail_usd END")} AS ttm_s,
    {dec_sum_sql("CASE WHEN period = 'LY' THEN st_units END")} AS ly_u,
    {dec_sum_sql("CASE WHEN period = 'TTM' THEN st_units END")} AS ttm_u
  FROM {source} WHERE {key} IS NOT NULL GROUP BY {key}),
tot AS (SELECT CAST(SUM(ly_s) AS DOUBLE) AS s_ly, CAST(SUM(ttm_s) AS DOUBLE) AS s_ttm FROM sums),
d AS (SELECT {key}, CAST(ly_s AS DOUBLE) AS LY_Sales, CAST(ttm_s AS DOUBLE) AS TTM_Sales,
             CAST(ly_u AS DOUBLE) AS LY_Units, CAST(ttm_u AS DOUBLE) AS TTM_Units FROM sums)
SELECT {key}, LY_Sales, TTM_Sales, LY_Units, TTM_Units,
  CASE WHEN LY_Sales <> 0 THEN (TTM_Sales - LY_Sales) / LY_Sales END AS Sales_Growth,
  CASE WHEN LY_Units <> 0 THEN (TTM_Units - LY_Units) / LY_Units END AS Units_Growth,
  CASE WHEN s_ly <> 0 THEN (TTM_Sales - LY_Sales) / s_ly END AS CTG,
  CASE WHEN s_ttm <> 0 THEN TTM_Sales / s_ttm END AS Distribution
FROM d CROSS JOIN tot"""


def summary_sql(key: str, head: str | None = None) -> str:
    head = head if head is not None else prelude()
    return f"""{head}
SELECT {key}, {total_sql('st_units')} AS Units, {total_sql('st_retail_usd')} AS Sales
FROM included WHERE {key} IS NOT NULL GROUP BY {key}"""


def average_price_sql(keys: str = "week, franchise", head: str | None = None) -> str:
    head = head if head is not None else prelude()
    cond = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return f"""{head},
s AS (SELECT {keys}, {total_sql('st_units')} AS Sum_Units, {total_sql('st_retail_usd')} AS Sum_Sales
      FROM included WHERE {cond} GROUP BY {keys})
SELECT {keys}, Sum_Units, Sum_Sales, CASE WHEN Sum_Units <> 0 THEN Sum_Sales / Sum_Units END AS Average_Price FROM s"""


def crosstab_sql(measure: str, column: str) -> str:
    return f"""{prelude()}
SELECT franchise,
  {total_sql(f"CASE WHEN period = 'LY' THEN {column} END")} AS LY_{measure},
  {total_sql(f"CASE WHEN period = 'TTM' THEN {column} END")} AS TTM_{measure}
FROM included WHERE franchise IS NOT NULL GROUP BY franchise"""


def quality_sql(parsed: str = RAW_PARSED, units: str = "st_units", sales: str = "st_retail_usd") -> str:
    return f"""{prelude(parsed)},
m AS (
  SELECT
    (SELECT count(*) FROM raw_parsed) - (SELECT count(*) FROM labelled) AS dup,
    count_if(st_units < 0) AS neg_u, count_if(st_retail_usd < 0) AS neg_s,
    count(DISTINCT week) AS wk_all, count(DISTINCT CASE WHEN period IN ('TTM','LY') THEN week END) AS wk_inc,
    max(week) AS latest, min(week) AS earliest,
    CAST({dec_sum_sql("CASE WHEN period IN ('TTM','LY') THEN st_units END")} AS DOUBLE) AS units,
    CAST({dec_sum_sql("CASE WHEN period IN ('TTM','LY') THEN st_retail_usd END")} AS DOUBLE) AS sales
  FROM labelled)
SELECT Metric, Value FROM (
  SELECT 0 AS pos, 'Duplicate rows removed' AS Metric, CAST(dup AS VARCHAR) AS Value FROM m
  UNION ALL SELECT 1, 'Negative {units} rows', CAST(neg_u AS VARCHAR) FROM m
  UNION ALL SELECT 2, 'Negative {sales} rows', CAST(neg_s AS VARCHAR) FROM m
  UNION ALL SELECT 3, 'Distinct weeks (full data)', CAST(wk_all AS VARCHAR) FROM m
  UNION ALL SELECT 4, 'Distinct weeks (included only)', CAST(wk_inc AS VARCHAR) FROM m
  UNION ALL SELECT 5, 'Latest week (full data)', strftime(latest, '%Y-%m-%d') FROM m
  UNION ALL SELECT 6, 'Earliest week (full data)', strftime(earliest, '%Y-%m-%d') FROM m
  UNION ALL SELECT 7, 'Overall Units (included)', format('{{:,.0f}}', units) FROM m
  UNION ALL SELECT 8, 'Overall Sales (included)', '$' || format('{{:,.2f}}', sales) FROM m
) AS lines ORDER BY pos"""


CLEAN_SELL_THROUGH_SQL = f"WITH {RAW_PARSED}\nSELECT DISTINCT * FROM raw_parsed"

TYPED_CLEAN_ROWS_SQL = f"WITH {TYPED_PARSED}\nSELECT DISTINCT * FROM raw_parsed"

PARSE_WEEK_END_SQL = f"""SELECT week_end, {date_text_sql('week_end')} AS week
FROM (SELECT DISTINCT week_end FROM sell_through_raw WHERE week_end IS NOT NULL) AS t"""

PARSE_MEASURE_SQL = f"""SELECT raw, {number_text_sql('raw')} AS value FROM (
  SELECT st_units AS raw FROM sell_through_raw WHERE st_units IS NOT NULL
  UNION SELECT st_retail_usd FROM sell_through_raw WHERE st_retail_usd IS NOT NULL) AS t"""

DISTINCT_WEEKS_SQL = f"WITH {RAW_PARSED}\nSELECT DISTINCT week FROM raw_parsed WHERE week IS NOT NULL"

DUPLICATE_COUNT_SQL = f"""WITH {RAW_PARSED}
SELECT CAST((SELECT count(*) FROM raw_parsed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_parsed) AS d) AS BIGINT) AS duplicates"""

UNPARSED_VALUES_SQL = f"""SELECT "Column", Value, CAST(count(*) AS BIGINT) AS "Rows" FROM (
  SELECT 'week_end' AS "Column", week_end AS Value FROM sell_through_raw
    WHERE week_end IS NOT NULL AND ({date_text_sql('week_end')}) IS NULL
  UNION ALL SELECT 'st_units', st_units FROM sell_through_raw
    WHERE st_units IS NOT NULL AND ({number_text_sql('st_units')}) IS NULL
  UNION ALL SELECT 'st_retail_usd', st_retail_usd FROM sell_through_raw
    WHERE st_retail_usd IS NOT NULL AND ({number_text_sql('st_retail_usd')}) IS NULL
) AS bad GROUP BY "Column", Value"""

ANALYTICAL_TABLE_SQL = analytical_sql()
QUARTER_OVER_QUARTER_SQL = analytical_sql(head=prelude(RAW_PARSED, 13))
RETAILER_ANALYTICAL_TABLE_SQL = analytical_sql("retailer")
SKU_ANALYTICAL_TABLE_SQL = analytical_sql("sku")
TYPED_ANALYTICAL_REPORT_SQL = analytical_sql(head=prelude(TYPED_PARSED))

COMBINED_ANALYTICAL_TABLE_SQL = analytical_sql(
    head=f"""WITH {RAW_PARSED.replace('raw_parsed AS', 'sheet_parsed AS')},
{TYPED_PARSED.replace('raw_parsed AS', 'typed_parsed AS')},
all_weeks AS (SELECT week FROM sheet_parsed UNION ALL SELECT week FROM typed_parsed),
{periods_sql('all_weeks')},
both_clean AS (
  SELECT week, year, retailer, franchise, sku, st_units, st_retail_usd FROM (SELECT DISTINCT * FROM sheet_parsed) AS a
  UNION ALL SELECT * FROM (SELECT DISTINCT * FROM typed_parsed) AS b),
included AS (
  SELECT c.*, l.period FROM both_clean AS c JOIN lookup AS l ON c.week = l.week)"""
)

FRANCHISE_GROWTH_SQL = f"SELECT franchise, Sales_Growth, Units_Growth FROM ({ANALYTICAL_TABLE_SQL}) AS a"
CONTRIBUTION_TO_GROWTH_SQL = f"SELECT franchise, CTG FROM ({ANALYTICAL_TABLE_SQL}) AS a"
SALES_DISTRIBUTION_SQL = f"SELECT franchise, Distribution FROM ({ANALYTICAL_TABLE_SQL}) AS a"
ANALYTICAL_RANK_SQL = f"""SELECT franchise, TTM_Sales,
  CAST(row_number() OVER (ORDER BY TTM_Sales DESC, franchise ASC) AS INTEGER) AS Position
FROM ({ANALYTICAL_TABLE_SQL}) AS a"""
MERGE_CROSSTABS_SQL = f"SELECT franchise, LY_Sales, TTM_Sales, LY_Units, TTM_Units FROM ({ANALYTICAL_TABLE_SQL}) AS a"

CROSSTAB_SALES_SQL = crosstab_sql("Sales", "st_retail_usd")
CROSSTAB_UNITS_SQL = crosstab_sql("Units", "st_units")

AVERAGE_PRICE_SQL = average_price_sql()
RETAILER_AVERAGE_PRICE_SQL = average_price_sql("week, retailer, franchise")
FORECAST_INPUT_EXPORT_SQL = f"SELECT week, franchise, Sum_Units FROM ({AVERAGE_PRICE_SQL}) AS a"
SERIES_AS_INPUT_SQL = f"SELECT franchise AS ID, week AS ds, Sum_Units AS y FROM ({AVERAGE_PRICE_SQL}) AS a"
FORECAST_ROW_CHECK_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS actual, CAST(1052 AS BIGINT) AS expected, count(*) = 1052 AS ok
FROM ({AVERAGE_PRICE_SQL}) AS a"""

OVERALL_TOTALS_SQL = f"""{prelude()}
SELECT {total_sql('st_units')} AS Units, {total_sql('st_retail_usd')} AS Sales FROM included"""
FRANCHISE_SUMMARY_SQL = summary_sql("franchise")
YEAR_SUMMARY_SQL = summary_sql("year")
WEEKLY_SUMMARY_SQL = summary_sql("week")
CALENDAR_YEAR_SUMMARY_SQL = f"""{prelude(RAW_PARSED_NO_YEAR)}
SELECT CAST(year(week) AS INTEGER) AS year, {total_sql('st_units')} AS Units, {total_sql('st_retail_usd')} AS Sales
FROM included GROUP BY year(week)"""

SUMMARY_RECONCILIATION_SQL = f"""{prelude()},
t AS (SELECT
  {dec_sum_sql('st_units')} AS u, {dec_sum_sql('st_retail_usd')} AS s,
  {dec_sum_sql('CASE WHEN franchise IS NOT NULL THEN st_units END')} AS u_f,
  {dec_sum_sql('CASE WHEN franchise IS NOT NULL THEN st_retail_usd END')} AS s_f,
  {dec_sum_sql('CASE WHEN year IS NOT NULL THEN st_units END')} AS u_y,
  {dec_sum_sql('CASE WHEN year IS NOT NULL THEN st_retail_usd END')} AS s_y,
  {dec_sum_sql('st_units')} AS u_p, {dec_sum_sql('st_retail_usd')} AS s_p,
  {dec_sum_sql('st_units')} AS u_w, {dec_sum_sql('st_retail_usd')} AS s_w
  FROM included)
SELECT 'franchise' AS summary, CAST(u_f AS DOUBLE) AS Units, CAST(s_f AS DOUBLE) AS Sales,
       CAST(u - u_f AS DOUBLE) AS units_gap, CAST(s - s_f AS DOUBLE) AS sales_gap FROM t
UNION ALL SELECT 'year', CAST(u_y AS DOUBLE), CAST(s_y AS DOUBLE), CAST(u - u_y AS DOUBLE), CAST(s - s_y AS DOUBLE) FROM t
UNION ALL SELECT 'period', CAST(u_p AS DOUBLE), CAST(s_p AS DOUBLE), CAST(u - u_p AS DOUBLE), CAST(s - s_p AS DOUBLE) FROM t
UNION ALL SELECT 'week', CAST(u_w AS DOUBLE), CAST(s_w AS DOUBLE), CAST(u - u_w AS DOUBLE), CAST(s - s_w AS DOUBLE) FROM t"""

NULL_PROFILE_SQL = f"""{prelude()}
SELECT "Column", Null_Count FROM (
  SELECT 0 AS pos, 'week' AS "Column", CAST(count_if(week IS NULL) AS BIGINT) AS Null_Count FROM labelled
  UNION ALL SELECT 1, 'franchise', CAST(count_if(franchise IS NULL) AS BIGINT) FROM labelled
  UNION ALL SELECT 2, 'st_retail_usd', CAST(count_if(st_retail_usd IS NULL) AS BIGINT) FROM labelled
  UNION ALL SELECT 3, 'st_units', CAST(count_if(st_units IS NULL) AS BIGINT) FROM labelled
  UNION ALL SELECT 4, 'year', CAST(count_if(year IS NULL) AS BIGINT) FROM labelled
  UNION ALL SELECT 5, 'Week Mapping', CAST(count_if(period IS NULL) AS BIGINT) FROM labelled
) AS p ORDER BY pos"""

NEGATIVE_COUNTS_SQL = f"""{prelude()}
SELECT CAST(count_if(st_units < 0) AS BIGINT) AS negative_units, CAST(count_if(st_retail_usd < 0) AS BIGINT) AS negative_sales
FROM labelled"""

WEEK_COVERAGE_SQL = f"""{prelude()}
SELECT CAST(count(DISTINCT week) AS BIGINT) AS weeks_all,
       CAST(count(DISTINCT CASE WHEN period IN ('TTM','LY') THEN week END) AS BIGINT) AS weeks_included,
       max(week) AS latest_week, min(week) AS earliest_week
FROM labelled"""

RUN_METRICS_SQL = f"""{prelude()}
SELECT CAST(count(*) AS BIGINT) AS rows_exported, CAST(count(DISTINCT week) AS BIGINT) AS weeks_included FROM included"""

QUALITY_SUMMARY_SQL = quality_sql()
TYPED_QUALITY_SUMMARY_SQL = quality_sql(TYPED_PARSED)

STREAM_WEEKLY_FRANCHISE_TOTALS_SQL = f"""WITH {RAW_PARSED}, clean AS (SELECT DISTINCT * FROM raw_parsed)
SELECT week, franchise, {total_sql('st_units')} AS Units, {total_sql('st_retail_usd')} AS Sales
FROM clean WHERE week IS NOT NULL AND franchise IS NOT NULL GROUP BY week, franchise"""
