"""Sums by period, product line, year and week; crosstabs and average price.

Every sum ignores nulls and is 0 when a group has only nulls. Groups with a
null key are left out of key-grouped outputs. The functions accept either
row-level tables or pre-aggregated tables whose measure columns hold partial
sums, since a sum of partial sums is the same sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.config import ReportSettings, SalesColumns
from shelfstat.functions.totals import exact_sum, ratio, total


def _c(name: str) -> F.Column:
    return F.col(f"`{name}`")


def summarize(
    df: DataFrame,
    keys: list[str],
    units: str,
    sales: str,
    units_name: str = "Units",
    sales_name: str = "Sales",
) -> DataFrame:
    """Units and Sales per key, null keys left out."""
    kept = df
    for k in keys:
        kept = kept.where(_c(k).isNotNull())
    return kept.groupBy(*[_c(k) for k in keys]).agg(
        total(_c(units)).alias(units_name), total(_c(sales)).alias(sales_name)
    )


def period_franchise_totals(included: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """Sales and units by period and product line."""
    cols = settings.columns
    return summarize(included, [cols.period, cols.franchise], cols.units, cols.sales)


def crosstab(totals: DataFrame, key: str, period: str, measure: str, periods: tuple[str, ...]) -> DataFrame:
    """One row per key, one column per period (prior first), 0 where absent.

    ``totals`` holds one row per (period, key) with the measure summed.
    """
    return totals.where(_c(key).isNotNull()).groupBy(_c(key)).agg(
        *[total(F.when(_c(period) == p, _c(measure))).alias(f"{p}_{measure}") for p in periods]
    )


def crosstab_sales(totals: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    current, prior = settings.periods
    cols = settings.columns
    return crosstab(totals, cols.franchise, cols.period, "Sales", (prior, current))


def crosstab_units(totals: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    current, prior = settings.periods
    cols = settings.columns
    return crosstab(totals, cols.franchise, cols.period, "Units", (prior, current))


def merge_crosstabs(sales: DataFrame, units: DataFrame, key: str = "franchise") -> DataFrame:
    """Full outer match of the two crosstabs on the key, gaps set to 0."""
    joined = sales.join(units, on=key, how="full")
    measures = [c for c in sales.columns if c != key] + [c for c in units.columns if c != key]
    return joined.select(_c(key), *[F.coalesce(_c(m), F.lit(0.0)).alias(m) for m in measures])


def average_price(
    included: DataFrame,
    settings: ReportSettings = ReportSettings(),
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Weekly Sum_Units, Sum_Sales and their ratio per product line.

    Average_Price is the ratio of the sums, null when Sum_Units is 0.
    """
    cols = settings.columns
    keys = [cols.week, *extra_keys, cols.franchise]
    sums = summarize(included, keys, cols.units, cols.sales, "Sum_Units", "Sum_Sales")
    return sums.withColumn("Average_Price", ratio(F.col("Sum_Sales"), F.col("Sum_Units")))


def forecast_input(avg_price: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """Weekly units per product line, the model's input."""
    cols = settings.columns
    return avg_price.select(_c(cols.week), _c(cols.franchise), F.col("Sum_Units"))


def overall_totals(included: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """Grand totals of included units and sales; null product lines count."""
    return included.agg(total(_c(cols.units)).alias("Units"), total(_c(cols.sales)).alias("Sales"))


def franchise_summary(included: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    return summarize(included, [cols.franchise], cols.units, cols.sales)


def year_summary(included: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    return summarize(included, [cols.year], cols.units, cols.sales)


def period_summary(included: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    return summarize(included, [cols.period], cols.units, cols.sales)


def weekly_summary(included: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    return summarize(included, [cols.week], cols.units, cols.sales)


def summary_reconciliation(included: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """Column totals of the four summaries and their gap to the overall totals.

    The franchise gap is the null-franchise rows' sums, the year gap the
    null-year rows' sums; the period and week gaps are 0. All four totals
    come from one pass over the rows, as exact decimal sums: the total of a
    summary's column is the sum over the rows whose key is not null.
    """
    keyed = {"franchise": cols.franchise, "year": cols.year, "period": cols.period, "week": cols.week}
    aggs = [exact_sum(_c(cols.units)).alias("_u"), exact_sum(_c(cols.sales)).alias("_s")]
    for name, key in keyed.items():
        aggs.append(exact_sum(F.when(_c(key).isNotNull(), _c(cols.units))).alias(f"_u_{name}"))
        aggs.append(exact_sum(F.when(_c(key).isNotNull(), _c(cols.sales))).alias(f"_s_{name}"))
    one = included.agg(*aggs)
    entries = ", ".join(f"'{n}', `_u_{n}`, `_s_{n}`" for n in keyed)
    stacked = one.select(
        "_u", "_s", F.expr(f"stack({len(keyed)}, {entries}) AS (summary, _units, _sales)")
    )
    return stacked.select(
        "summary",
        F.col("_units").cast("double").alias("Units"),
        F.col("_sales").cast("double").alias("Sales"),
        (F.col("_u") - F.col("_units")).cast("double").alias("units_gap"),
        (F.col("_s") - F.col("_sales")).cast("double").alias("sales_gap"),
    )
