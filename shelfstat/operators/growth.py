"""The year-over-year table: TTM against LY per product line.

Sales_Growth and Units_Growth are (TTM - LY) / LY, null at a zero base; a
negative base keeps its sign. CTG is each line's sales change over the
total LY sales of all lines, Distribution its share of total TTM sales; a
column is null on every row when its total is 0.

The four period sums come from one conditional aggregate, so the two
crosstabs and their merge cost a single shuffle on the key. The column
totals are a scalar subquery over that aggregate: a global partial
aggregate, never a window that moves all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.config import ReportSettings
from shelfstat.functions.totals import SUM_TYPE, exact_sum, ratio

ANALYTICAL_MEASURES = ("LY_Sales", "TTM_Sales", "LY_Units", "TTM_Units")


def _c(name: str) -> F.Column:
    return F.col(f"`{name}`")


def period_sums(included: DataFrame, settings: ReportSettings = ReportSettings(), key: str | None = None) -> DataFrame:
    """LY and TTM sums of sales and units per key, as exact decimals."""
    cols = settings.columns
    key = key or cols.franchise
    current, prior = settings.periods
    period = _c(cols.period)
    return (
        included.where(_c(key).isNotNull())
        .groupBy(_c(key))
        .agg(
            exact_sum(F.when(period == prior, _c(cols.sales))).alias("LY_Sales"),
            exact_sum(F.when(period == current, _c(cols.sales))).alias("TTM_Sales"),
            exact_sum(F.when(period == prior, _c(cols.units))).alias("LY_Units"),
            exact_sum(F.when(period == current, _c(cols.units))).alias("TTM_Units"),
        )
    )


def growth(current: F.Column, prior: F.Column) -> F.Column:
    """(current - prior) / prior, null when prior is 0."""
    return ratio(current - prior, prior)


def contribution_to_growth(current: F.Column, prior: F.Column, prior_total: F.Column) -> F.Column:
    """(current - prior) / total prior; null on every row when that total is 0."""
    return ratio(current - prior, prior_total)


def sales_distribution(current: F.Column, current_total: F.Column) -> F.Column:
    """current / total current; null on every row when that total is 0."""
    return ratio(current, current_total)


def analytical_table(
    included: DataFrame, settings: ReportSettings = ReportSettings(), key: str | None = None
) -> DataFrame:
    """Nine columns per key: four period sums, two growths, CTG, Distribution."""
    key = key or settings.columns.franchise
    sums = period_sums(included, settings, key)
    totals = sums.agg(F.sum("LY_Sales").alias("ly"), F.sum("TTM_Sales").alias("ttm"))
    ly_total = totals.select(F.col("ly").cast(T.DoubleType())).scalar()
    ttm_total = totals.select(F.col("ttm").cast(T.DoubleType())).scalar()
    d = {m: F.col(m).cast(T.DoubleType()) for m in ANALYTICAL_MEASURES}
    return sums.select(
        _c(key),
        d["LY_Sales"].alias("LY_Sales"),
        d["TTM_Sales"].alias("TTM_Sales"),
        d["LY_Units"].alias("LY_Units"),
        d["TTM_Units"].alias("TTM_Units"),
        growth(d["TTM_Sales"], d["LY_Sales"]).alias("Sales_Growth"),
        growth(d["TTM_Units"], d["LY_Units"]).alias("Units_Growth"),
        contribution_to_growth(d["TTM_Sales"], d["LY_Sales"], ly_total).alias("CTG"),
        sales_distribution(d["TTM_Sales"], ttm_total).alias("Distribution"),
    )


def analytical_rank(analytical: DataFrame, key: str = "franchise") -> DataFrame:
    """Report position 1, 2, 3 ... by TTM_Sales descending, ties by key.

    A global rank over the table's rows (one per product line).
    """
    order = Window.orderBy(F.col("TTM_Sales").desc(), _c(key).asc())
    return analytical.select(
        _c(key), F.col("TTM_Sales"), F.row_number().over(order).cast(T.IntegerType()).alias("Position")
    )


def order_analytical(analytical: DataFrame, key: str = "franchise") -> DataFrame:
    """Report order: TTM_Sales descending, ties by key."""
    return analytical.orderBy(F.col("TTM_Sales").desc(), _c(key).asc())


__all__ = [
    "ANALYTICAL_MEASURES",
    "SUM_TYPE",
    "analytical_rank",
    "analytical_table",
    "contribution_to_growth",
    "growth",
    "order_analytical",
    "period_sums",
    "sales_distribution",
]
