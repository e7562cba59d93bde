"""What changed from one year to the next, and why.

Every table starts from sums by week and product line or article, so the
shuffles after cleaning carry one row for each such pair, whatever the number
of sales rows. Sums are exact decimals until a ratio is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.config import ReportSettings
from shelfstat.functions.totals import exact_sum, ratio, total
from shelfstat.operators.clean import drop_exact_duplicates
from shelfstat.operators.growth import contribution_to_growth, growth, sales_distribution

#: Days between a calendar week and the same week a year earlier: 52 whole weeks.
YEAR_DAYS = 364
#: Least units and dollars of an article's week that say something about its price.
LEAST_SUM = 0.001
#: Squared differences of log prices below this are rounding, not price changes.
LEAST_VARIATION = 1e-9


def _c(name: str) -> F.Column:
    return F.col(f"`{name}`")


def calendar_week(day: F.Column) -> F.Column:
    """The Sunday that ends the Monday-to-Sunday week of ``day``."""
    return F.next_day(F.date_sub(day, 1), "Sun")


def growth_drivers(included: DataFrame, settings: ReportSettings = ReportSettings(), article: str = "sku") -> DataFrame:
    """Each product line's sales change split into price, volume and range effects.

    An article sold in both periods changed its price (new units at the new
    price less the old) and its volume (the change in units at the old price).
    The change of an article without positive units in both periods belongs to
    the range. The three effects add up to the change of sales.
    """
    cols = settings.columns
    current, prior = settings.periods
    period = _c(cols.period)
    part = lambda label, measure: exact_sum(F.when(period == label, _c(measure))).cast("double")
    articles = (
        included.where(_c(cols.franchise).isNotNull())
        .groupBy(_c(cols.franchise), _c(article))
        .agg(part(prior, cols.units).alias("u0"), part(prior, cols.sales).alias("s0"), part(current, cols.units).alias("u1"), part(current, cols.sales).alias("s1"))
    )
    sold_in_both = (F.col("u0") > 0) & (F.col("u1") > 0)
    old_price = F.col("s0") / F.col("u0")
    effects = {
        "Sales_Change": F.col("s1") - F.col("s0"),
        "Price_Effect": F.when(sold_in_both, F.col("s1") - F.col("u1") * old_price).otherwise(0.0),
        "Volume_Effect": F.when(sold_in_both, (F.col("u1") - F.col("u0")) * old_price).otherwise(0.0),
        "Range_Effect": F.when(sold_in_both, 0.0).otherwise(F.col("s1") - F.col("s0")),
    }
    return articles.groupBy(_c(cols.franchise)).agg(*[F.sum(effect).alias(name) for name, effect in effects.items()])


def same_week_last_year(
    parsed: DataFrame, settings: ReportSettings = ReportSettings(), weeks_from: DataFrame | None = None, weeks: int = 52
) -> DataFrame:
    """The newest calendar weeks of every product line beside the same weeks a year earlier.

    ``parsed`` holds typed rows, copies included. The reported weeks and their
    partners never overlap, so each row counts in one place and one
    aggregation gives both sides; rows of other weeks are left out before the
    copies are removed.
    """
    cols = settings.columns
    observed = weeks_from if weeks_from is not None else parsed
    newest = observed.agg(F.max(calendar_week(_c(cols.week)))).scalar()
    ended = calendar_week(_c(cols.week))
    age = F.datediff(newest, ended)
    counted = parsed.where((age < 7 * weeks) | ((age >= YEAR_DAYS) & (age < YEAR_DAYS + 7 * weeks)))
    rows = drop_exact_duplicates(counted).where(_c(cols.franchise).isNotNull())
    own = age < 7 * weeks
    week = F.when(own, ended).otherwise(F.date_add(ended, YEAR_DAYS))
    sums = rows.groupBy(week.alias("week"), _c(cols.franchise)).agg(
        total(F.when(own, _c(cols.units))).alias("Units"),
        total(F.when(~own, _c(cols.units))).alias("LY_Units"),
        total(F.when(own, _c(cols.sales))).alias("Sales"),
        total(F.when(~own, _c(cols.sales))).alias("LY_Sales"),
    )
    return sums.withColumns(
        {
            "Units_Growth": growth(F.col("Units"), F.col("LY_Units")),
            "Sales_Growth": growth(F.col("Sales"), F.col("LY_Sales")),
        }
    )


def growth_history(
    clean: DataFrame, settings: ReportSettings = ReportSettings(), weeks_from: DataFrame | None = None
) -> DataFrame:
    """The year-over-year table as it stood in every observed week, one row per (week, line).

    Each week's sums enter the tables of the weeks that follow it: first as
    part of the current period, then of the prior one. A row is repeated at
    most twice ``period_weeks`` times, after the sales rows were summed by week
    and line. ``weeks_from`` supplies the observed weeks (default: ``clean``).
    """
    cols = settings.columns
    p = settings.period_weeks
    known = clean.where(_c(cols.week).isNotNull())
    sums = known.groupBy(_c(cols.week).alias("sold"), _c(cols.franchise)).agg(exact_sum(_c(cols.units)).alias("units"), exact_sum(_c(cols.sales)).alias("sales"))
    # A row for each distinct week: bounded by the days that the data spans.
    observed = (weeks_from if weeks_from is not None else clean).select(_c(cols.week).alias("week")).distinct()
    places = observed.where(F.col("week").isNotNull()).withColumn("place", F.row_number().over(Window.orderBy("week")))
    placed = sums.join(places.withColumnRenamed("week", "sold"), "sold").where(_c(cols.franchise).isNotNull())
    reached = placed.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(2 * p - 1)))).withColumn("place", F.col("place") + F.col("age"))
    part = lambda current, measure: exact_sum(F.when((F.col("age") < p) == F.lit(current), F.col(measure))).cast("double")
    tables = reached.join(places, "place").groupBy("week", _c(cols.franchise)).agg(
        part(False, "sales").alias("LY_Sales"), part(True, "sales").alias("TTM_Sales"), part(False, "units").alias("LY_Units"), part(True, "units").alias("TTM_Units")
    )
    of_week = lambda measure: F.sum(F.col(measure).cast("decimal(38,6)")).over(Window.partitionBy("week")).cast("double")
    prior, current = F.col("LY_Sales"), F.col("TTM_Sales")
    return tables.select(
        "*",
        growth(current, prior).alias("Sales_Growth"),
        growth(F.col("TTM_Units"), F.col("LY_Units")).alias("Units_Growth"),
        contribution_to_growth(current, prior, of_week("LY_Sales")).alias("CTG"),
        sales_distribution(current, of_week("TTM_Sales")).alias("Distribution"),
    )


def price_response(included: DataFrame, settings: ReportSettings = ReportSettings(), article: str = "sku") -> DataFrame:
    """How strongly each line's units react to price: the common slope of log units on log price.

    Every article is compared with its own average, so dear and cheap articles
    of one line don't blur the slope. It is null where no price varies.
    """
    cols = settings.columns
    keys = [cols.franchise, article]
    rows = included.where(" and ".join(f"`{name}` is not null" for name in [*keys, cols.units, cols.sales]))
    weekly = rows.groupBy(*map(_c, keys), _c(cols.week)).agg(total(_c(cols.units)).alias("units"), total(_c(cols.sales)).alias("sales"))
    kept = weekly.where((F.col("units") >= LEAST_SUM) & (F.col("sales") >= LEAST_SUM))
    points = kept.select(*map(_c, keys), F.log(F.col("sales") / F.col("units")).alias("price"), F.log("units").alias("units"))
    articles = points.groupBy(*map(_c, keys)).agg(
        F.count("*").alias("points"), F.covar_pop("price", "units").alias("together"), F.var_pop("price").alias("alone")
    )
    summed = lambda name: F.sum(F.col("points") * F.col(name))
    lines = articles.groupBy(_c(cols.franchise)).agg(F.sum("points").alias("Points"), summed("together").alias("together"), summed("alone").alias("alone"))
    slope = F.when(F.col("alone") >= LEAST_VARIATION, ratio(F.col("together"), F.col("alone")))
    return lines.select(_c(cols.franchise), "Points", slope.alias("Elasticity"))
