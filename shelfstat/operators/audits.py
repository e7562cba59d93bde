"""Checks of the feed itself: weeks that were not reported and names that are spelled in several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.config import ReportSettings
from shelfstat.functions.totals import total
from shelfstat.operators.changes import calendar_week


def _c(name: str) -> F.Column:
    return F.col(f"`{name}`")


def reporting_gaps(parsed: DataFrame, settings: ReportSettings = ReportSettings(), reporter: str = "retailer") -> DataFrame:
    """Runs of calendar weeks in which a retailer reported nothing of a line that it reported before and after.

    Copies of rows don't matter here, so only the distinct (retailer, line,
    week) triples are shuffled.
    """
    cols = settings.columns
    keys = [reporter, cols.franchise]
    known = parsed.where(" and ".join(f"`{name}` is not null" for name in [*keys, cols.week]))
    reported = known.select(*map(_c, keys), calendar_week(_c(cols.week)).alias("_ended")).distinct()
    following = F.lead("_ended").over(Window.partitionBy(*map(_c, keys)).orderBy("_ended"))
    return (
        reported.withColumn("_next", following)
        .where(F.datediff("_next", "_ended") > 7)
        .select(
            *map(_c, keys),
            F.date_add("_ended", 7).alias("first_missing"),
            F.date_sub("_next", 7).alias("last_missing"),
            (F.datediff("_next", "_ended") / 7 - 1).cast("long").alias("weeks"),
        )
    )


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names composed to one Unicode form, without white space around them, in lower case."""
    return names.map(lambda name: unicodedata.normalize("NFC", name).strip().lower(), na_action="ignore")


def spellings(clean: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """Every stored name of a product line that has several, with its rows and sales and the line's main name.

    The main name has most rows, then comes first in code-point order. Names
    are compared after the rows were summed by name, so Python sees each
    stored name once.
    """
    cols = settings.columns
    names = clean.where(_c(cols.franchise).isNotNull()).groupBy(_c(cols.franchise)).agg(
        F.count("*").alias("Rows"), total(_c(cols.units)).alias("Units"), total(_c(cols.sales)).alias("Sales")
    )
    line = Window.partitionBy("_plain")
    first = F.min(F.struct(-F.col("Rows"), _c(cols.franchise).alias("name"))).over(line)["name"]
    found = names.withColumn("_plain", plain_name(_c(cols.franchise))).withColumns({"main": first, "_names": F.count("*").over(line)})
    return found.where("_names > 1").select(_c(cols.franchise), "main", "Rows", "Units", "Sales")
