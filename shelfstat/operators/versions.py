"""Sales rows that later exports repeat or restate.

Exports are ordered by the time they landed, then by path. ``files`` names
them in the columns ``path`` and ``modified_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.config import ReportSettings
from shelfstat.functions.totals import total
from shelfstat.operators.clean import drop_exact_duplicates

LANDED = ("modified_at", "path")


def _c(name: str) -> F.Column:
    return F.col(f"`{name}`")


def restated_sales(parsed: DataFrame, files: DataFrame, settings: ReportSettings = ReportSettings(), article: str = "sku") -> DataFrame:
    """Current sales per week and article: those of the last export that has it, beside the change from the one before.

    ``parsed`` holds typed rows with the ``path`` of their export. Copies are
    removed within an export only. Rows are summed by export first, so an
    article's week has one row for each export that names it.
    """
    cols = settings.columns
    keys = [cols.week, cols.franchise, article]
    known = parsed.where(" and ".join(f"`{name}` is not null" for name in keys))
    sums = drop_exact_duplicates(known).groupBy(*map(_c, keys), "path").agg(total(_c(cols.units)).alias("Units"), total(_c(cols.sales)).alias("Sales"))
    item = Window.partitionBy(*map(_c, keys))
    newest = item.orderBy(*[F.desc(name) for name in LANDED])
    change = lambda measure: F.col(measure) - F.lead(measure).over(newest)
    versions = sums.join(files.select(*LANDED), "path").withColumns(
        {
            "exports": F.count("*").over(item),
            "Units_Change": change("Units"),
            "Sales_Change": change("Sales"),
            "_version": F.row_number().over(newest),
        }
    )
    return versions.where("_version = 1").select(*map(_c, keys), "path", "Units", "Sales", "exports", "Units_Change", "Sales_Change")


def load_log(parsed: DataFrame, files: DataFrame, errors: DataFrame, settings: ReportSettings = ReportSettings()) -> DataFrame:
    """What each export added: one row per file with its rows, bad rows, new rows and their sales.

    ``parsed`` holds typed rows, copies included, with the ``path`` of their
    export; ``errors`` names the exports that gave no rows (``path, kind``). A
    row is new in the first export that holds it.
    """
    cols = settings.columns
    unread = _c(cols.week).isNull() | _c(cols.units).isNull() | _c(cols.sales).isNull()
    counts = parsed.groupBy("path").agg(
        F.count("*").alias("Rows"), F.count_if(unread).alias("Bad_Rows"), F.min(_c(cols.week)).alias("first_week"), F.max(_c(cols.week)).alias("last_week")
    )
    values = [_c(name) for name in parsed.columns if name != "path"]
    landed = drop_exact_duplicates(parsed).join(files.select(*LANDED), "path")
    firsts = landed.groupBy(*values).agg(F.min(F.struct(*LANDED))["path"].alias("path"))
    new = firsts.groupBy("path").agg(F.count("*").alias("New_Rows"), total(_c(cols.units)).alias("Units"), total(_c(cols.sales)).alias("Sales"))
    status = F.when(F.col("kind") == "missing_sheet", "sheet missing").when(F.col("kind").isNotNull(), F.col("kind")).otherwise("loaded")
    log = files.select("path").join(errors.select("path", "kind"), "path", "left").join(counts, "path", "left").join(new, "path", "left")
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    return log.select("path", status.alias("status"), *map(number, ("Rows", "Bad_Rows", "New_Rows")), "first_week", "last_week", *map(number, ("Units", "Sales")))
