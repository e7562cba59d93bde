"""Exact sums and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Measures are summed as decimals with six places: the result is exact and
# does not depend on how rows fall into partitions. Parsed measures are below
# 1e22 in magnitude; 32 integer digits leave room for sums of ten billion.
SUM_TYPE = T.DecimalType(38, 6)


def total(c: Column | str) -> Column:
    """Sum that ignores nulls and is 0 when every value is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast(SUM_TYPE)), F.lit(0).cast(SUM_TYPE)).cast(T.DoubleType())


def exact_sum(c: Column | str) -> Column:
    """Decimal sum kept as a decimal, for partial totals that are summed again."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast(SUM_TYPE)), F.lit(0).cast(SUM_TYPE))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator / denominator).otherwise(
        F.lit(None).cast(T.DoubleType())
    )
