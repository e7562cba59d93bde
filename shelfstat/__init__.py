"""shelfstat: weekly retail sell-through analytics on Spark.

The package turns raw weekly sales rows (one row per retailer, article and
week end) into a cleaned table, labels the newest 52 observed weeks TTM and
the 52 before them LY, and reports year-over-year growth, contribution to
growth, share of sales, average price and data quality. It also fits an
additive trend and seasonality model to every weekly series in parallel.

Every operator is a lazy DataFrame function; jobs in ``shelfstat.plans``
compose them and write report tables.
"""

from shelfstat.config import SalesColumns, ReportSettings

__all__ = ["SalesColumns", "ReportSettings"]
