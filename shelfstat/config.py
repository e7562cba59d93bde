"""Column names and run settings shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class SalesColumns:
    """Names of the columns a sell-through feed carries.

    ``source_week`` is the raw week-end column; after cleaning it is called
    ``week``. ``label_week`` is a redundant week label that cleaning drops.
    The defaults match the exported sheet; the original workbook header
    (``Week End``, ``Franchise``, ``ST_Units`` ...) is ``WORKBOOK_HEADER``.
    """

    source_week: str = "week_end"
    label_week: str = "week"
    week: str = "week"
    franchise: str = "franchise"
    units: str = "st_units"
    sales: str = "st_retail_usd"
    year: str = "year"
    period: str = "Week Mapping"
    include: str = "Include"

    def required(self) -> tuple[str, ...]:
        return (self.source_week, self.franchise, self.units, self.sales)

    def with_key(self, key: str) -> "SalesColumns":
        """The same feed grouped by another column (retailer, sku ...)."""
        return replace(self, franchise=key)


# Header of the original workbook sheet, kept as written there.
WORKBOOK_HEADER = SalesColumns(
    source_week="Week End",
    label_week="Week",
    week="Week",
    franchise="Franchise",
    units="ST_Units",
    sales="ST_Retail_$",
    year="Year",
)


@dataclass(frozen=True)
class ReportSettings:
    """Run settings.

    period_weeks: weeks per reporting period; ranks 1..p are TTM, p+1..2p LY.
    horizon_days: daily future dates appended to every forecast series.
    export_forecast_input / run_forecast: the two switches of the model job;
        modelling needs the exported input, so on/off is rejected up front.
    expected_forecast_rows: row count the model output is checked against.
    """

    period_weeks: int = 52
    horizon_days: int = 365
    export_forecast_input: bool = True
    run_forecast: bool = True
    expected_forecast_rows: int = 1052
    periods: tuple[str, str] = ("TTM", "LY")
    older_period: str = "PY"
    columns: SalesColumns = field(default_factory=SalesColumns)

    def __post_init__(self) -> None:
        if self.period_weeks < 1:
            raise ValueError("period_weeks must be at least 1")
        if self.horizon_days < 0:
            raise ValueError("horizon_days must not be negative")

    def validate_switches(self) -> None:
        if self.run_forecast and not self.export_forecast_input:
            raise ValueError(
                "run_forecast is on but export_forecast_input is off: the model "
                "reads the exported forecast input, so turn the export on."
            )
