"""A twelve-row sell-through sheet with every cleaning case, and its answers.

Made up for the tests; column names are those of the original workbook
sheet. Run with two-week periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "`Week End` string, `Week` string, `Franchise` string, `SKU` string, `ST_Units` string, `ST_Retail_$` string"

ROWS = [
    ("2024-01-14", "W02", "A", "s1", "10", "100"),  # plain row
    ("2024-01-14 13:45:00", "old", "A", "s1", "10.0", "100.00"),  # equals row 1 once cleaned
    ("2024-01-14", "W02", "A", "s2", "10", "100"),  # differs only by SKU, kept
    ("2024-01-07", "W01", "A", "s1", "-2", "-20"),  # a return
    ("2024-01-07", "W01", "B", "s3", "0", "60"),  # no LY, zero units
    ("2024-01-07", "W01", None, "s4", "5", "1000"),  # null key
    ("2023-12-31", "W52", "A", "s1", "12", "120"),  # LY
    ("2023-12-31", "W52", "C", "s5", "oops", "80"),  # sum of only nulls
    ("2023-12-31", "W52", "C", "s5", "bad", "80"),  # equals the row above once cleaned
    ("2023-12-10", "W49", "D", "s6", "-4", "-40"),  # LY despite the gap; negative base
    ("2023-12-03", "W48", "A", "s1", "-1", "$5"),  # PY, still profiled
    ("not a date", None, "A", "s1", "3", "30"),  # null week
]

ANALYTICAL = {
    "A": (120.0, 180.0, 12.0, 18.0, 0.5, 0.5, 0.375, 0.75),
    "B": (0.0, 60.0, 0.0, 0.0, None, None, 0.375, 0.25),
    "C": (80.0, 0.0, 0.0, 0.0, -1.0, None, -0.5, 0.0),
    "D": (-40.0, 0.0, -4.0, 0.0, -1.0, -1.0, 0.25, 0.0),
}

AVG_PRICE = [
    ("2023-12-10", "D", -4.0, -40.0, 10.0),
    ("2023-12-31", "A", 12.0, 120.0, 10.0),
    ("2023-12-31", "C", 0.0, 80.0, None),
    ("2024-01-07", "A", -2.0, -20.0, 10.0),
    ("2024-01-07", "B", 0.0, 60.0, None),
    ("2024-01-14", "A", 20.0, 200.0, 10.0),
]

FRANCHISE_SUMMARY = [("A", 30.0, 300.0), ("C", 0.0, 80.0), ("B", 0.0, 60.0), ("D", -4.0, -40.0)]
YEAR_SUMMARY = [(2023, 8.0, 160.0), (2024, 23.0, 1240.0)]
PERIOD_SUMMARY = [("TTM", 23.0, 1240.0), ("LY", 8.0, 160.0)]
WEEKLY_SUMMARY = [("2024-01-14", 20.0, 200.0), ("2024-01-07", 3.0, 1040.0), ("2023-12-31", 12.0, 200.0), ("2023-12-10", -4.0, -40.0)]

QUALITY = [
    ("Duplicate rows removed", "2"),
    ("Negative ST_Units rows", "3"),
    ("Negative ST_Retail_$ rows", "2"),
    ("Distinct weeks (full data)", "5"),
    ("Distinct weeks (included only)", "4"),
    ("Latest week (full data)", "2024-01-14"),
    ("Earliest week (full data)", "2023-12-03"),
    ("Overall Units (included)", "31"),
    ("Overall Sales (included)", "$1,400.00"),
]

NULLS = [("Week", 1), ("Franchise", 1), ("ST_Retail_$", 1), ("ST_Units", 1), ("Week Mapping", 1)]


def sheet(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ROWS, SCHEMA)
