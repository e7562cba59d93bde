"""Table sources: Parquet tables by name and workbook files."""
