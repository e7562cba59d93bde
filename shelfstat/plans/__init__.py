"""Jobs: operators composed over named tables.

Each ``run_*`` function takes a SparkSession and the folder holding the
tables and returns a lazy DataFrame (report jobs write their tables first
and return one of them read back).
"""
