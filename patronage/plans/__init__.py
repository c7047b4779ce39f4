"""End-to-end jobs and reports.

Every job takes a ``SparkSession`` and the folder holding the input tables
(``<root>/<table>.parquet``), or explicit input and output paths, and returns
a DataFrame.
"""
