"""Access to a folder of Parquet tables laid out as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs, each with the columns it holds when delivered.
PURCHASE_CSV_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]
PURCHASE_COLUMNS = PURCHASE_CSV_COLUMNS + ["source_file", "landed_at"]
REVIEW_CSV_COLUMNS = ["cid", "review_str", "review_id"]
REVIEW_COLUMNS = REVIEW_CSV_COLUMNS + ["landed_at"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the table folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_lines")


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_reviews")


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_ratings")


def prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_prices")


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_snapshots")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")
