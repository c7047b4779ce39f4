"""Streams of landed files and exactly-once sinks built on micro-batch ids.

Landed purchase and review files are read with Spark's file source, which
records in its checkpoint which files every micro-batch took.  A restarted
query therefore resumes after the last committed batch; a batch that was
started but not committed is re-run with the same files and the same id.

Sinks written from ``foreachBatch`` put each batch into its own folder
``<table>/batch_id=<id>`` and overwrite that folder, so re-running a batch
replaces its earlier partial output instead of adding to it.  Reading the table
root gives every batch exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PURCHASE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in (
        "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
        "source_file",
    )]
    + [T.StructField("landed_at", T.TimestampNTZType(), True)]
)

REVIEW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("cid", "review_str", "review_id")]
    + [T.StructField("landed_at", T.TimestampNTZType(), True)]
)

# The batch that a stored row came with, read from its folder's name.
BATCH_ID = T.StructField("batch_id", T.LongType())


def landed_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch into its own folder of ``table``, replacing any earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def read_batches(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    batches: Iterable[int] | None = None,
    except_batch: int | None = None,
) -> DataFrame:
    """All committed batches of a batch-folder table, some of them or all but one.

    The batch id is among the columns if ``schema`` names it.  Folders of other batches than ``batches`` aren't listed.

    Columns the batches were partitioned by are read from the folder names.
    """
    path = table.rstrip("/")
    try:
        stored = [f for f in schema.fields if f.name != BATCH_ID.name] + [BATCH_ID]
        folders = [path] if batches is None else [f"{path}/batch_id={b}" for b in batches]
        df = spark.read.schema(T.StructType(stored)).option("basePath", path).parquet(*folders)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    if except_batch is not None:
        df = df.where(F.col("batch_id") != except_batch)
    return df.select(*[f.name for f in schema.fields])


def latest_per_key(spark: SparkSession, changes: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current value of every key from a changelog written batch by batch.

    The row of the highest batch id wins; the choice is a ``max`` over a struct,
    so it is made during partial aggregation.
    """
    rows = read_batches(spark, changes, T.StructType([*schema.fields, BATCH_ID]))
    value_cols = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max(F.struct("batch_id", *value_cols)).alias("v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


def trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Process what has landed and stop, or look for new files every 30 seconds."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to process everything landed so far."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
