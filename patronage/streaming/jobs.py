"""Streaming jobs: ingest, classification, running totals, daily revenue and the metric.

Each ``start_*`` function starts a query and returns it; with
``available_now=True`` the query processes everything landed so far and
stops, which suits scheduled runs; otherwise it keeps running.  Progress lives
in the checkpoint folder, so stopping and restarting never loses or repeats a
row.  The ``read_*`` functions give the maintained result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.dates import parse_invoice_time
from patronage.functions.numbers import exact_amount, money, price_whole, quantity_whole
from patronage.functions.text import positive_flag
from patronage.operators import cleaning
from patronage.operators.lines import EXACT_LINES_SQL
from patronage.operators.metrics import METRIC_COLUMNS, join_metrics, with_run_date
from patronage.plans.behavior import USER_BEHAVIOR_METRIC_DATED_SQL
from patronage.plans.purchases import STRICT_SQL, WHOLE_LINES_SQL
from patronage.plans import snapshots
from patronage.plans.reviews import FLAG_SQL
from patronage.schemas import PURCHASES_STRICT, struct_type
from patronage.streaming.landing import (
    BATCH_ID,
    PURCHASE_SCHEMA,
    REVIEW_SCHEMA,
    landed_stream,
    latest_per_key,
    read_batches,
    trigger,
    write_batch,
)

# A purchase line landing more than this long after its invoice time misses
# its day's revenue and goes to the late-lines output instead.
ON_TIME_HOURS = 72


# --- strict purchase ingest -------------------------------------------------

INGEST_SCHEMA = T.StructType(
    struct_type(PURCHASES_STRICT).fields
    + [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())]
)
QUARANTINE_SCHEMA = T.StructType(PURCHASE_SCHEMA.fields + [T.StructField("reject_reason", T.StringType())])


def start_purchase_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Conform landed purchase rows to the strict types; valid rows to ``target``, refused to ``quarantine``.

    Each batch is conformed once and cached for its two writes; the text as
    delivered is kept of refused rows only.
    """
    stream = landed_stream(spark, source, PURCHASE_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        conformed = cleaning.conform_strict(batch, keep=batch.columns)
        refused_text = {
            f"raw_{c}": F.when(F.col("reject_reason").isNotNull(), F.col(f"raw_{c}"))
            for c in batch.columns
            if c not in ("source_file", "landed_at")
        }
        both = conformed.withColumns(refused_text).persist()
        try:
            valid = both.where(F.col("reject_reason").isNull()).select(
                *PURCHASES_STRICT.names, F.col("raw_source_file").alias("source_file"), F.col("raw_landed_at").alias("landed_at")
            )
            refused = both.where(F.col("reject_reason").isNotNull()).select(
                *[F.col(f"raw_{c}").alias(c) for c in batch.columns], "reject_reason"
            )
            write_batch(valid, target, batch_id)
            write_batch(refused, quarantine, batch_id)
        finally:
            both.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, INGEST_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, QUARANTINE_SCHEMA)


# --- review classification --------------------------------------------------

CLASSIFIED_SCHEMA = T.StructType(
    [
        T.StructField("cid", T.StringType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("positive_review", T.IntegerType()),
    ]
)


def start_review_classify(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Classify landed reviews and append the flags with the exactly-once Parquet file sink."""
    stream = landed_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger)
    flagged = stream.select("cid", "review_id", "landed_at", positive_flag("review_str").alias("positive_review"))
    writer = flagged.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return trigger(writer.outputMode("append"), available_now).start()


def read_classified(spark: SparkSession, target: str) -> DataFrame:
    """The committed classified reviews (the sink's log hides partial files)."""
    return spark.read.schema(CLASSIFIED_SCHEMA).parquet(target)


# --- running whole-number spend ---------------------------------------------

SPEND_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("amount_spent", T.LongType()),
        T.StructField("lines", T.LongType()),
    ]
)


def _spend_totals(stream: DataFrame) -> DataFrame:
    amount = F.try_multiply(quantity_whole("Quantity"), price_whole("UnitPrice"))
    return stream.groupBy("CustomerID").agg(F.try_sum(amount).alias("amount_spent"), F.count(F.lit(1)).alias("lines"))


def start_customer_spend(
    spark: SparkSession,
    source: str,
    changes: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep running whole-number spend and line counts per raw customer key.

    The totals live in the state store (one row per key); every batch writes
    the keys it changed to the ``changes`` log.
    """
    totals = _spend_totals(landed_stream(spark, source, PURCHASE_SCHEMA, max_files_per_trigger))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, changes, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return trigger(writer, available_now).start()


def read_customer_spend(spark: SparkSession, changes: str) -> DataFrame:
    """Current spend per raw customer key; the null key is one row."""
    return latest_per_key(spark, changes, SPEND_SCHEMA, ["CustomerID"])


# --- daily revenue with late lines set aside ----------------------------------

DAY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_date", T.DateType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 10)),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
LATE_SCHEMA = T.StructType(PURCHASE_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def start_daily_revenue(
    spark: SparkSession,
    source: str,
    on_time: str,
    late: str,
    checkpoint: str,
    *,
    finished: str | None = None,
    on_time_hours: int = ON_TIME_HOURS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Split landed purchase lines into on-time lines per invoice day and a late-lines output.

    A line is on time when it lands within ``on_time_hours`` of its invoice
    time; that is decided per line, so it does not depend on how lines are
    grouped into batches.  Lines without a readable time, or landing later,
    go to ``late`` with the reason.

    With ``finished``, every batch also records how far landing has progressed
    and writes the totals of each day that can no longer receive on-time lines
    (its end plus the allowance lies before the latest landing) to
    ``finished``, a per-batch log read as the latest row per day.
    """
    stream = landed_stream(spark, source, PURCHASE_SCHEMA, max_files_per_trigger)
    invoice_time = parse_invoice_time("InvoiceDate")
    delay = F.timestamp_diff("MICROSECOND", invoice_time, F.col("landed_at"))
    reason = F.when(invoice_time.isNull(), F.lit("unparsable")).when(
        delay > on_time_hours * 3_600_000_000, F.lit("late")
    )
    tagged = stream.select("*", reason.alias("reason"), F.to_date(invoice_time).alias("invoice_date"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # Sorted by day inside each file, so the Parquet statistics let a
        # read of a few days skip the row groups of all other days.
        write_batch(
            batch.where(F.col("reason").isNull())
            .select(
                "invoice_date",
                "InvoiceNo",
                exact_amount("Quantity", "UnitPrice").alias("amount"),
                "landed_at",
            )
            .sortWithinPartitions("invoice_date"),
            on_time,
            batch_id,
        )
        write_batch(batch.where(F.col("reason").isNotNull()).drop("invoice_date"), late, batch_id)
        if finished:
            # taken from the two stored outputs, of which only these columns are read
            latest = F.max("landed_at").alias("landed_at")
            progress = read_batches(spark, on_time, DAY_LINE_SCHEMA, batches=[batch_id]).groupBy("invoice_date").agg(latest)
            late_lines = read_batches(spark, late, LATE_SCHEMA, batches=[batch_id])
            horizon = progress.select("landed_at").union(late_lines.select("landed_at")).agg(latest)
            horizon = horizon.select(F.lit(None).cast("date").alias("invoice_date"), "landed_at")
            write_batch(progress.unionByName(horizon), _progress(finished), batch_id)
            _finish_days(spark, on_time, finished, on_time_hours, batch_id)

    writer = tagged.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


# Per batch: the invoice days it brought on-time lines for, and (with a null
# day) the latest landing time it saw.
PROGRESS_SCHEMA = T.StructType(
    [T.StructField("invoice_date", T.DateType()), T.StructField("landed_at", T.TimestampNTZType())]
)
FINISHED_SCHEMA = T.StructType(
    [
        T.StructField("invoice_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("invoices", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)


def _progress(finished: str) -> str:
    return finished.rstrip("/") + "-progress"


def _day_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("InvoiceNo").alias("invoices"),
        money("amount").alias("revenue"),
    )


def _finish_days(spark: SparkSession, on_time: str, finished: str, on_time_hours: int, batch_id: int) -> None:
    """Write the totals of days that closed, and correct finished days this batch touched.

    A day closes once landing has passed its end plus the allowance.  Should a
    file land out of order and still bring on-time lines for a finished day,
    that day's totals are written again, so the finished days always equal the
    exact totals of their on-time lines.  The days to write come from the small
    per-batch progress records, which also tell the batches that brought lines
    for them; only those are read, filtered to the days.
    """
    progress = read_batches(spark, _progress(finished), T.StructType(PROGRESS_SCHEMA.fields + [BATCH_ID]))
    horizon = progress.select(F.max("landed_at")).scalar()
    allowance = F.expr(f"INTERVAL {24 + on_time_hours} HOURS")
    # a batch that runs again must not take days for finished that only its own first run wrote
    done = read_batches(spark, finished, FINISHED_SCHEMA, except_batch=batch_id).select("invoice_date").distinct()
    seen = progress.where(F.col("invoice_date").isNotNull()).select("invoice_date").distinct()
    closed = seen.where(F.col("invoice_date").cast("timestamp_ntz") + allowance < horizon).join(
        done, "invoice_date", "left_anti"
    )
    touched = (
        read_batches(spark, _progress(finished), PROGRESS_SCHEMA, batches=[batch_id])
        .where(F.col("invoice_date").isNotNull())
        .select("invoice_date")
        .join(done, "invoice_date", "left_semi")
    )
    days = [r[0] for r in closed.unionByName(touched).distinct().collect()]
    if not days:
        return
    of_days = F.col("invoice_date").isin(days)
    batches = [r[0] for r in progress.where(of_days).select("batch_id").distinct().collect()]
    lines = read_batches(spark, on_time, DAY_LINE_SCHEMA, batches=batches).where(of_days)
    write_batch(_day_totals(lines).coalesce(1), finished, batch_id)


def read_finished_days(spark: SparkSession, finished: str) -> DataFrame:
    """Days whose totals were finalised (latest totals per day), one row per day."""
    return latest_per_key(spark, finished, FINISHED_SCHEMA, ["invoice_date"])


def read_daily_revenue(spark: SparkSession, on_time: str, *, on_time_hours: int = ON_TIME_HOURS) -> DataFrame:
    """Lines, invoices and exact revenue per invoice day over all on-time lines.

    ``final`` is true for days that can no longer change: lines have landed
    later than the day's end plus the on-time allowance.
    """
    lines = read_batches(spark, on_time, DAY_LINE_SCHEMA)
    horizon = lines.select(F.max("landed_at")).scalar()
    day_end = F.col("invoice_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {24 + on_time_hours} HOURS")
    return _day_totals(lines).withColumn("final", F.coalesce(day_end < horizon, F.lit(False)))


def read_late_lines(spark: SparkSession, late: str) -> DataFrame:
    return read_batches(spark, late, LATE_SCHEMA)


# --- the customer behaviour metric --------------------------------------------

STATS_SCHEMA = T.StructType(
    [
        T.StructField("cid", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("review_score", T.LongType()),
    ]
)


def start_user_behavior_metric(
    spark: SparkSession,
    purchases_source: str,
    reviews_source: str,
    spend_changes: str,
    stats_changes: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Two running aggregates, spend per purchase key and review stats per reviewer key."""
    spend_q = start_customer_spend(
        spark,
        purchases_source,
        spend_changes,
        checkpoint.rstrip("/") + "/spend",
        available_now=available_now,
        max_files_per_trigger=max_files_per_trigger,
    )
    reviews = landed_stream(spark, reviews_source, REVIEW_SCHEMA, max_files_per_trigger)
    stats = reviews.groupBy("cid").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum(positive_flag("review_str")).cast("bigint").alias("review_score")
    )
    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, stats_changes, batch_id))
        .option("checkpointLocation", checkpoint.rstrip("/") + "/stats")
    )
    return [spend_q, trigger(writer, available_now).start()]


def read_user_behavior_metric(
    spark: SparkSession,
    spend_changes: str,
    stats_changes: str,
    run_date: str,
) -> DataFrame:
    """The dated metric from the current running totals: keys present in both, exact text match."""
    spend = read_customer_spend(spark, spend_changes).drop("lines")
    stats = latest_per_key(spark, stats_changes, STATS_SCHEMA, ["cid"])
    return with_run_date(join_metrics(spend, stats).select(*METRIC_COLUMNS), run_date)


__all__ = [
    "start_purchase_ingest",
    "read_ingested",
    "read_quarantine",
    "start_review_classify",
    "read_classified",
    "start_customer_spend",
    "read_customer_spend",
    "start_daily_revenue",
    "read_daily_revenue",
    "read_finished_days",
    "read_late_lines",
    "start_user_behavior_metric",
    "read_user_behavior_metric",
    "publish_streamed_metric",
]


# The maintained results stated in DuckDB SQL over the whole landed tables.

STREAMING_PURCHASE_INGEST_SQL = (
    "WITH "
    + STRICT_SQL
    + """
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country,
       source_file, landed_at
FROM strict WHERE reject_reason IS NULL
"""
)

STREAMING_REVIEW_CLASSIFY_SQL = (
    "SELECT cid, review_id, landed_at, " + FLAG_SQL + " AS positive_review FROM movie_reviews"
)

STREAMING_CUSTOMER_SPEND_SQL = (
    "WITH "
    + WHOLE_LINES_SQL
    + """
SELECT CustomerID, CAST(sum(qty * price) AS BIGINT) AS amount_spent, count(*) AS lines FROM whole GROUP BY CustomerID
"""
)

STREAMING_DAILY_REVENUE_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """
SELECT CAST(invoice_time AS DATE) AS invoice_date, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS revenue
FROM exact_lines
WHERE invoice_time IS NOT NULL AND date_diff('microsecond', invoice_time, landed_at) <= 72 * 3600000000
GROUP BY 1
"""
)

STREAMING_USER_BEHAVIOR_METRIC_SQL = USER_BEHAVIOR_METRIC_DATED_SQL


def publish_streamed_metric(
    spark: SparkSession,
    spend_changes: str,
    stats_changes: str,
    table: str,
    run_date: str,
    *,
    location: str | None = None,
) -> DataFrame:
    """Replace the run date's partition of the metric table with the streamed metric.

    Run it after a streaming run; the table then holds the current metric for
    that date without recomputing it from the delivered files.
    """
    snapshots.ensure_metric_table(spark, table, location)
    metric = read_user_behavior_metric(spark, spend_changes, stats_changes, run_date)
    return snapshots.replace_run(spark, metric, table, run_date)
