"""Matching review log entries to their reviews while both keep landing.

The two streams are joined as they are.  A row waits in the join's state only
while its counterpart can still land; what neither stream can match any more is
forgotten, and a log entry that found no review is given out without one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.text import positive_flag
from patronage.plans.reviews import FLAG_SQL
from patronage.streaming.landing import REVIEW_SCHEMA, landed_stream, trigger

LOG_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("log", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
MATCHED_SCHEMA = T.StructType(
    [*LOG_SCHEMA.fields, T.StructField("cid", T.StringType()), T.StructField("positive_review", T.IntegerType())]
)

#: Landing time of the row that ends a stream.
END = datetime(9000, 1, 1)


def _event_time(landed_at: str) -> Column:
    """A landing time without zone as the instant that a watermark needs, the same in every session."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col(landed_at)))


def match_reviews_to_logs(logs: DataFrame, reviews: DataFrame, within_hours: int = 6) -> DataFrame:
    """Each log entry with ``cid`` and ``positive_review`` of its review, null if there is none.

    They belong together if they have the same ``review_id`` and landed at most
    ``within_hours`` apart, whichever came first.  Copies of a review count
    once, copies of an entry stay.  Works on streams and on whole tables.  Each
    stream has to land in order, give or take ``within_hours``; a stream that
    runs ahead waits for the other.
    """
    delay = f"{within_hours} hours"
    entries = logs.withColumn("logged", _event_time("landed_at")).withWatermark("logged", delay)
    scored = reviews.select(
        F.col("review_id").alias("of_review"), "cid", positive_flag("review_str").alias("positive_review"), _event_time("landed_at").alias("written")
    )
    scored = scored.withWatermark("written", delay).dropDuplicates(["of_review", "written"])
    near = F.expr(f"written BETWEEN logged - INTERVAL {delay} AND logged + INTERVAL {delay}")
    matched = entries.join(scored, (F.col("review_id") == F.col("of_review")) & near, "left")
    # named by its event time, so that the row that ends a stream gets as far as the watermark
    return matched.where(F.year("logged") < END.year).select(*MATCHED_SCHEMA.names)


def start_matching(
    spark: SparkSession,
    logs_source: str,
    reviews_source: str,
    target: str,
    checkpoint: str,
    *,
    within_hours: int = 6,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append matched log entries to ``target`` as logs and reviews land; each entry is written once."""
    logs = landed_stream(spark, logs_source, LOG_SCHEMA, max_files_per_trigger)
    reviews = landed_stream(spark, reviews_source, REVIEW_SCHEMA, max_files_per_trigger)
    matched = match_reviews_to_logs(logs, reviews, within_hours)
    writer = matched.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return trigger(writer.outputMode("append"), available_now).start()


def end_streams(spark: SparkSession, logs_source: str, reviews_source: str) -> None:
    """Land a last row in both folders, after which entries still waiting are given out and nothing more is taken."""
    for folder, schema in ((logs_source, LOG_SCHEMA), (reviews_source, REVIEW_SCHEMA)):
        row = {name: END if name == "landed_at" else None for name in schema.names}
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)


def read_matched(spark: SparkSession, target: str) -> DataFrame:
    """The matched log entries given out so far."""
    return spark.read.schema(MATCHED_SCHEMA).parquet(target)


STREAMING_MATCH_REVIEWS_TO_LOGS_SQL = (
    "WITH scored AS (SELECT DISTINCT review_id, landed_at, cid, "
    + FLAG_SQL
    + """ AS positive_review FROM movie_reviews)
SELECT l.review_id, l.log, l.landed_at, s.cid, s.positive_review
FROM review_logs l LEFT JOIN scored s ON l.review_id = s.review_id
 AND abs(date_diff('microsecond', l.landed_at, s.landed_at)) <= 6 * 3600000000
"""
)
