"""The customer metric table: checks, deduplication, latest values, changes and publishing.

The metric table holds one snapshot of the customer metric per run date.  It is
partitioned by ``insert_date``, so a run's snapshot can be appended or replaced
as one partition without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import is_iso_date, parse_iso_date
from patronage.plans import behavior
from patronage.schemas import RUN_DATE_MAX_LENGTH, USER_BEHAVIOR_METRIC
from patronage.sources import catalog, files, tables

SNAPSHOT_COLUMNS = USER_BEHAVIOR_METRIC.names


def metric_snapshot_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct snapshot row with its number of copies."""
    return tables.snapshots(spark, root).groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


METRIC_SNAPSHOT_DEDUP_SQL = """
SELECT costumerid, amount_spent, review_score, review_count, insert_date, count(*) AS copies
FROM metric_snapshots GROUP BY ALL
"""


def metric_snapshot_check(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: rows, doubled rows, customers, swapped-looking rows, null spend, date validity."""
    distinct = tables.snapshots(spark, root).groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    return (
        distinct.groupBy("insert_date")
        .agg(
            F.sum(n).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("costumerid").alias("customers"),
            F.sum(F.when(F.col("review_score") > F.col("review_count"), n).otherwise(0)).cast("bigint").alias("score_above_count"),
            F.sum(F.when(F.col("amount_spent").isNull(), n).otherwise(0)).cast("bigint").alias("null_spend"),
        )
        .select(
            "insert_date",
            "rows",
            (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
            "customers",
            "score_above_count",
            "null_spend",
            is_iso_date("insert_date").alias("valid_date"),
        )
    )


METRIC_SNAPSHOT_CHECK_SQL = r"""
SELECT insert_date, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM metric_snapshots d WHERE d.insert_date = m.insert_date)) AS duplicate_rows,
       count(DISTINCT costumerid) AS customers,
       count(*) FILTER (WHERE review_score > review_count) AS score_above_count,
       count(*) FILTER (WHERE amount_spent IS NULL) AS null_spend,
       coalesce(regexp_full_match(insert_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_strptime(insert_date, '%Y-%m-%d') IS NOT NULL, false) AS valid_date
FROM metric_snapshots m GROUP BY insert_date
"""


def metric_snapshot_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's metric from its most recent run with a real date.

    Ties within that run go to the largest spend (nulls lowest), then count, then
    score: one ``max`` over a struct, so the choice is made during partial
    aggregation without sorting any customer's rows.
    """
    snaps = tables.snapshots(spark, root).withColumn("run_date", parse_iso_date("insert_date"))
    best = F.max(F.struct("run_date", "amount_spent", "review_count", "review_score"))
    return (
        snaps.where(F.col("run_date").isNotNull())
        .groupBy("costumerid")
        .agg(best.alias("b"))
        .select("costumerid", "b.amount_spent", "b.review_score", "b.review_count", "b.run_date")
    )


METRIC_SNAPSHOT_LATEST_SQL = r"""
WITH v AS (
  SELECT DISTINCT costumerid, amount_spent, review_score, review_count, CAST(try_strptime(insert_date, '%Y-%m-%d') AS DATE) AS run_date
  FROM metric_snapshots WHERE regexp_full_match(insert_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(insert_date, '%Y-%m-%d') IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY costumerid ORDER BY run_date DESC, amount_spent DESC NULLS LAST,
                                review_count DESC, review_score DESC) AS rn FROM v
)
SELECT costumerid, amount_spent, review_score, review_count, run_date FROM r WHERE rn = 1
"""


def metric_snapshot_change(
    spark: SparkSession, root: str, before: str = "2021-10-31", after: str = "2021-11-15"
) -> DataFrame:
    """Per customer, spend and review count in two runs and their change."""
    distinct = tables.snapshots(spark, root).where(F.col("insert_date").isin(before, after)).distinct()
    is_before = F.col("insert_date") == before
    is_after = F.col("insert_date") == after
    agg = distinct.groupBy("costumerid").agg(
        F.sum(F.when(is_before, F.col("amount_spent"))).alias("spend_before"),
        F.sum(F.when(is_after, F.col("amount_spent"))).alias("spend_after"),
        F.sum(F.when(is_before, F.col("review_count"))).alias("count_before"),
        F.sum(F.when(is_after, F.col("review_count"))).alias("count_after"),
    )
    return agg.select(
        "costumerid",
        "spend_before",
        "spend_after",
        (F.col("spend_after") - F.col("spend_before")).alias("spend_change"),
        "count_before",
        "count_after",
        (F.col("count_after") - F.col("count_before")).alias("count_change"),
    )


METRIC_SNAPSHOT_CHANGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM metric_snapshots WHERE insert_date IN ('2021-10-31', '2021-11-15')),
a AS (
  SELECT costumerid,
         CAST(sum(amount_spent) FILTER (WHERE insert_date = '2021-10-31') AS BIGINT) AS spend_before,
         CAST(sum(amount_spent) FILTER (WHERE insert_date = '2021-11-15') AS BIGINT) AS spend_after,
         CAST(sum(review_count) FILTER (WHERE insert_date = '2021-10-31') AS BIGINT) AS count_before,
         CAST(sum(review_count) FILTER (WHERE insert_date = '2021-11-15') AS BIGINT) AS count_after
  FROM d GROUP BY costumerid
)
SELECT costumerid, spend_before, spend_after, spend_after - spend_before AS spend_change,
       count_before, count_after, count_after - count_before AS count_change
FROM a
"""


def ensure_metric_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the metric table, partitioned by run date, if it does not exist."""
    catalog.ensure_table(spark, table, USER_BEHAVIOR_METRIC, location=location, partitioned_by=["insert_date"])


def as_snapshot(metric: DataFrame) -> DataFrame:
    """Map a dated metric to the table's columns by name (the table lists score before count)."""
    return metric.select(
        F.col("customer_id").alias("costumerid"),
        "amount_spent",
        "review_score",
        "review_count",
        "insert_date",
    )


def publish_metric(
    spark: SparkSession,
    purchases_csv: str,
    reviews_csv: str,
    output: str,
    table: str,
    run_date: str,
    *,
    location: str | None = None,
) -> DataFrame:
    """Compute the dated metric, write it, and append every written data file to the table.

    One application does all of it: compute and write the result files, list
    the data files under the output folder (markers skipped, any number of
    files), read them with the result's schema, align columns to the table by
    name and append.  Returns the whole table afterwards.
    """
    if len(run_date) > RUN_DATE_MAX_LENGTH:
        raise ValueError(f"run dates are at most {RUN_DATE_MAX_LENGTH} characters")
    ensure_metric_table(spark, table, location)
    behavior.run_metric_job(spark, purchases_csv, reviews_csv, output, run_date)
    paths = [r["path"] for r in files.list_data_files(spark, output).select("path").collect()]
    if paths:
        written = files.read_csv(spark, paths, header=False, schema=behavior.DATED_METRIC_SCHEMA)
        catalog.append_by_name(as_snapshot(written), table)
    return spark.table(table)


def replace_snapshot(
    spark: SparkSession,
    purchases_csv: str,
    reviews_csv: str,
    output: str,
    table: str,
    run_date: str,
    *,
    location: str | None = None,
) -> DataFrame:
    """Rerunnable publish: the run date's partition is replaced by a fresh computation.

    Other runs are untouched, running twice leaves the same table, and if the
    computation fails the earlier rows stay.
    """
    ensure_metric_table(spark, table, location)
    fresh = behavior.run_metric_job(spark, purchases_csv, reviews_csv, output, run_date)
    return replace_run(spark, fresh, table, run_date)


def replace_run(spark: SparkSession, metric: DataFrame, table: str, run_date: str) -> DataFrame:
    """Replace the run date's partition of the metric table with ``metric`` (a dated metric).

    The metric is computed and saved before the table is touched.  Its files are
    then written beside the old ones, which go only when the write is committed,
    so a failure at any point leaves the earlier rows.  Other runs are
    untouched and repeating it leaves the same table.
    """
    fresh = as_snapshot(metric.withColumn("insert_date", F.lit(run_date))).checkpoint()
    partition = "PARTITION (insert_date = '{}')".format(run_date.replace("\\", "\\\\").replace("'", "\\'"))
    if fresh.isEmpty():
        # a dynamic overwrite replaces only partitions that have new rows
        none = "SELECT 0L, 0L, 0L, 0L WHERE false"
        spark.sql(f"INSERT OVERWRITE TABLE {table} {partition} {none}")
        return spark.table(table)
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    location = details.where(F.col("col_name") == "Location").first()["data_type"]
    writer = fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("insert_date")
    writer.parquet(location)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition}")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def metric_snapshot_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per real run date: customers, total spend, reviews and positive share.

    Rows appended twice count once.  A row whose score exceeds its count was
    stored with the two swapped, so it is read with them swapped back.  Run dates
    that are not real ``yyyy-MM-dd`` dates are left out.
    """
    distinct = (
        tables.snapshots(spark, root)
        .withColumn("run_date", parse_iso_date("insert_date"))
        .where(F.col("run_date").isNotNull())
        .distinct()
    )
    score, count = F.col("review_score"), F.col("review_count")
    return (
        distinct.groupBy("run_date")
        .agg(
            F.countDistinct("costumerid").alias("customers"),
            F.sum("amount_spent").alias("total_spend"),
            F.sum(F.greatest(score, count)).alias("reviews"),
            F.sum(F.least(score, count)).alias("positive"),
        )
        .withColumn("positive_share", F.col("positive") / F.col("reviews"))
    )


METRIC_SNAPSHOT_TREND_SQL = r"""
WITH d AS (
  SELECT DISTINCT costumerid, amount_spent, review_score, review_count, insert_date,
         CAST(try_strptime(insert_date, '%Y-%m-%d') AS DATE) AS run_date
  FROM metric_snapshots
  WHERE regexp_full_match(insert_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(insert_date, '%Y-%m-%d') IS NOT NULL
)
SELECT run_date, count(DISTINCT costumerid) AS customers, CAST(sum(amount_spent) AS BIGINT) AS total_spend,
       CAST(sum(greatest(review_score, review_count)) AS BIGINT) AS reviews,
       CAST(sum(least(review_score, review_count)) AS BIGINT) AS positive,
       sum(least(review_score, review_count)) / sum(greatest(review_score, review_count)) AS positive_share
FROM d GROUP BY run_date
"""
