"""The customer behaviour metric job.

Reads the delivered purchase and review CSV files (every column as text),
computes per customer key the whole-number spend, review count and positive
review count, optionally stamps the run date, and writes one headerless CSV
part file, replacing earlier output.

Run it as a Spark application::

    spark-submit -m patronage.plans.behavior --purchases P --reviews R --output O --date 2021-11-30
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.numbers import customer_number, money
from patronage.functions.text import positive_flag
from patronage.operators.lines import EXACT_LINES_SQL, exact_lines
from patronage.operators.metrics import METRIC_COLUMNS, user_behavior, with_run_date
from patronage.sources import files, tables

DEFAULT_RUN_DATE = "2021-11-00"

METRIC_SCHEMA = "customer_id bigint, amount_spent bigint, review_count bigint, review_score bigint"
DATED_METRIC_SCHEMA = METRIC_SCHEMA + ", insert_date string"


# The metric stated in DuckDB SQL over the delivered tables, as an independent
# statement of what the job returns (the run date is appended by the caller).
USER_BEHAVIOR_METRIC_SQL = r"""
WITH lines AS (
  SELECT NULLIF(CustomerID, '') AS CustomerID,
         TRY_CAST(regexp_replace(Quantity, '[^A-Za-z0-9_]', '', 'g') AS BIGINT) AS qty,
         CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*)')
              THEN CASE WHEN split_part(trim(UnitPrice), '.', 1) IN ('', '+', '-') THEN 0
                        ELSE TRY_CAST(split_part(trim(UnitPrice), '.', 1) AS BIGINT) END
         END AS price
  FROM purchase_lines
), spend AS (
  SELECT CustomerID, CAST(sum(qty * price) AS BIGINT) AS amount_spent
  FROM lines GROUP BY 1
), opinion AS (
  SELECT NULLIF(cid, '') AS cid, count(*) AS review_count,
         CAST(sum(CASE WHEN regexp_matches(lower(review_str),
                                           '(^|[ \t\n\x0B\f\r])good([ \t\n\x0B\f\r]|$)')
                       THEN 1 ELSE 0 END) AS BIGINT) AS review_score
  FROM movie_reviews GROUP BY 1
)
SELECT CASE WHEN regexp_full_match(trim(CustomerID), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*)')
            THEN CASE WHEN split_part(trim(CustomerID), '.', 1) IN ('', '+', '-') THEN 0
                      ELSE TRY_CAST(split_part(trim(CustomerID), '.', 1) AS BIGINT) END
       END AS customer_id,
       amount_spent, review_count, review_score
FROM spend JOIN opinion ON CustomerID = cid
"""

USER_BEHAVIOR_METRIC_DATED_SQL = (
    "SELECT *, '" + DEFAULT_RUN_DATE + "' AS insert_date FROM (" + USER_BEHAVIOR_METRIC_SQL + ")"
)


def compute_metric(
    spark: SparkSession, purchases_csv: str, reviews_csv: str, run_date: str | None = None
) -> DataFrame:
    """The metric as a lazy DataFrame over the delivered CSV files."""
    purchases = files.read_csv(spark, purchases_csv)
    reviews = files.read_csv(spark, reviews_csv, multiline=True)
    metric = user_behavior(purchases, reviews).select(*METRIC_COLUMNS)
    return metric if run_date is None else with_run_date(metric, run_date)


def compute_metric_from_tables(
    spark: SparkSession, purchases_table: str, reviews_table: str, run_date: str | None = None
) -> DataFrame:
    """The metric over landed catalog tables of the delivered files.

    When both tables are bucketed by their customer key with the same bucket
    count, Spark plans the aggregations and the join without a shuffle.
    """
    metric = user_behavior(spark.table(purchases_table), spark.table(reviews_table)).select(*METRIC_COLUMNS)
    return metric if run_date is None else with_run_date(metric, run_date)


def run_metric_job(
    spark: SparkSession,
    purchases_csv: str,
    reviews_csv: str,
    output: str,
    run_date: str | None = None,
) -> DataFrame:
    """Compute the metric, write it as one headerless CSV part file and read it back."""
    metric = compute_metric(spark, purchases_csv, reviews_csv, run_date)
    files.write_csv(metric, output, header=False, single_file=True)
    schema = METRIC_SCHEMA if run_date is None else DATED_METRIC_SCHEMA
    return files.read_csv(spark, output, header=False, schema=schema)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Compute the dated customer behaviour metric.")
    parser.add_argument("--purchases", required=True, help="purchase CSV file or folder")
    parser.add_argument("--reviews", required=True, help="review CSV file or folder")
    parser.add_argument("--output", required=True, help="output folder, replaced on every run")
    parser.add_argument("--date", default=DEFAULT_RUN_DATE, help="run date text stamped on every row")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("user-behavior-metric").getOrCreate()
    run_metric_job(spark, args.purchases, args.reviews, args.output, args.date)
    return 0


if __name__ == "__main__":
    sys.exit(main())



def user_behavior_metric_normalized(spark: SparkSession, root: str) -> DataFrame:
    """The customer metric over normalised customer numbers and exact signed spend.

    Purchase and review keys are trimmed and read as numbers (``12345.0`` and
    ``' 12345'`` are customer 12345), so spellings the exact-text metric keeps
    apart are joined; spend is the exact sum of signed quantity times decimal
    price, rounded to cents, so returns subtract.  One row per customer number
    present in both inputs.
    """
    spend = (
        exact_lines(tables.purchases(spark, root))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money("amount").alias("spend"), F.count(F.lit(1)).alias("lines"))
    )
    stats = (
        tables.reviews(spark, root)
        .select(customer_number("cid").alias("customer_id"), positive_flag("review_str").alias("flag"))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("flag").cast("bigint").alias("review_score"))
    )
    return spend.join(stats, "customer_id").select("customer_id", "spend", "lines", "review_count", "review_score")


USER_BEHAVIOR_METRIC_NORMALIZED_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + r""", spend AS (
  SELECT customer_id, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS spend, count(*) AS lines
  FROM exact_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), stats AS (
  SELECT TRY_CAST(regexp_extract(trim(cid), '^([0-9]+)', 1) AS BIGINT) AS customer_id, count(*) AS review_count,
         CAST(sum(CASE WHEN regexp_matches(lower(review_str), '(^|[ \t\n\x0B\f\r])good([ \t\n\x0B\f\r]|$)')
                       THEN 1 ELSE 0 END) AS BIGINT) AS review_score
  FROM movie_reviews WHERE regexp_full_match(trim(cid), '[0-9]+([.]0+)?') GROUP BY 1
)
SELECT customer_id, spend, lines, review_count, review_score FROM spend JOIN stats USING (customer_id)
"""
)
