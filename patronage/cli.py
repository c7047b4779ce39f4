"""Command line for the file jobs, one sub-command per job.

    spark-submit --py-files patronage.zip patronage/cli.py <command> [options]

Every command builds (or reuses) the application's SparkSession and runs the
job with the paths and table names given.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from patronage.plans import behavior, etl, snapshots
from patronage.sources.catalog import LoadRefused


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="patronage", description="Run a purchase, review or price job.")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("metric", help="dated customer behaviour metric, one CSV part file")
    p.add_argument("--purchases", required=True)
    p.add_argument("--reviews", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--date", default=behavior.DEFAULT_RUN_DATE)

    p = sub.add_parser("classify-reviews", help="replace review text by its positive flag")
    p.add_argument("--reviews", required=True)
    p.add_argument("--parquet-out", required=True)
    p.add_argument("--csv-out", required=True)
    p.add_argument("--keyword", default="good")

    p = sub.add_parser("land-raw", help="copy a delivered CSV into typed raw Parquet")
    p.add_argument("--src", required=True)
    p.add_argument("--dst", required=True)

    p = sub.add_parser("land-bucketed", help="land delivered CSV as a table bucketed by its customer key")
    p.add_argument("--src", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--key", required=True)
    p.add_argument("--buckets", type=int, required=True)
    p.add_argument("--multiline", action="store_true", help="quoted fields may hold line breaks")
    p.add_argument("--location")

    p = sub.add_parser("stage", help="all-text staging copy with non-word characters removed")
    p.add_argument("--src", required=True)
    p.add_argument("--dst", required=True)

    p = sub.add_parser("load-purchases", help="load purchases into the loose or strict table")
    p.add_argument("--src", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--strict", action="store_true")
    p.add_argument("--quarantine", help="folder for refused rows (strict load)")
    p.add_argument("--location")

    p = sub.add_parser("publish-reviews", help="classify reviews and load them into the review table")
    p.add_argument("--reviews", required=True)
    p.add_argument("--classified-csv", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--location")

    p = sub.add_parser("publish-metric", help="append (or replace) a run of the metric in the metric table")
    p.add_argument("--purchases", required=True)
    p.add_argument("--reviews", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--date", required=True)
    p.add_argument("--replace", action="store_true", help="replace the run date's rows instead of appending")
    p.add_argument("--location")

    p = sub.add_parser("transfer-prices", help="typed product price file into a database table")
    p.add_argument("--pattern", required=True)
    p.add_argument("--url", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--batch-size", type=int, default=1000)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the job the parsed arguments name; returns the process exit code."""
    try:
        if args.command == "metric":
            behavior.run_metric_job(spark, args.purchases, args.reviews, args.output, args.date)
        elif args.command == "classify-reviews":
            etl.classify_reviews(spark, args.reviews, args.parquet_out, args.csv_out, args.keyword)
        elif args.command == "land-raw":
            etl.land_raw(spark, args.src, args.dst)
        elif args.command == "land-bucketed":
            etl.land_bucketed(
                spark, args.src, args.table, args.key, args.buckets, multiline=args.multiline, location=args.location
            )
        elif args.command == "stage":
            etl.stage(spark, args.src, args.dst)
        elif args.command == "load-purchases":
            if args.strict:
                if not args.quarantine:
                    raise SystemExit("--quarantine is required with --strict")
                etl.load_purchases_strict(spark, args.src, args.table, args.quarantine, location=args.location)
            else:
                etl.load_purchases_loose(spark, args.src, args.table, location=args.location)
        elif args.command == "publish-reviews":
            etl.publish_reviews(spark, args.reviews, args.classified_csv, args.table, location=args.location)
        elif args.command == "publish-metric":
            publish = snapshots.replace_snapshot if args.replace else snapshots.publish_metric
            publish(spark, args.purchases, args.reviews, args.output, args.table, args.date, location=args.location)
        elif args.command == "transfer-prices":
            etl.transfer_product_prices(spark, args.pattern, args.url, args.table, batch_size=args.batch_size)
    except LoadRefused as refused:
        print(str(refused), file=sys.stderr)
        return 2
    return 0


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"patronage-{args.command}").getOrCreate()
    return run(spark, args)


if __name__ == "__main__":
    sys.exit(main())
