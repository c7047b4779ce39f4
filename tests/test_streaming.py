"""Streaming jobs over landed drops with restarts: results equal the batch definitions."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from patronage.operators.metrics import classify
from patronage.plans import behavior, purchases
from patronage.sources import tables
from patronage.streaming import jobs, matching
from patronage.streaming.landing import run_until_caught_up
from tests.conftest import assert_same_rows, duck


def _drops(df, n=3):
    # split by landing order into n drops using quantiles of the landing time
    cuts = df.approxQuantile("landed_at_s", [i / n for i in range(1, n)], 0.0)
    bounds = [float("-inf")] + cuts + [float("inf")]
    return [df.where((F.col("landed_at_s") > lo) & (F.col("landed_at_s") <= hi)).drop("landed_at_s") for lo, hi in zip(bounds, bounds[1:])]


def _land(df):
    return df.withColumn("landed_at_s", F.unix_micros(F.col("landed_at").cast("timestamp")).cast("double"))


def _run(spark, df, landing, start):
    for drop in _drops(_land(df)):
        drop.repartition(2).write.mode("append").parquet(landing)
        for q in start():
            run_until_caught_up(q)


def test_ingest_survives_restarts_and_replays(spark, small, tmp_path):
    landing, target, quarantine, ckpt = (str(tmp_path / x) for x in ("in", "t", "q", "c"))
    _run(spark, tables.purchases(spark, small), landing, lambda: [jobs.start_purchase_ingest(spark, landing, target, quarantine, ckpt, max_files_per_trigger=1)])
    stored, refused = jobs.read_ingested(spark, target), jobs.read_quarantine(spark, quarantine)
    assert stored.count() + refused.count() == tables.purchases(spark, small).count()
    expected = duck(
        "WITH " + purchases.STRICT_SQL + " SELECT invoice_number, stock_code, detail, quantity, invoice_date,"
        " unit_price, customer_id, country, source_file, landed_at FROM strict WHERE reject_reason IS NULL",
        small,
    )
    assert_same_rows(stored.collect(), expected)
    # a replayed batch id overwrites its own folder instead of adding rows
    batches = sorted(int(p.split("=")[1]) for p in os.listdir(target) if p.startswith("batch_id="))
    before = stored.count()
    from patronage.streaming.landing import write_batch

    write_batch(spark.read.parquet(f"{target}/batch_id={batches[0]}"), target + "-copy", batches[0])
    write_batch(spark.read.parquet(f"{target}/batch_id={batches[0]}"), target + "-copy", batches[0])
    assert spark.read.parquet(target + "-copy").count() == spark.read.parquet(f"{target}/batch_id={batches[0]}").count()
    assert jobs.read_ingested(spark, target).count() == before


def test_review_classify_equals_batch(spark, small, tmp_path):
    landing, target, ckpt = (str(tmp_path / x) for x in ("in", "t", "c"))
    src = tables.reviews(spark, small)
    _run(spark, src, landing, lambda: [jobs.start_review_classify(spark, landing, target, ckpt, max_files_per_trigger=1)])
    got = jobs.read_classified(spark, target)
    expected = classify(src).select("cid", "review_id", "landed_at", "positive_review")
    assert got.count() == src.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_running_spend_equals_batch(spark, odd, tmp_path):
    landing, changes, ckpt = (str(tmp_path / x) for x in ("in", "ch", "c"))
    _run(spark, tables.purchases(spark, odd), landing, lambda: [jobs.start_customer_spend(spark, landing, changes, ckpt, max_files_per_trigger=1)])
    got = jobs.read_customer_spend(spark, changes)
    expected = duck(
        "WITH " + purchases.WHOLE_LINES_SQL + " SELECT CustomerID, CAST(sum(qty * price) AS BIGINT), count(*) FROM whole GROUP BY 1",
        odd,
    )
    assert_same_rows(got.collect(), expected)


def test_daily_revenue_sets_late_lines_aside(spark, small, tmp_path):
    landing, on_time, late, ckpt, done = (str(tmp_path / x) for x in ("in", "ok", "late", "c", "done"))
    _run(
        spark,
        tables.purchases(spark, small),
        landing,
        lambda: [jobs.start_daily_revenue(spark, landing, on_time, late, ckpt, finished=done, max_files_per_trigger=1)],
    )
    daily = jobs.read_daily_revenue(spark, on_time)
    expected = duck(jobs.STREAMING_DAILY_REVENUE_SQL, small)
    assert_same_rows(daily.select("invoice_date", "lines", "invoices", "revenue").collect(), expected)
    assert daily.agg(F.sum("lines")).first()[0] + jobs.read_late_lines(spark, late).count() == tables.purchases(spark, small).count()
    finished = jobs.read_finished_days(spark, done).collect()
    assert 0 < len(finished) <= len(expected)
    exact = {r[0]: tuple(r) for r in daily.select("invoice_date", "lines", "invoices", "revenue").collect()}
    for row in finished:
        assert tuple(row) == exact[row.invoice_date]


def test_streamed_metric_equals_batch_metric(spark, small, tmp_path):
    p_land, r_land, spend, stats, ckpt = (str(tmp_path / x) for x in ("p", "r", "s", "st", "c"))
    p_drops = _drops(_land(tables.purchases(spark, small)))
    r_drops = _drops(_land(tables.reviews(spark, small)))
    for p, r in zip(p_drops, r_drops):
        p.repartition(2).write.mode("append").parquet(p_land)
        r.repartition(2).write.mode("append").parquet(r_land)
        for q in jobs.start_user_behavior_metric(spark, p_land, r_land, spend, stats, ckpt, max_files_per_trigger=1):
            run_until_caught_up(q)
    got = jobs.read_user_behavior_metric(spark, spend, stats, "2021-11-00")
    assert_same_rows(got.collect(), duck(behavior.USER_BEHAVIOR_METRIC_DATED_SQL, small))
    db = "s_" + uuid.uuid4().hex[:10]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    once = jobs.publish_streamed_metric(spark, spend, stats, f"{db}.metric", "2021-11-00").collect()
    twice = jobs.publish_streamed_metric(spark, spend, stats, f"{db}.metric", "2021-11-00").collect()
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, twice), key=repr)
    assert_same_rows(
        twice,
        duck("SELECT customer_id, amount_spent, review_score, review_count, insert_date FROM ("
             + behavior.USER_BEHAVIOR_METRIC_DATED_SQL + ")", small),
    )


def test_restart_without_new_files_adds_nothing(spark, small, tmp_path):
    landing, changes, ckpt = (str(tmp_path / x) for x in ("in", "ch", "c"))
    tables.purchases(spark, small).repartition(2).write.parquet(landing)
    for _ in range(3):
        run_until_caught_up(jobs.start_customer_spend(spark, landing, changes, ckpt))
    total = jobs.read_customer_spend(spark, changes).agg(F.sum("lines")).first()[0]
    assert total == tables.purchases(spark, small).count()


def test_matched_logs_equal_the_batch(spark, odd, tmp_path):
    logs, reviews = tables.read_table(spark, odd, "review_logs"), tables.reviews(spark, odd)
    latest = logs.agg(F.lit("not reviewed").alias("review_id"), F.lit(None).cast("string").alias("log"), F.max("landed_at").alias("landed_at"))
    logs = logs.unionByName(latest)
    whole = [tuple(r) for r in matching.match_reviews_to_logs(logs, reviews).collect()]
    for ahead in (0, 1):
        l_land, r_land, target, ckpt = (str(tmp_path / f"{x}{ahead}") for x in "lrtc")
        drops = list(zip(_drops(_land(logs)), _drops(_land(reviews))))
        for i in range(len(drops) + ahead):  # with ahead, the reviews come one drop later
            if i < len(drops):
                drops[i][0].repartition(2).write.mode("append").parquet(l_land)
            if i >= ahead:
                drops[i - ahead][1].repartition(2).write.mode("append").parquet(r_land)
            else:
                drops[0][1].limit(0).write.parquet(r_land)
            run_until_caught_up(matching.start_matching(spark, l_land, r_land, target, ckpt))
        waiting = len(whole) - matching.read_matched(spark, target).count()
        assert waiting > 0, "the last entries can still be matched"
        matching.end_streams(spark, l_land, r_land)
        run_until_caught_up(matching.start_matching(spark, l_land, r_land, target, ckpt))
        run_until_caught_up(matching.start_matching(spark, l_land, r_land, target, ckpt))
        assert_same_rows(matching.read_matched(spark, target).collect(), whole)
