"""Reports over the Parquet tables, each against its SQL statement in DuckDB."""

from __future__ import annotations

import pytest

from patronage.plans import  neighbourhood, purchases, revenue, reviews, snapshots


def test_nearest_offers_are_found_without_broadcasts(spark):
    store = "named_struct('name', concat('store ', id), 'lat', 20 + id / 10D, 'lon', -100D)"
    offers = spark.range(6).selectExpr("'soap' AS item", f"{store} AS store")
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1b")
    try:
        found = neighbourhood.with_nearest(offers).select("store.name", "nearest.name").collect()
    finally:
        spark.conf.set(limit, before)
    assert len(found) == 6
    assert all(abs(int(a[6:]) - int(b[6:])) == 1 for a, b in found)


def test_reviews_of_a_customer_with_very_many_purchases(spark, tmp_path):
    n = 60_000
    bought = spark.range(n).selectExpr(
        "concat('I', id) AS InvoiceNo", "concat('S', id % 7) AS StockCode", "'pen' AS Description", "'1' AS Quantity",
        "concat('6/1/2021 0:', lpad(id % 60, 2, '0')) AS InvoiceDate", "'1.00' AS UnitPrice", "'5' AS CustomerID", "'Malta' AS Country",
    )
    written = spark.range(n).selectExpr("'5' AS cid", "'x' AS review_str", "concat('R', id) AS review_id", "TIMESTAMP_NTZ'2021-06-08 00:30:00' + make_dt_interval(0, 0, 0, id % 2) AS landed_at")
    bought.write.parquet(f"{tmp_path}/purchase_lines.parquet")
    written.write.parquet(f"{tmp_path}/movie_reviews.parquet")
    # every pair of a review and a purchase would be billions of rows
    found = reviews.purchases_before_reviews(spark, str(tmp_path)).groupBy("invoices", "products", "last_invoice").count()
    assert sorted(map(tuple, found.collect())) == [(29_000, 7, "I9959", n // 2), (30_000, 7, "I9959", n // 2)]


def _plan(report) -> str:
    return report._jdf.queryExecution().executedPlan().toString()


def test_revenue_subtotals_are_shared_by_all_tasks(spark, small):
    # without a number of its own this exchange may be merged into few large parts
    assert "REPARTITION_BY_NUM" in _plan(revenue.revenue_subtotals(spark, small))
