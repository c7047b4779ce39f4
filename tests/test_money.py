"""Exact money: every decimal of a price counts, and no delivered value stops a batch job or a stream."""

from __future__ import annotations

from decimal import Decimal

import pytest

from patronage.operators import metrics
from patronage.plans import revenue
from patronage.sources import tables
from patronage.streaming import jobs
from patronage.streaming.landing import run_until_caught_up

HUGE = "9" * 18
# (quantity, price, customer), made up for the test
LINES = [
    ("10000000", "0.0000004", "1"),
    ("3", "0.123456789", "1"),
    ("-1", "1.005", "2"),
    ("5012345678900", "5012345678900", "3"),
    (HUGE, HUGE + "." + HUGE, "4"),
    (HUGE, "-" + HUGE, "4"),
    ("2", "7.5", "4"),
    (HUGE, "9", "5"),
    (HUGE, "9", "5"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("money"))
    rows = [("I1", "P", None, q, "1/2/2021 10:00", p, c, "UK", "f") for q, p, c in LINES]
    text = ", ".join(f"{c} string" for c in tables.PURCHASE_COLUMNS[:-1])
    lines = spark.createDataFrame(rows, text).selectExpr("*", "timestamp_ntz'2021-01-02 11:00:00' landed_at")
    lines.write.parquet(tables.table_path(folder, "purchase_lines"))
    return folder


def test_exact_sums(spark, root):
    found = {r.customer_id: r.spend for r in revenue.customer_spend_exact(spark, root).collect()}
    assert found == {
        1: Decimal("4.37"),
        2: Decimal("-1.01"),
        3: Decimal(5012345678900**2),
        4: Decimal("15.00"),
        5: Decimal(18 * int(HUGE)),
    }
    for report in (revenue.invoice_totals, revenue.daily_revenue, revenue.monthly_customer_spend, revenue.country_revenue,
                   revenue.customer_returns, revenue.top_customers_by_spend, revenue.rfm_scores,
                   revenue.approx_line_amount_quantiles, revenue.top_stock_codes_by_quantity):
        assert report(spark, root).collect()


def test_streams_agree_with_the_batch(spark, root, tmp_path):
    source = tables.table_path(root, "purchase_lines")
    changes, days, late = (str(tmp_path / x) for x in ("changes", "days", "late"))
    run_until_caught_up(jobs.start_customer_spend(spark, source, changes, str(tmp_path / "a")))
    whole = {r.CustomerID: r.amount_spent for r in metrics.customer_spend(tables.purchases(spark, root)).collect()}
    assert {r.CustomerID: r.amount_spent for r in jobs.read_customer_spend(spark, changes).collect()} == whole
    assert whole["3"] is None and whole["4"] == 14 and whole["5"] is None
    run_until_caught_up(jobs.start_daily_revenue(spark, source, days, late, str(tmp_path / "b")))
    streamed = jobs.read_daily_revenue(spark, days).collect()
    assert [r.revenue for r in streamed] == [r.revenue for r in revenue.daily_revenue(spark, root).collect()]
