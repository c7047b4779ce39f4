"""Physical plans: pruned and filtered scans, aggregation before joins, no Python rows."""

from __future__ import annotations

import re

import pytest

from patronage.plans import baskets, behavior, purchases, revenue, reviews
from patronage.sources import files, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df) -> list[set[str]]:
    text = df._jdf.queryExecution().executedPlan().toString()
    plan = df._jdf.queryExecution().simpleString()
    found = re.findall(r"ReadSchema: struct<([^>]*)>", plan + text)
    return [{f.split(":")[0] for f in s.split(",") if f} for s in found]


@pytest.fixture(scope="module")
def metric_inputs(spark, small, tmp_path_factory):
    d = tmp_path_factory.mktemp("metric")
    p, r = str(d / "p"), str(d / "r")
    files.write_csv(tables.purchases(spark, small).select(*tables.PURCHASE_CSV_COLUMNS), p)
    files.write_csv(tables.reviews(spark, small).select("cid", "review_str"), r)
    return p, r


def test_metric_reads_only_needed_columns_and_pushes_null_filters(spark, metric_inputs):
    df = behavior.compute_metric(spark, *metric_inputs, "2021-11-30")
    schemas = _read_schemas(df)
    assert {"Quantity", "UnitPrice", "CustomerID"} in schemas
    plan = df._jdf.queryExecution().simpleString()
    assert "IsNotNull(CustomerID)" in plan and "IsNotNull(cid)" in plan


def test_metric_aggregates_before_joining_and_runs_no_python(spark, metric_inputs):
    df = behavior.compute_metric(spark, *metric_inputs)
    physical = df._jdf.queryExecution().executedPlan()
    text = physical.toString()
    assert "Python" not in text
    join = re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", text)
    assert join
    below = text[join.end():]
    assert below.count("HashAggregate") >= 2


@pytest.mark.parametrize(
    "fn,columns",
    [
        (revenue.customer_spend_exact, {"Quantity", "UnitPrice", "CustomerID"}),
        (revenue.top_stock_codes_by_quantity, {"StockCode", "Quantity"}),
        (purchases.late_purchase_lines, {"InvoiceDate", "landed_at"}),
        (reviews.review_stats, {"cid", "review_str"}),
    ],
)
def test_reports_prune_scans(spark, small, fn, columns):
    assert columns in _read_schemas(fn(spark, small))


@pytest.mark.parametrize(
    "fn",
    [
        baskets.basket_pair_counts,
        purchases.source_file_audit,
        reviews.metric_join_coverage,
        revenue.customer_cohort_retention,
    ],
)
def test_no_cartesian_products(spark, small, fn):
    plan = _plan(fn(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_is_distributed(spark, small):
    plan = _plan(revenue.top_customers_by_spend(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_run_date_filter_reaches_the_scan(spark, small):
    from patronage.plans import snapshots

    plan = snapshots.metric_snapshot_change(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*In\(insert_date", plan)
