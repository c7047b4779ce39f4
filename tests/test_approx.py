"""Approximate and mined results checked against exact answers and their error bounds."""

from __future__ import annotations

import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from patronage.operators.baskets import frequent_itemsets
from patronage.operators.sketches import heavy_hitters
from patronage.plans import baskets, revenue
from patronage.operators.lines import EXACT_LINES_SQL
from tests.conftest import assert_same_rows, duck

FOLDERS = ["sf0.001", "odd"]


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customer_estimates(spark, folder):
    root = _root(folder)
    exact = dict(duck("WITH " + EXACT_LINES_SQL + " SELECT country_key, count(DISTINCT customer_id) FROM exact_lines WHERE customer_id IS NOT NULL GROUP BY 1", root))
    got = {r.country: r.customers_estimate for r in revenue.approx_distinct_customers_by_country(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v < 100:
            assert got[k] == v
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", FOLDERS)
def test_amount_quantiles_rank_bounds(spark, folder):
    root = _root(folder)
    amounts = sorted(float(r[0]) for r in duck("WITH " + EXACT_LINES_SQL + " SELECT amount FROM exact_lines WHERE amount IS NOT NULL", root))
    n = len(amounts)
    rows = revenue.approx_line_amount_quantiles(spark, root).collect()
    assert [r.q for r in rows] == revenue.AMOUNT_QUANTILES
    for r in rows:
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, a in enumerate(amounts) if a == r.amount]
        assert ranks, "value must be an actual amount"
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_stock_codes_bounds(spark, folder):
    root = _root(folder)
    counts = dict(duck("SELECT upper(trim(StockCode)), count(*) FROM purchase_lines GROUP BY 1", root))
    n = sum(counts.values())
    got = {r.stock_code: r.lines_estimate for r in revenue.approx_heavy_stock_codes(spark, root).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.001 * n


def test_heavy_hitters_on_skewed_rows(spark):
    # made-up keys: one key holds a third of all rows, many keys are rare
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)] + [("warm",)] * 200
    df = spark.createDataFrame(rows, ["k"]).repartition(7)
    n = len(rows)
    got = {r.key: r.estimate for r in heavy_hitters(df, F.col("k"), 0.01, 0.001).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.001 * n


def test_itemsets_brute_force(spark):
    # made-up baskets with a repeated product inside one basket
    data = [
        ("1", ["A", "B", "C"]), ("2", ["A", "B"]), ("3", ["A", "C"]), ("4", ["B", "C"]),
        ("5", ["A", "B", "C", "D"]), ("6", ["D"]), ("7", ["A"]), ("8", ["A", "B"]),
    ]
    df = spark.createDataFrame(data, ["InvoiceNo", "items"])
    got = {tuple(r["items"]): r["baskets"] for r in frequent_itemsets(df, 0.25).collect()}
    items = sorted({i for _, b in data for i in b})
    expected = {}
    for size in range(1, len(items) + 1):
        for combo in itertools.combinations(items, size):
            c = sum(1 for _, b in data if set(combo) <= set(b))
            if c >= 0.25 * len(data):
                expected[combo] = c
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_basket_pairs_match_sql(spark, folder):
    root = _root(folder)
    assert_same_rows(baskets.basket_pair_counts(spark, root).collect(), duck(baskets.BASKET_PAIR_COUNTS_SQL, root))


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_itemsets_closed_under_subsets(spark, folder):
    rows = baskets.frequent_stock_itemsets(spark, _root(folder)).collect()
    sets = {tuple(r["items"]) for r in rows}
    for s in sets:
        for k in range(1, len(s)):
            for sub in itertools.combinations(s, k):
                assert sub in sets


def _brute_force_itemsets(baskets_list, min_count):
    """Level-wise exact counting: every frequent set of size k+1 extends a frequent set of size k."""
    found = {}
    level = {}
    for b in baskets_list:
        for item in b:
            level[(item,)] = level.get((item,), 0) + 1
    level = {k: v for k, v in level.items() if v >= min_count}
    while level:
        found.update(level)
        items = sorted({i for s in level for i in s})
        candidates = {tuple(sorted(set(s) | {i})) for s in level for i in items if i not in s}
        counts = dict.fromkeys(candidates, 0)
        sets = [set(b) for b in baskets_list]
        for c in candidates:
            cs = set(c)
            counts[c] = sum(1 for b in sets if cs <= b)
        level = {k: v for k, v in counts.items() if v >= min_count}
    return found


def test_itemsets_equal_brute_force_on_odd_tables(spark, odd):
    rows = duck(
        "SELECT InvoiceNo, list(DISTINCT upper(trim(StockCode))) FROM purchase_lines "
        "WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false) GROUP BY InvoiceNo",
        odd,
    )
    baskets_list = [r[1] for r in rows]
    n = len(baskets_list)
    min_count = math.ceil(0.01 * n - 1e-9)
    expected = _brute_force_itemsets(baskets_list, min_count)
    got = {tuple(r["items"]): r["baskets"] for r in baskets.frequent_stock_itemsets(spark, odd).collect()}
    assert got == expected


def test_heavy_hitters_keep_null_and_marker_like_keys_apart(spark):
    # made-up keys: nulls, and texts that look like internal markers
    rows = [(None,)] * 300 + [("n",)] * 200 + [("v",)] * 150 + [("\x00null",)] * 120 + [(f"k{i}",) for i in range(230)]
    df = spark.createDataFrame(rows, "k string").repartition(3)
    got = {r.key: r.estimate for r in heavy_hitters(df, F.col("k"), 0.1, 0.01).collect()}
    truth = {None: 300, "n": 200, "v": 150, "\x00null": 120}
    assert set(got) == set(truth)
    assert all(abs(got[k] - truth[k]) <= 0.01 * len(rows) for k in truth)
