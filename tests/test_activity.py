"""Active customers against exact counts, and purchase sequences against brute force."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from patronage.operators.lines import exact_lines
from patronage.plans import activity, sequences
from patronage.sources import tables
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_customers_are_close_to_exact_counts(spark, folder):
    root = data_dir(folder)
    exact = {r[0]: r[1:] for r in duck(activity.ACTIVE_CUSTOMERS_BY_DAY_SQL, root)}
    found = {r[0]: r[1:] for r in activity.active_customers_by_day(spark, root).collect()}
    assert found.keys() == exact.keys()
    for day, counts in exact.items():
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(found[day], counts)), day


def test_any_range_of_days_comes_from_the_summaries(spark, small, tmp_path):
    summaries = str(tmp_path / "summaries")
    purchases = tables.purchases(spark, small)
    for _ in range(2):  # purchases added twice change nothing
        activity.add_purchases(purchases, summaries)
    first, last = date(2021, 3, 5), date(2021, 8, 20)
    bought = exact_lines(purchases).where("NOT cancelled").where(F.to_date("invoice_time").between(F.lit(first), F.lit(last)))
    exact = bought.agg(F.countDistinct("customer_id")).first()[0]
    assert abs(activity.customers_between(spark, summaries, first, last) - exact) <= 0.05 * exact
    assert activity.customers_between(spark, summaries, date(1999, 1, 1), date(1999, 1, 1) + timedelta(9)) == 0


def test_sequences_equal_brute_force(spark):
    orders = ["abcd", "abdc", "acb", "ba(cd)", "(ab)cd", "d", "abcd", "x", "cab", "a"]
    firsts, taken = [], []
    for customer, order in enumerate(orders):
        times, time, together = {}, 0, False
        for sign in order:
            together = sign == "(" or (together and sign != ")")
            if sign in "()":
                time += 1
            else:
                time += not together
                times[sign] = time
        taken.append(times)
        firsts += [(customer, product, at) for product, at in times.items()]
    expected = Counter()
    for size in range(1, 6):
        for products in permutations("abcdx", size):
            follows = lambda t: all(p in t for p in products) and all(t[p] < t[q] for p, q in zip(products, products[1:]))
            expected[products] = sum(map(follows, taken))
    rows = spark.createDataFrame(firsts, "customer_id long, product string, time int")
    for one_in in (10, 5, 3):
        found = sequences.frequent_sequences(rows, one_in).collect()
        least = -(-len(orders) // one_in)
        assert {tuple(r.products): r.customers for r in found} == {s: n for s, n in expected.items() if n >= least}
        assert all(r.size == len(r.products) and r.share == r.customers / len(orders) for r in found)
