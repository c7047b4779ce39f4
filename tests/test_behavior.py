"""The customer behaviour metric job against its SQL statement and hand-made cases."""

from __future__ import annotations

import os

import pytest

from patronage.plans import behavior
from patronage.sources import files, tables
from tests.conftest import assert_same_rows, duck


def _csv_inputs(spark, root, tmp_path):
    p = str(tmp_path / "purchases")
    r = str(tmp_path / "reviews")
    files.write_csv(tables.purchases(spark, root).select(*tables.PURCHASE_CSV_COLUMNS), p)
    files.write_csv(tables.reviews(spark, root).select("cid", "review_str"), r)
    return p, r


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dated_metric_matches_sql(spark, folder, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    p, r = _csv_inputs(spark, root, tmp_path)
    out = str(tmp_path / "out")
    result = behavior.run_metric_job(spark, p, r, out, run_date=behavior.DEFAULT_RUN_DATE)
    assert result.columns == ["customer_id", "amount_spent", "review_count", "review_score", "insert_date"]
    assert_same_rows(result.collect(), duck(behavior.USER_BEHAVIOR_METRIC_DATED_SQL, root))
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1


def test_rerun_replaces_output(spark, small, tmp_path):
    p, r = _csv_inputs(spark, small, tmp_path)
    out = str(tmp_path / "out")
    first = behavior.run_metric_job(spark, p, r, out, run_date="2021-11-30").count()
    second = behavior.run_metric_job(spark, p, r, out, run_date="2021-11-30").count()
    assert first == second > 0


def test_hand_made_metric(spark, tmp_path):
    # made-up purchase and review rows covering signs, fractions, null keys and 4.0 vs 4
    purchases = spark.createDataFrame(
        [
            ("1", "1", "a", "6", "1/1/2021 1:00", "2.55", "1", "X"),
            ("1", "1", "a", "-2", "1/1/2021 1:00", "3.39", "1", "X"),
            ("2", "1", "a", "100", "1/1/2021 1:00", "0.85", "2", "X"),
            ("3", "1", "a", None, "1/1/2021 1:00", "4.00", "3", "X"),
            ("4", "1", "a", "1", "1/1/2021 1:00", "5.00", "4.0", "X"),
            ("5", "1", "a", "1", "1/1/2021 1:00", "5.00", "5", "X"),
            ("6", "1", "a", "1", "1/1/2021 1:00", "5.00", None, "X"),
        ],
        tables.PURCHASE_CSV_COLUMNS,
    )
    reviews = spark.createDataFrame(
        [("1", "a GOOD film"), ("1", "so good."), ("2", "not good"), ("3", "dull"), ("4", "good"), (None, "good")],
        ["cid", "review_str"],
    )
    p, r = str(tmp_path / "p"), str(tmp_path / "r")
    files.write_csv(purchases, p)
    files.write_csv(reviews, r)
    got = sorted(tuple(x) for x in behavior.run_metric_job(spark, p, r, str(tmp_path / "o")).collect())
    assert got == [(1, 18, 2, 1), (2, 0, 1, 1), (3, None, 1, 0)]
