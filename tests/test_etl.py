"""File jobs and table loads: outputs, round trips and side effects."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from patronage.plans import behavior, snapshots
from patronage.plans.purchases import STRICT_SQL
from patronage.sources import catalog, files, tables


def _db(spark, tmp_path):
    name = "t_" + uuid.uuid4().hex[:10]
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / name}'")
    return name


def _reviews_csv(spark, root, tmp_path):
    path = str(tmp_path / "reviews")
    files.write_csv(tables.reviews(spark, root).select(*tables.REVIEW_CSV_COLUMNS), path)
    return path


def _purchases_csv(spark, root, tmp_path, limit_rows=None):
    path = str(tmp_path / "purchases")
    files.write_csv(tables.purchases(spark, root).select(*tables.PURCHASE_CSV_COLUMNS), path)
    return path


def test_csv_round_trip_keeps_text(spark, odd, tmp_path):
    src = tables.reviews(spark, odd).select(*tables.REVIEW_CSV_COLUMNS)
    back = files.read_csv(spark, _reviews_csv(spark, odd, tmp_path), multiline=True)
    expected = src.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in src.columns])
    assert back.count() == src.count()
    assert expected.exceptAll(back).count() == 0 and back.exceptAll(expected).count() == 0


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        files.read_csv(spark, str(tmp_path / "nothing-*.csv")).count()
    with pytest.raises(FileNotFoundError):
        files.resolve_first_match(spark, str(tmp_path / "nothing"))


def test_lenient_utf8_drops_invalid_bytes(spark, tmp_path):
    # made-up file bytes: invalid sequences inside a quoted, multi-line field
    path = tmp_path / "bad.csv"
    path.write_bytes(b'cid,review_str,review_id\n"1","ab\x80c\xc3 d\xff\nline, \xe2\x82 ok \xef\xbf\xbd",r1\n,"",r2\n')
    rows = files.read_csv_lenient_utf8(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("1", "abc d\nline,  ok �", "r1"), (None, None, "r2")]


def test_tagged_read_and_first_match(spark, tmp_path):
    for day in ("20210301", "20210302", "20210401"):
        df = spark.createDataFrame([(day, "x")], ["InvoiceNo", "StockCode"])
        df.coalesce(1).write.csv(str(tmp_path / f"d{day}"), header=True)
        part = next(p for p in os.listdir(tmp_path / f"d{day}") if p.startswith("part-"))
        os.rename(tmp_path / f"d{day}" / part, tmp_path / f"user_purchase_{day}.csv")
    got = files.read_csv_tagged(spark, str(tmp_path / "user_purchase_202103*.csv")).collect()
    assert sorted((r.InvoiceNo, r.source_file) for r in got) == [
        ("20210301", "user_purchase_20210301.csv"),
        ("20210302", "user_purchase_20210302.csv"),
    ]
    assert files.resolve_first_match(spark, str(tmp_path / "user_purchase_*.csv")).endswith("user_purchase_20210301.csv")


def test_manifest_lists_every_data_file(spark, small, tmp_path):
    out = str(tmp_path / "m")
    df = spark.range(100).repartition(4)
    df.write.csv(out)
    listed = files.list_data_files(spark, out).collect()
    assert len(listed) == 4
    assert all(not os.path.basename(r.path).startswith(("_", ".")) for r in listed)
    assert all(r.length > 0 for r in listed)
    assert files.read_csv(spark, [r.path for r in listed], header=False).count() == 100


def test_publish_metric_aligns_by_name_and_appends(spark, small, tmp_path):
    table = _db(spark, tmp_path) + ".user_behavior_metric"
    snapshots.ensure_metric_table(spark, table)
    catalog.append_by_name(tables.snapshots(spark, small), table)
    before = spark.table(table).count()
    p = _purchases_csv(spark, small, tmp_path)
    r = str(tmp_path / "r")
    files.write_csv(tables.reviews(spark, small).select("cid", "review_str"), r)
    after = snapshots.publish_metric(spark, p, r, str(tmp_path / "o"), table, "2021-11-30")
    metric = behavior.run_metric_job(spark, p, r, str(tmp_path / "o2"), "2021-11-30")
    new = after.where(F.col("insert_date") == "2021-11-30")
    assert after.count() == before + metric.count()
    assert new.where(F.col("review_score") > F.col("review_count")).count() == 0
    snapshots.publish_metric(spark, p, r, str(tmp_path / "o"), table, "2021-11-30")
    assert spark.table(table).count() == before + 2 * metric.count()


def test_replace_snapshot_is_idempotent(spark, small, tmp_path):
    table = _db(spark, tmp_path) + ".user_behavior_metric"
    snapshots.ensure_metric_table(spark, table)
    catalog.append_by_name(tables.snapshots(spark, small), table)
    others = spark.table(table).where(F.col("insert_date") != "2021-11-29").collect()
    p = _purchases_csv(spark, small, tmp_path)
    r = str(tmp_path / "r")
    files.write_csv(tables.reviews(spark, small).select("cid", "review_str"), r)
    once = snapshots.replace_snapshot(spark, p, r, str(tmp_path / "o"), table, "2021-11-29").collect()
    twice = snapshots.replace_snapshot(spark, p, r, str(tmp_path / "o"), table, "2021-11-29").collect()
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, twice), key=repr)
    kept = [row for row in twice if row.insert_date != "2021-11-29"]
    assert sorted(map(tuple, kept), key=repr) == sorted(map(tuple, others), key=repr)


def test_part_files_that_are_empty_or_large(spark, tmp_path):
    # files made up for the test: rows by file and folder
    sizes = {"a b+c": {"p1": 2, "p2": 3, "p3": 13, "p4": 0, "p5": 12, "p6": 3}, "none": {"p1": 0}, "even": {"p1": 5, "p2": 5}}
    for folder, files_ in sizes.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "_SUCCESS").write_text("")
        for name, rows in files_.items():
            (tmp_path / folder / f"{name}.csv").write_text("a,b\n" + '1,"two\nlines"\n' * rows)
    found = files.audit_part_files(spark, [str(tmp_path / folder) for folder in sizes]).collect()
    assert sorted(tuple(r)[:6] for r in found) == [
        ("a b+c", "p3.csv", "large", 13, 3, 6), ("a b+c", "p4.csv", "empty", 0, 3, 6), ("none", "p1.csv", "empty", 0, None, 1)
    ]
    assert all(r.length == 4 + 14 * r.rows for r in found)
