"""Rare values and failures, with rows made up for the tests and results written out by hand."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from datetime import datetime
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from patronage.functions import dates, numbers, text
from patronage.operators import cleaning, metrics
from patronage.plans import reviews, snapshots
from patronage.sources import files, tables
from patronage.streaming import jobs
from patronage.streaming.landing import write_batch

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def one(spark, value, column, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(column).first()[0]


def csv_file(tmp_path, body, name="in.csv"):
    path = tmp_path / name
    path.write_bytes(body if isinstance(body, bytes) else body.encode())
    return str(path)


@pytest.mark.parametrize(
    "value, expected",
    [
        (12345678.5, "12345678.5"),
        (-1.0e7, "-10000000.0"),
        (1.5e20, "150000000000000000000.0"),
        (0.00012, "0.00012"),
        (12345.0, "12345.0"),
        (0.0, "0.0"),
    ],
)
def test_doubles_print_without_exponent(spark, value, expected):
    assert one(spark, value, cleaning.double_text(F.col("x")), "double") == expected


def test_patterns_end_at_the_end(spark):
    assert one(spark, "6\n", numbers.signed_integer("x")) is None
    assert one(spark, "2021-11-30\n", dates.parse_iso_date("x")) is None
    assert one(spark, ".", numbers.price_whole("x")) is None
    assert one(spark, "ΟΔΟΣ Σ", text.tokenize("x")) == ["οδοσ", "σ"]


def test_line_amount_beyond_long_is_null(spark):
    row = ("1", "A", "7", str(2**62), "4")
    lines = spark.createDataFrame([row], "InvoiceNo string, StockCode string, CustomerID string, Quantity string, UnitPrice string")
    assert metrics.line_amounts(lines).first().amount is None


def test_inferred_types_and_file_names(spark, tmp_path):
    body = "a,b,c,d,e\n1,1,true,84997D,99999999999\n,2.5,false,1,3\n"
    path = csv_file(tmp_path, body, "día 1.csv")
    found = files.read_csv_tagged(spark, path, infer=True)
    assert [t for _, t in found.dtypes] == ["int", "double", "string", "string", "double", "string"]
    assert {r.source_file for r in found.collect()} == {"día 1.csv"}


def test_lenient_reader_keeps_long_fields_and_drops_invalid_bytes(spark, tmp_path):
    long = "é" * 200_000
    body = b"cid,text\n1,a\x80\xc3b\xff\n2,\"x\ny \xef\xbf\xbd\"\n3," + long.encode() + b"\n4,z,extra\n"
    path = csv_file(tmp_path, body)
    found = {r.cid: r.text for r in files.read_csv_lenient_utf8(spark, path).collect()}
    assert found == {"1": "ab", "2": "x\ny \ufffd", "3": long, "4": "z"}
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        files.read_csv_lenient_utf8(spark, path, fail_fast=True).collect()


def test_a_failed_replacement_keeps_the_old_run(spark, tmp_path):
    table = f"metric_{uuid.uuid4().hex[:8]}"
    snapshots.ensure_metric_table(spark, table, str(tmp_path / "t"))
    schema = "customer_id long, amount_spent long, review_count long, review_score long"
    count = lambda: Counter(r.insert_date for r in spark.table(table).collect())
    for date in ("2021-11-29", "2021-11-30"):
        snapshots.replace_run(spark, spark.createDataFrame([(1, 2, 3, 1), (2, 2, 3, 1)], schema), table, date)
    broken = spark.range(3).select(
        F.raise_error(F.lit("made to fail")).cast("long").alias("customer_id"), *(F.lit(1).alias(c) for c in ("amount_spent", "review_count", "review_score"))
    )
    with pytest.raises(Exception, match="made to fail"):
        snapshots.replace_run(spark, broken, table, "2021-11-29")
    assert count() == {"2021-11-29": 2, "2021-11-30": 2}
    snapshots.replace_run(spark, spark.createDataFrame([(5, 2, 3, 1)], schema), table, "2021-11-29")
    assert count() == {"2021-11-29": 1, "2021-11-30": 2}
    snapshots.replace_run(spark, spark.createDataFrame([], schema), table, "2021-11-29")
    assert count() == {"2021-11-30": 2}


def test_review_log_days_equal_an_xml_parser(spark, small):
    expected, ids = Counter(), {}
    for r in tables.read_table(spark, small, "review_logs").collect():
        day = None
        try:
            times = ElementTree.fromstring(r.log or "").findall("time")
            if len(times) == 1:
                day = one_day((times[0].text or "").strip())
        except ElementTree.ParseError:
            pass
        expected[day] += 1
        ids.setdefault(day, set()).add(r.review_id)
    found = reviews.review_log_summary(spark, small).collect()
    assert {r.log_date: (r.entries, r.reviews) for r in found} == {d: (n, len(ids[d])) for d, n in expected.items()}


def one_day(value):
    time = one_time(value)
    return time and time.date()


def one_time(value):
    try:
        return datetime.strptime(value or "", "%Y-%m-%d %H:%M:%S") if len(value or "") == 19 else None
    except ValueError:
        return None


def test_logged_reviews_equal_an_xml_parser(spark, small):
    known = {r.review_id: r for r in tables.reviews(spark, small).collect()}
    expected = Counter()
    for r in tables.read_table(spark, small, "review_logs").collect():
        fields = dict.fromkeys(reviews.LOG_FIELDS)
        try:
            root = ElementTree.fromstring(r.log or "")
            for name in fields:
                found = root.findall(name)
                fields[name] = ((found[0].text or "").strip() or None) if len(found) == 1 else None
        except ElementTree.ParseError:
            pass
        review = known.get(r.review_id)
        flag = review and int("good" in re.split("[ \t\n\v\f\r]", (review.review_str or "").lower()))
        author = review and review.cid
        place = (fields[name] for name in ("device", "os", "region", "ip"))
        expected[(r.review_id, author, flag, one_time(fields["time"]), *place, "2021-11-30")] += 1
    assert Counter(map(tuple, reviews.classify_logged_reviews(spark, small).collect())) == expected


def test_log_fields(spark):
    # log entries made up for the test
    read = lambda log: tuple(one(spark, log, reviews.log_entry("x")))
    assert read("<l><os> A &amp; B </os><time/><ip>1</ip><ip>2</ip></l>") == (None, None, "A & B", None, None)
    assert read("<l><device/><device>x</device><os>y</os><extra><ip>1</ip></extra></l>") == (None, None, "y", None, None)
    assert read("<l><os>A & B</os></l>") == read("<l><os>A") == read("") == read(None) == (None,) * 5


def test_finished_days_survive_a_repeated_batch(spark, tmp_path):
    finished, on_time = str(tmp_path / "finished"), str(tmp_path / "lines")
    lines = "select date'2021-01-01' invoice_date, '1' InvoiceNo, cast(2 as decimal(38,10)) amount, timestamp_ntz'{}' landed_at"
    for batch, landed in enumerate(("2021-01-01 10:00:00", "2021-02-01 10:00:00")):
        rows = spark.sql(lines.format(landed))
        write_batch(rows.select(*(F.col(f.name).cast(f.dataType) for f in jobs.DAY_LINE_SCHEMA)), on_time, batch)
        progress = rows.select(*(F.col(f.name).cast(f.dataType) for f in jobs.PROGRESS_SCHEMA))
        write_batch(progress, jobs._progress(finished), batch)
        jobs._finish_days(spark, on_time, finished, 72, batch)
    before = jobs.read_finished_days(spark, finished).collect()
    assert len(before) == 1
    jobs._finish_days(spark, on_time, finished, 72, 1)
    assert jobs.read_finished_days(spark, finished).collect() == before


def test_closing_a_day_reads_only_batches_with_its_lines(spark, tmp_path):
    finished, on_time = str(tmp_path / "finished"), tmp_path / "lines"
    for batch, day in enumerate(("2021-01-01", "2021-02-01", "2021-03-01")):
        line = f"select date'{day}' invoice_date, '1' InvoiceNo, cast(2 as decimal(38,10)) amount, timestamp_ntz'{day} 10:00:00' landed_at"
        write_batch(spark.sql(line), str(on_time), batch)
        write_batch(spark.sql(line).select("invoice_date", "landed_at"), jobs._progress(finished), batch)
        jobs._finish_days(spark, str(on_time), finished, 72, batch)
        # no table: reading this folder again would fail
        if batch == 1:
            (on_time / "batch_id=0" / "part-broken.parquet").write_text("not a table")
    assert [str(r.invoice_date) for r in jobs.read_finished_days(spark, finished).orderBy("invoice_date").collect()] == [
        "2021-01-01",
        "2021-02-01",
    ]
