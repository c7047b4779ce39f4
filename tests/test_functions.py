"""Column functions on hand-made edge cases and against Spark ML's tokenizer."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from patronage.functions.dates import is_iso_date, parse_invoice_time
from patronage.functions.numbers import (
    customer_number,
    exact_decimal,
    format_amount,
    parse_amount,
    quantity_whole,
    signed_integer,
    to_long_truncating,
)
from patronage.functions.text import has_token, positive_flag, remove_stop_words, scrub, strip_non_word, tokenize

TOKEN_CASES = [
    ("A  Good film ", ["a", "", "good", "film"], 1),
    (" good", ["", "good"], 1),
    ("not good", ["not", "good"], 1),
    ("so\tGOOD\nok", ["so", "good", "ok"], 1),
    ("x\x0bgood", ["x", "good"], 1),
    ("good.", ["good."], 0),
    ("good<br />", ["good<br", "/>"], 0),
    ("very\xa0good", ["very\xa0good"], 0),
    ("", [""], 0),
    ("  ", [], 0),
    ("goodness", ["goodness"], 0),
    ("GOOD\r\n", ["good"], 1),
    (None, None, 0),
]


def test_tokens_and_flags(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "t string")
    got = df.select(tokenize("t").alias("tok"), positive_flag("t").alias("flag")).collect()
    for (text, tokens, flag), row in zip(TOKEN_CASES, got):
        assert row.tok == tokens, text
        assert row.flag == flag, text


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab gGoOdD.\t\n\x0b\x0c\r\xa0 ")), max_size=12), min_size=1, max_size=20))
def test_tokenize_matches_spark_ml_tokenizer(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ours = [r[0] for r in df.select(tokenize("t")).collect()]
    theirs = [r[0] for r in Tokenizer(inputCol="t", outputCol="w").transform(df).select("w").collect()]
    assert ours == theirs
    flags = [r[0] for r in df.select(has_token("t", "good")).collect()]
    assert flags == ["good" in (w or []) for w in theirs]


def test_stop_words_keep_order_and_repeats(spark):
    words = StopWordsRemover.loadDefaultStopWords("english")
    df = spark.createDataFrame([("The good the BAD and the good",)], "t string")
    got = df.select(remove_stop_words(tokenize("t"), words)).first()[0]
    assert got == ["good", "bad", "good"]


LONG_CASES = [
    ("2.55", 2), ("0.85", 0), ("-2.55", -2), ("17850.0", 17850), (".5", 0), ("5.", 5), (".", 0),
    ("+3", 3), ("1e3", None), ("9223372036854775807.9", 9223372036854775807),
    ("9223372036854775808", None), ("1,000", None), ("1.2.3", None), ("abc", None), ("-", None),
    ("", None), (" 12 ", 12), (None, None),
]


def test_truncating_long(spark):
    df = spark.createDataFrame([(t,) for t, _ in LONG_CASES], "t string")
    got = [r[0] for r in df.select(to_long_truncating("t")).collect()]
    assert got == [v for _, v in LONG_CASES]


def test_whole_quantity(spark):
    cases = [("-6", 6), ("1.5", 15), ("2,5", 25), ("one", None), ("12 ", 12), (None, None), ("", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r[0] for r in df.select(quantity_whole("t")).collect()] == [v for _, v in cases]


def test_exact_rules(spark):
    df = spark.createDataFrame([("-6", "2.55", " 12345.0"), ("1.5", "5.", "12345"), ("+3", ".5", "12a"), (" 7 ", "£2.10", None)], "q string, p string, c string")
    got = df.select(signed_integer("q"), exact_decimal("p"), customer_number("c")).collect()
    assert [tuple(r) for r in got] == [
        (-6, Decimal("2.550000"), 12345),
        (None, None, 12345),
        (3, Decimal("0.500000"), None),
        (7, None, None),
    ]


def test_format_and_parse_amount(spark):
    df = spark.createDataFrame([(1234567,), (0,), (-1234,), (None,)], "v bigint")
    got = df.select(format_amount("v").alias("t")).select("t", parse_amount("t")).collect()
    assert [tuple(r) for r in got] == [("1,234,567.00", 1234567), ("0.00", 0), ("-1,234.00", -1234), (None, None)]


def test_character_scrubbing(spark):
    df = spark.createDataFrame([("Café -6 1/3/2021 9:05 x_y",)], "t string")
    row = df.select(strip_non_word("t"), scrub("t")).first()
    assert row[0] == "Caf6132021905x_y"
    assert row[1] == "Café6132021905x_y"


def test_invoice_time_parsing(spark):
    import datetime as dt

    cases = [
        ("1/9/2021 2:05", dt.datetime(2021, 1, 9, 2, 5)),
        ("12/31/2021 23:59", dt.datetime(2021, 12, 31, 23, 59)),
        ("2/30/2021 1:00", None),
        ("1/1/2021 24:00", None),
        ("2021-04-11 08:07:00", None),
        ("N/A", None),
        ("1/1/2021 1:5", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r[0] for r in df.select(parse_invoice_time("t")).collect()] == [v for _, v in cases]


def test_an_invoice_time_is_taken_apart_once(spark):
    work = str(parse_invoice_time("t"))
    assert sum(work.count(f"{name}(") for name in ("split", "regexp_replace", "regexp_extract")) == 1


@pytest.mark.parametrize(
    "text,ok", [("2021-11-30", True), ("2021-11-00", False), ("11/30/2021", False), ("2021-02-29", False), ("2020-02-29", True), ("2021-12-15 08:00", False)]
)
def test_iso_dates(spark, text, ok):
    assert spark.createDataFrame([(text,)], "t string").select(is_iso_date("t")).first()[0] is ok


def test_flag_plan_has_no_python(spark):
    df = spark.createDataFrame([("good",)], "t string").select(positive_flag("t"), tokenize("t"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fill_numeric_leaves_text_alone(spark):
    from patronage.operators.cleaning import fill_numeric

    df = spark.createDataFrame([(None, None, None), ("a", 2, 1.5)], "t string, i int, d double")
    assert [tuple(r) for r in fill_numeric(df).collect()] == [(None, 0, 0.0), ("a", 2, 1.5)]


def test_stringify_prints_doubles_like_python(spark):
    from patronage.operators.cleaning import stringify

    df = spark.createDataFrame([(12345.0, 3, None), (0.5, None, "x"), (-7.0, 1, "")], "d double, i int, t string")
    assert [tuple(r) for r in stringify(df).collect()] == [("12345.0", "3", None), ("0.5", None, "x"), ("-7.0", "1", "")]
    assert [tuple(r) for r in stringify(df, null_as="nan").collect()][1] == ("0.5", "nan", "x")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789.+- e,")), max_size=8), min_size=1, max_size=30))
def test_truncating_long_matches_lenient_cast(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ours = [r[0] for r in df.select(to_long_truncating("t")).collect()]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        theirs = [r[0] for r in df.selectExpr("CAST(t AS BIGINT)").collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert ours == theirs


@pytest.mark.parametrize("keyword", ["c++", "a.b", "x\\Ey", "(good)", "ok?"])
def test_keyword_is_matched_literally(spark, keyword):
    texts = [f"I say {keyword} here", f"{keyword}", f"{keyword}s", f"x{keyword}", "nothing", None, f"\t{keyword}\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(has_token("t", keyword)).collect()]
    expected = [r[0] for r in df.select(F.coalesce(F.array_contains(tokenize("t"), keyword), F.lit(False))).collect()]
    assert got == expected
    if keyword == keyword.lower():
        assert got[0] and got[1] and not got[2] and not got[3]
    else:
        # tokens are lower-cased, so a keyword with capitals never matches
        assert not any(got)
