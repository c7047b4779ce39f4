"""Review reports: tokens, content words, keyword flags and how customer keys match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.dates import parse_iso_time
from patronage.functions.numbers import customer_key_normal_form, customer_number
from patronage.functions.text import positive_flag, remove_stop_words, tokenize
from patronage.operators import metrics
from patronage.operators.lines import EXACT_LINES_SQL, exact_lines
from patronage.plans.behavior import USER_BEHAVIOR_METRIC_SQL
from patronage.sources import tables


def stop_word_list(spark: SparkSession, root: str) -> list[str]:
    """The stop words of the ``stop_words`` table, a fixed list that becomes a literal set in the plan."""
    return [r[0] for r in tables.stop_words(spark, root).select("word").dropna().collect()]


# The classifier flag in DuckDB SQL.
FLAG_SQL = r"""CASE WHEN regexp_matches(lower(review_str), '(^|[ \t\n\x0B\f\r])good([ \t\n\x0B\f\r]|$)') THEN 1 ELSE 0 END"""


def review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per raw reviewer key text: number of reviews and of positive reviews."""
    return metrics.review_stats(tables.reviews(spark, root))


REVIEW_STATS_SQL = (
    "SELECT cid, count(*) AS review_count, CAST(sum(" + FLAG_SQL + ") AS BIGINT) AS review_score "
    "FROM movie_reviews GROUP BY cid"
)


def tokenize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every review split into lower-case tokens at single ASCII whitespace characters."""
    return tables.reviews(spark, root).select("review_id", tokenize("review_str").alias("tokens"))


def review_content_words(spark: SparkSession, root: str) -> DataFrame:
    """Review tokens with stop words removed, order and repeats kept."""
    words = stop_word_list(spark, root)
    return tables.reviews(spark, root).select(
        "review_id", remove_stop_words(tokenize("review_str"), words).alias("words")
    )


def review_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every non-stop word and the number of reviews using it.

    Both are summed with partial aggregation, so a very common word costs one
    shuffled row per task.
    """
    stop = stop_word_list(spark, root)
    words = F.filter(remove_stop_words(tokenize("review_str"), stop), lambda w: w != "")
    # In sorted order a word's first occurrence in a review differs from the word before it.
    per_review = tables.reviews(spark, root).select(F.array_sort(words).alias("w"))
    first = F.transform("w", lambda w, i: F.struct(w.alias("word"), (~w.eqNullSafe(F.get("w", i - 1))).alias("first")))
    # explode_outer, then dropping the null word, keeps Spark from inferring a
    # non-empty-array filter that would tokenize every review a second time.
    found = per_review.select(F.explode_outer(first).alias("f")).select("f.*").where(F.col("word").isNotNull())
    return found.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum(F.col("first").cast("int")).cast("bigint").alias("reviews")
    )


def _distinct_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Flag, empty text and landing time of each review_id; delivered copies of a review are identical.

    The flags are worked out before the copies are merged, so no text is shuffled or sorted.
    """
    text = F.col("review_str")
    flags = tables.reviews(spark, root).select(
        "review_id", "landed_at", positive_flag(text).alias("flag"), (text.isNull() | (text == "")).alias("no_text")
    )
    return flags.groupBy("review_id").agg(*(F.max(c).alias(c) for c in ("flag", "no_text", "landed_at")))


def review_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per review with the number of times it was delivered."""
    return (
        tables.reviews(spark, root)
        .groupBy("review_id")
        .agg(
            F.any_value("cid").alias("cid"),
            F.any_value("review_str").alias("review_str"),
            F.any_value("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("cid", "review_str", "review_id", "landed_at", "copies")
    )


REVIEW_DEDUP_SQL = """
SELECT any_value(cid) AS cid, any_value(review_str) AS review_str, review_id,
       any_value(landed_at) AS landed_at, count(*) AS copies
FROM movie_reviews GROUP BY review_id
"""


def keyword_rating_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per star rating: rated reviews and how many the keyword rule calls positive."""
    flagged = _distinct_reviews(spark, root).select("review_id", "flag")
    return (
        flagged.join(tables.ratings(spark, root), "review_id")
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("flag").cast("bigint").alias("positive"))
        .withColumn("positive_share", F.col("positive") / F.col("reviews"))
    )


KEYWORD_RATING_AGREEMENT_SQL = (
    "WITH r AS (SELECT review_id, any_value("
    + FLAG_SQL
    + """) AS flag FROM movie_reviews GROUP BY review_id)
SELECT rating, count(*) AS reviews, CAST(sum(flag) AS BIGINT) AS positive, sum(flag) / count(*) AS positive_share
FROM r JOIN review_ratings USING (review_id) GROUP BY rating
"""
)


def review_positive_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of reviews the keyword rule calls positive, by landing month."""
    return (
        _distinct_reviews(spark, root)
        .groupBy(F.date_format("landed_at", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("flag").cast("bigint").alias("positive"),
            F.count_if("no_text").alias("null_text"),
        )
        .select("month", "reviews", "positive", (F.col("positive") / F.col("reviews")).alias("positive_share"), "null_text")
    )


REVIEW_POSITIVE_RATE_BY_MONTH_SQL = (
    "WITH r AS (SELECT review_id, any_value(landed_at) AS landed_at, any_value(review_str) AS review_str, any_value("
    + FLAG_SQL
    + """) AS flag FROM movie_reviews GROUP BY review_id)
SELECT strftime(landed_at, '%Y-%m') AS month, count(*) AS reviews, CAST(sum(flag) AS BIGINT) AS positive,
       sum(flag) / count(*) AS positive_share,
       count(*) FILTER (WHERE review_str IS NULL OR review_str = '') AS null_text
FROM r GROUP BY 1
"""
)


def metric_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys matched by the exact-text join, and by a normalised-key join.

    Each table is read once, for its distinct keys; both ways of matching start from these.
    """
    bought = tables.purchases(spark, root).select(F.col("CustomerID").alias("raw"), F.lit(True).alias("bought"))
    wrote = tables.reviews(spark, root).select(F.col("cid").alias("raw"), F.lit(True).alias("wrote"))
    sides = [F.coalesce(F.bool_or(side), F.lit(False)).alias(side) for side in ("bought", "wrote")]
    raw = bought.unionByName(wrote, allowMissingColumns=True).where("raw IS NOT NULL").groupBy("raw").agg(*sides)
    modes = {"raw": F.col("raw"), "normalized": customer_key_normal_form("raw")}
    named = F.explode(F.array(*(F.struct(F.lit(mode).alias("mode"), key.alias("key")) for mode, key in modes.items())))
    keys = raw.select(named.alias("k"), "bought", "wrote").groupBy("k.mode", "k.key").agg(*sides)
    found = {
        "purchases_only": F.col("bought") & ~F.col("wrote"),
        "reviews_only": ~F.col("bought") & F.col("wrote"),
        "both": F.col("bought") & F.col("wrote"),
    }
    counts = [
        F.struct(F.lit(mode).alias("match_mode"), F.lit(side).alias("side"), F.count_if((F.col("mode") == mode) & which).alias("keys"))
        for mode in modes
        for side, which in found.items()
    ]
    return keys.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


METRIC_JOIN_COVERAGE_SQL = r"""
WITH keys AS (
  SELECT 'raw' AS match_mode, CustomerID AS k, 1 AS p, 0 AS r FROM purchase_lines WHERE CustomerID IS NOT NULL
  UNION ALL SELECT 'raw', cid, 0, 1 FROM movie_reviews WHERE cid IS NOT NULL
  UNION ALL SELECT 'normalized', regexp_replace(trim(CustomerID), '[.]0+$', ''), 1, 0 FROM purchase_lines WHERE CustomerID IS NOT NULL
  UNION ALL SELECT 'normalized', regexp_replace(trim(cid), '[.]0+$', ''), 0, 1 FROM movie_reviews WHERE cid IS NOT NULL
), per_key AS (
  SELECT match_mode, k, max(p) AS p, max(r) AS r FROM keys GROUP BY 1, 2
), sides AS (
  SELECT 'raw' AS match_mode, s AS side FROM (VALUES ('purchases_only'), ('reviews_only'), ('both')) t(s)
  UNION ALL SELECT 'normalized', s FROM (VALUES ('purchases_only'), ('reviews_only'), ('both')) t(s)
)
SELECT s.match_mode, s.side,
       count(k.k) FILTER (WHERE (s.side = 'purchases_only' AND k.p = 1 AND k.r = 0)
                             OR (s.side = 'reviews_only' AND k.p = 0 AND k.r = 1)
                             OR (s.side = 'both' AND k.p = 1 AND k.r = 1)) AS keys
FROM sides s LEFT JOIN per_key k ON k.match_mode = s.match_mode
GROUP BY 1, 2
"""


def customer_key_variants(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose key is spelled in more than one way across purchases and reviews."""
    p = tables.purchases(spark, root).where(F.col("CustomerID").isNotNull()).groupBy(F.col("CustomerID").alias("raw")).agg(F.count(F.lit(1)).alias("np"))
    r = tables.reviews(spark, root).where(F.col("cid").isNotNull()).groupBy(F.col("cid").alias("raw")).agg(F.count(F.lit(1)).alias("nr"))
    spellings = p.join(r, "raw", "full_outer").withColumn("norm", customer_key_normal_form("raw"))
    return (
        spellings.where(F.col("norm").rlike("^[0-9]+\\z"))
        .groupBy("norm")
        .agg(
            F.array_sort(F.collect_list("raw")).alias("spellings"),
            F.coalesce(F.sum("np"), F.lit(0)).cast("bigint").alias("purchase_rows"),
            F.coalesce(F.sum("nr"), F.lit(0)).cast("bigint").alias("review_rows"),
        )
        .where(F.size("spellings") >= 2)
        .select(F.col("norm").try_cast("bigint").alias("customer_id"), "spellings", "purchase_rows", "review_rows")
    )


CUSTOMER_KEY_VARIANTS_SQL = r"""
WITH p AS (SELECT CustomerID AS raw, count(*) AS np FROM purchase_lines WHERE CustomerID IS NOT NULL GROUP BY 1),
r AS (SELECT cid AS raw, count(*) AS nr FROM movie_reviews WHERE cid IS NOT NULL GROUP BY 1),
s AS (
  SELECT coalesce(p.raw, r.raw) AS raw, coalesce(np, 0) AS np, coalesce(nr, 0) AS nr,
         regexp_replace(trim(coalesce(p.raw, r.raw)), '[.]0+$', '') AS norm
  FROM p FULL OUTER JOIN r ON p.raw = r.raw
)
SELECT CAST(norm AS BIGINT) AS customer_id, list_sort(list(raw)) AS spellings,
       CAST(sum(np) AS BIGINT) AS purchase_rows, CAST(sum(nr) AS BIGINT) AS review_rows
FROM s WHERE regexp_full_match(norm, '[0-9]+') GROUP BY norm HAVING count(*) >= 2
"""


def spend_review_relation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation between customer spend and share of positive reviews, over the metric's customers."""
    metric = metrics.user_behavior(tables.purchases(spark, root), tables.reviews(spark, root))
    rows = metric.where(F.col("amount_spent").isNotNull() & (F.col("review_count") > 0)).select(
        F.col("amount_spent").cast("double").alias("x"), (F.col("review_score") / F.col("review_count")).alias("y")
    )
    return rows.agg(
        F.count(F.lit(1)).alias("customers"),
        F.when(
            (F.count(F.lit(1)) >= 2) & (F.var_pop("x") > 0) & (F.var_pop("y") > 0), F.corr("x", "y")
        ).alias("correlation"),
        F.avg("x").alias("mean_spend"),
        F.avg("y").alias("mean_positive_share"),
    )


SPEND_REVIEW_RELATION_SQL = """
WITH m AS (
  SELECT CAST(amount_spent AS DOUBLE) AS x, review_score / review_count AS y
  FROM (""" + USER_BEHAVIOR_METRIC_SQL + """) WHERE amount_spent IS NOT NULL AND review_count > 0
)
SELECT count(*) AS customers,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation,
       avg(x) AS mean_spend, avg(y) AS mean_positive_share
FROM m
"""

# Review tokens in DuckDB SQL.
TOKENS_SQL = r"""CASE WHEN review_str IS NULL THEN NULL
     WHEN review_str <> '' AND regexp_replace(review_str, '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
     ELSE string_split_regex(regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END"""

TOKENIZE_REVIEWS_SQL = "SELECT review_id, " + TOKENS_SQL + " AS tokens FROM movie_reviews"

REVIEW_CONTENT_WORDS_SQL = (
    "WITH sw AS (SELECT list(lower(word)) AS l FROM stop_words), t AS (SELECT review_id, "
    + TOKENS_SQL
    + """ AS tokens FROM movie_reviews)
SELECT review_id, list_filter(tokens, lambda x: NOT list_contains(sw.l, lower(x))) AS words FROM t, sw
"""
)

REVIEW_WORD_COUNTS_SQL = (
    "WITH sw AS (SELECT list(lower(word)) AS l FROM stop_words), t AS (SELECT row_number() OVER () AS rid, "
    + TOKENS_SQL
    + """ AS tokens FROM movie_reviews), w AS (
  SELECT rid, unnest(list_filter(tokens, lambda x: x <> '' AND NOT list_contains(sw.l, lower(x)))) AS word FROM t, sw
)
SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS reviews FROM w GROUP BY word
"""
)


LOG_FIELDS = ["time", "device", "os", "region", "ip"]


def log_entry(log: str) -> Column:
    """The fields of a review log entry, an XML document, as a struct of texts without space around them.

    A field is null if its element is missing, empty or repeated, and all are
    null if the document isn't well-formed.
    """
    schema = ", ".join(f"{name} array<string>" for name in LOG_FIELDS)
    entry = F.from_xml(log, f"{schema}, broken string", {"columnNameOfCorruptRecord": "broken"})

    def text(found: Column, name: str) -> Column:
        once = found["broken"].isNull() & (F.size(found[name]) == 1)
        value = F.regexp_replace(F.get(found[name], F.lit(0)), "^\\s+|\\s+\\z", "")
        return F.when(once & (value != ""), value).alias(name)

    # through a one-element array, so the document is read once for all fields
    return F.transform(F.array(entry), lambda found: F.struct(*(text(found, name) for name in LOG_FIELDS)))[0]


def review_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Review log entries per day, and the reviews they belong to; unreadable entries have no day.

    An entry is readable if it is well-formed XML whose root has exactly one
    ``time`` element with a real ``yyyy-MM-dd HH:mm:ss`` time.
    """
    logs = tables.read_table(spark, root, "review_logs").select("review_id", log_entry("log").alias("entry"))
    return logs.groupBy(F.to_date(parse_iso_time("entry.time")).alias("log_date")).agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("review_id").alias("reviews")
    )


def classify_logged_reviews(spark: SparkSession, root: str, run_date: str = "2021-11-30") -> DataFrame:
    """Every review log entry with its review's author and 0/1 flag, stamped with the run date.

    Log entries keep their copies; delivered copies of a review don't multiply
    them.  Entries of reviews that were never delivered have no author and flag.
    """
    flagged = tables.reviews(spark, root).select("review_id", "cid", positive_flag("review_str").alias("positive_review"))
    review = flagged.groupBy("review_id").agg(F.max(F.struct("cid", "positive_review")).alias("review"))
    logs = tables.read_table(spark, root, "review_logs").select("review_id", log_entry("log").alias("entry"))
    return logs.join(review, "review_id", "left").select(
        "review_id",
        "review.cid",
        "review.positive_review",
        parse_iso_time("entry.time").alias("logged_at"),
        "entry.device",
        "entry.os",
        "entry.region",
        "entry.ip",
        F.lit(run_date).alias("insert_date"),
    )


def purchases_before_reviews(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """What each review's customer bought in the ``days`` before the review landed.

    No review is paired with purchases, as a customer may have very many of
    both.  An invoice or product counts from each of its purchases on for
    ``days``, so the counts at a time are running sums of those that begin less
    those that end.  Time is dealt into stretches of ``days``, each summed up on
    its own: what is bought in one counts until its end, and on into the next.
    Purchase times are whole minutes.  Times are therefore numbered two a
    minute: even numbers are whole minutes, odd ones all between two of them.
    """
    span = days * 2_880
    micros = lambda time: F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    rest = lambda time: F.pmod(micros(time), F.lit(60_000_000))
    number = lambda time: F.floor((micros(time) - rest(time)) / 30_000_000) + F.when(rest(time) > 0, 1).otherwise(0)
    reviews = tables.reviews(spark, root).groupBy("review_id").agg(F.min(F.struct("landed_at", "cid")).alias("review"))
    reviews = reviews.select("review_id", customer_number("review.cid").alias("customer_id"), F.col("review.landed_at").alias("landed_at"))
    reviews = reviews.withColumn("at", number("landed_at")).checkpoint()

    bought = exact_lines(tables.purchases(spark, root)).where("customer_id IS NOT NULL AND invoice_time IS NOT NULL AND NOT cancelled")
    bought = bought.select("customer_id", "invoice_time", "InvoiceNo", "product", number("invoice_time").alias("at"))
    bought = bought.withColumn("stretch", F.floor(F.col("at") / span))
    record = lambda **fields: F.named_struct(*(c for name, value in fields.items() for c in (F.lit(name), value)))
    stretch, at, none = F.col("stretch"), F.col("at"), F.lit(None).cast("long")
    # the arrays are never empty; a plain explode would check that by working out all times once more
    kinds = F.array(record(kind=F.lit(0), key=F.col("InvoiceNo")), record(kind=F.lit(1), key=F.col("product")))
    parts = F.array(record(stretch=stretch, first=at, until=none), record(stretch=stretch + 1, first=none, until=at + span))
    counted = bought.select("customer_id", F.explode_outer(kinds).alias("of"), parts.alias("parts")).where("of.key IS NOT NULL")
    counted = counted.select("customer_id", "of", F.explode_outer("parts").alias("part")).groupBy("customer_id", "part.stretch", "of")
    counted = counted.agg(F.min("part.first").alias("first"), F.max("part.until").alias("until"))
    # counts up to ``until`` if bought in the stretch before, and from ``first`` on if bought in this one
    step = lambda at, change: record(at=at, change=F.lit(change))
    begin, end, again = step(stretch * span, 1), step(F.col("until") + 1, -1), step(F.col("first"), 1)
    steps = F.when(F.col("until").isNull(), F.array(again)).when(F.col("first").isNull(), F.array(begin, end))
    steps = steps.when(F.col("first") <= F.col("until"), F.array(begin)).otherwise(F.array(begin, end, again))
    change = lambda kind: F.when(F.col("of.kind") == kind, F.col("step.change")).otherwise(0)
    steps = counted.select("customer_id", "stretch", "of", F.explode_outer(steps).alias("step")).select(
        "customer_id", "stretch", "step.at", change(0).alias("invoices"), change(1).alias("products")
    )
    seen = F.array(record(stretch=stretch, at=at), record(stretch=stretch + 1, at=(stretch + 1) * span))
    latest = bought.select("customer_id", F.explode_outer(seen).alias("seen"), F.struct("invoice_time", "InvoiceNo").alias("last"))
    latest = latest.groupBy("customer_id", "seen.stretch", "seen.at").agg(F.max("last").alias("last"))
    asked = reviews.where("customer_id IS NOT NULL AND at IS NOT NULL")
    asked = asked.select("customer_id", F.floor(at / span).alias("stretch"), "at").distinct()
    points = steps.unionByName(latest, True).unionByName(asked, True).groupBy("customer_id", "stretch", "at")
    points = points.agg(F.sum("invoices").alias("invoices"), F.sum("products").alias("products"), F.max("last").alias("last"))
    so_far = Window.partitionBy("customer_id", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    found = points.select(
        "customer_id",
        "at",
        F.sum("invoices").over(so_far).alias("invoices"),
        F.sum("products").over(so_far).alias("products"),
        F.max("last").over(so_far).alias("last"),
    )
    recent = F.when(number("last.invoice_time") + span >= F.col("at"), F.col("last"))
    return reviews.join(found, ["customer_id", "at"], "left").withColumn("last", recent).select(
        "review_id",
        "customer_id",
        F.coalesce("invoices", F.lit(0)).alias("invoices"),
        F.coalesce("products", F.lit(0)).alias("products"),
        F.col("last.InvoiceNo").alias("last_invoice"),
        F.col("last.invoice_time").alias("last_purchased_at"),
    )


PURCHASES_BEFORE_REVIEWS_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """, written AS (
  SELECT DISTINCT review_id, landed_at, CASE WHEN regexp_full_match(trim(cid), '[0-9]+([.]0+)?')
         THEN TRY_CAST(regexp_extract(trim(cid), '^([0-9]+)', 1) AS BIGINT) END AS customer_id
  FROM movie_reviews
)
SELECT w.review_id, w.customer_id, count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT product) AS products,
       (max(struct_pack(t := invoice_time, i := InvoiceNo))).i AS last_invoice, max(invoice_time) AS last_purchased_at
FROM written w LEFT JOIN exact_lines p ON p.customer_id = w.customer_id AND NOT cancelled
 AND invoice_time BETWEEN w.landed_at - INTERVAL 7 DAYS AND w.landed_at
GROUP BY w.review_id, w.customer_id
"""
)
