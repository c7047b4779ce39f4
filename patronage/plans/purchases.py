"""Reports over delivered purchase lines: amounts, cleaning, validation and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.dates import parse_invoice_time
from patronage.functions.numbers import format_amount, parse_amount, signed_integer
from patronage.operators import cleaning, metrics, profiling, spelling
from patronage.operators.lines import product_code
from patronage.sources import tables
from patronage.sources.tables import PURCHASE_COLUMNS, PURCHASE_CSV_COLUMNS

# Lines landing more than this many hours after their invoice time are late.
LATE_AFTER_HOURS = 48


def purchase_line_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase line, the whole-number quantity, price and amount of the metric."""
    return metrics.line_amounts(tables.purchases(spark, root))


# Whole-number line rules in DuckDB SQL.
WHOLE_LINES_SQL = r"""
whole AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(Quantity, '[^A-Za-z0-9_]', '', 'g'), '[0-9]+')
         THEN TRY_CAST(regexp_replace(Quantity, '[^A-Za-z0-9_]', '', 'g') AS BIGINT) END AS qty,
    CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CASE WHEN split_part(trim(UnitPrice), '.', 1) IN ('', '+', '-') THEN 0
                   ELSE TRY_CAST(split_part(trim(UnitPrice), '.', 1) AS BIGINT) END END AS price
  FROM purchase_lines
)"""

PURCHASE_LINE_AMOUNTS_SQL = (
    "WITH "
    + WHOLE_LINES_SQL
    + """
SELECT InvoiceNo, StockCode, CustomerID, qty, price, qty * price AS amount FROM whole
"""
)


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Whole-number spend per raw customer key text, null keys in one row."""
    return metrics.customer_spend(tables.purchases(spark, root))


CUSTOMER_SPEND_SQL = (
    "WITH "
    + WHOLE_LINES_SQL
    + """
SELECT CustomerID, CAST(sum(qty * price) AS BIGINT) AS amount_spent FROM whole GROUP BY CustomerID
"""
)


def format_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's whole-number spend formatted as ``1,234,567.00`` and parsed back."""
    spend = metrics.customer_spend(tables.purchases(spark, root))
    text = format_amount("amount_spent", 2)
    return spend.select("CustomerID", text.alias("amount_text"), parse_amount(text).alias("amount_parsed"))


FORMAT_CUSTOMER_SPEND_SQL = (
    "WITH "
    + WHOLE_LINES_SQL
    + """, spend AS (
  SELECT CustomerID, CAST(sum(qty * price) AS BIGINT) AS amount_spent FROM whole GROUP BY CustomerID
)
SELECT CustomerID, format('{:,}', amount_spent) || '.00' AS amount_text, amount_spent AS amount_parsed FROM spend
"""
)


def fill_purchase_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines with the loader's defaults filled in."""
    return cleaning.fill_defaults(tables.purchases(spark, root).select(*PURCHASE_CSV_COLUMNS))


FILL_PURCHASE_DEFAULTS_SQL = r"""
SELECT InvoiceNo, StockCode,
       CASE WHEN Description IS NULL OR Description = '' THEN 'No Description' ELSE Description END AS Description,
       Quantity, InvoiceDate, UnitPrice,
       CASE WHEN CustomerID IS NULL OR CustomerID = '' THEN 10000
            WHEN regexp_full_match(trim(CustomerID), '[+-]?[0-9]+([.]0*)?')
            THEN TRY_CAST(regexp_extract(trim(CustomerID), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS CustomerID,
       Country
FROM purchase_lines
"""


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase column's type and number of non-null values."""
    return profiling.column_profile(tables.purchases(spark, root))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, '{t}' AS data_type, "
    f"count({c}) AS non_null, count(*) AS row_count FROM purchase_lines"
    for i, (c, t) in enumerate(
        [(c, "string") for c in PURCHASE_COLUMNS[:-1]] + [("landed_at", "timestamp")], start=1
    )
)


def preview_purchases(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` purchase lines in order of all ten columns."""
    return profiling.preview(tables.purchases(spark, root), n)


PREVIEW_PURCHASES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY InvoiceNo NULLS FIRST, StockCode NULLS FIRST,
         Description NULLS FIRST, Quantity NULLS FIRST, InvoiceDate NULLS FIRST,
         UnitPrice NULLS FIRST, CustomerID NULLS FIRST, Country NULLS FIRST,
         source_file NULLS FIRST, landed_at NULLS FIRST) AS INTEGER) AS rank, *
FROM purchase_lines
ORDER BY rank LIMIT 5
"""


def conform_purchase_types(spark: SparkSession, root: str) -> DataFrame:
    """Purchase text converted to the strict table's types, with the refusal reason."""
    return cleaning.conform_strict(tables.purchases(spark, root))


# The strict conversion in DuckDB SQL.
STRICT_SQL = r"""
src AS (
  SELECT CASE WHEN InvoiceNo IN ('', 'N/A') THEN NULL ELSE InvoiceNo END AS a,
         CASE WHEN StockCode IN ('', 'N/A') THEN NULL ELSE StockCode END AS b,
         CASE WHEN Description IN ('', 'N/A') THEN NULL ELSE Description END AS c,
         CASE WHEN trim(Quantity) IN ('', 'N/A') THEN NULL ELSE trim(Quantity) END AS d,
         CASE WHEN InvoiceDate IN ('', 'N/A') THEN NULL ELSE InvoiceDate END AS e,
         CASE WHEN trim(UnitPrice) IN ('', 'N/A') THEN NULL ELSE trim(UnitPrice) END AS f,
         CASE WHEN trim(CustomerID) IN ('', 'N/A') THEN NULL ELSE trim(CustomerID) END AS g,
         CASE WHEN Country IN ('', 'N/A') THEN NULL ELSE Country END AS h,
         source_file, landed_at
  FROM purchase_lines
), conv AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN TRY_CAST(d AS INTEGER) END AS qv,
    CASE WHEN regexp_full_match(e, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(e, '%m/%d/%Y %H:%M') END AS tv,
    CASE WHEN regexp_full_match(f, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(f AS DECIMAL(38,10)), 3) AS DECIMAL(8,3)) END AS pv,
    CASE WHEN regexp_full_match(g, '[+-]?[0-9]+([.]0*)?')
         THEN TRY_CAST(regexp_extract(g, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS cv
  FROM src
), strict AS (
  SELECT
    CASE WHEN length(a) <= 10 THEN a END AS invoice_number,
    CASE WHEN length(b) <= 20 THEN b END AS stock_code,
    CASE WHEN length(c) <= 1000 THEN c END AS detail,
    qv AS quantity, tv AS invoice_date, pv AS unit_price, cv AS customer_id,
    CASE WHEN length(h) <= 20 THEN h END AS country,
    CASE WHEN a IS NOT NULL AND length(a) > 10 THEN 'invoice_number'
         WHEN b IS NOT NULL AND length(b) > 20 THEN 'stock_code'
         WHEN c IS NOT NULL AND length(c) > 1000 THEN 'detail'
         WHEN d IS NOT NULL AND qv IS NULL THEN 'quantity'
         WHEN e IS NOT NULL AND tv IS NULL THEN 'invoice_date'
         WHEN f IS NOT NULL AND pv IS NULL THEN 'unit_price'
         WHEN g IS NOT NULL AND cv IS NULL THEN 'customer_id'
         WHEN h IS NOT NULL AND length(h) > 20 THEN 'country'
    END AS reject_reason,
    source_file, landed_at
  FROM conv
)"""

CONFORM_PURCHASE_TYPES_SQL = (
    "WITH "
    + STRICT_SQL
    + """
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country, reject_reason
FROM strict
"""
)


def purchase_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows counted by the reason the strict table would refuse them."""
    conformed = cleaning.conform_strict(tables.purchases(spark, root))
    total = conformed.select(F.count(F.lit(1))).scalar()
    return conformed.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows")).select(
        "reject_reason", "rows", (F.col("rows") / total).alias("share")
    )


PURCHASE_VALIDATION_SUMMARY_SQL = (
    "WITH "
    + STRICT_SQL
    + """
SELECT reject_reason, count(*) AS rows, count(*) / (SELECT count(*) FROM purchase_lines) AS share
FROM strict GROUP BY reject_reason
"""
)


def late_purchase_lines(spark: SparkSession, root: str, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per landing day: lines, lines without invoice time, late lines and the worst delay."""
    df = tables.purchases(spark, root)
    invoice_time = parse_invoice_time("InvoiceDate")
    delay_micros = F.timestamp_diff("MICROSECOND", invoice_time, F.col("landed_at"))
    return df.groupBy(F.to_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(invoice_time.isNull(), 1)).alias("unparsed"),
        F.count(F.when(delay_micros > late_after_hours * 3_600_000_000, 1)).alias("late"),
        (F.max(delay_micros) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


LATE_PURCHASE_LINES_SQL = r"""
WITH t AS (
  SELECT landed_at,
         CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS it
  FROM purchase_lines
)
SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS lines,
       count(*) FILTER (WHERE it IS NULL) AS unparsed,
       count(*) FILTER (WHERE date_diff('microsecond', it, landed_at) > 48 * 3600000000) AS late,
       max(date_diff('microsecond', it, landed_at)) / 3600000000.0 AS max_delay_hours
FROM t GROUP BY 1
"""


def purchase_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct purchase row (nulls equal), with how often it was delivered.

    Most rows differ, so they are dealt out before they are counted: counting
    them where they are read would hold nearly all rows of a task in memory.
    """
    rows = tables.purchases(spark, root).repartition(*PURCHASE_COLUMNS)
    return rows.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


PURCHASE_EXACT_DEDUP_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       source_file, landed_at, count(*) AS copies
FROM purchase_lines GROUP BY ALL
"""


def purchase_redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per purchase line (the eight delivered columns) with its earliest delivery.

    Rows are dealt out before they are compared, as in :func:`purchase_exact_dedup`.
    """
    first = F.min(F.struct("landed_at", "source_file"))
    return (
        tables.purchases(spark, root)
        .repartition(*PURCHASE_CSV_COLUMNS)
        .groupBy(*PURCHASE_CSV_COLUMNS)
        .agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
        .select(*PURCHASE_CSV_COLUMNS, "first.source_file", "first.landed_at", "deliveries")
    )


PURCHASE_REDELIVERY_DEDUP_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       (min(struct_pack(l := landed_at, s := source_file))).s AS source_file, min(landed_at) AS landed_at,
       count(*) AS deliveries
FROM purchase_lines GROUP BY ALL
"""


def source_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: rows, distinct rows, invoices, redelivered rows, landing window.

    A row is *redelivered* when its eight delivered columns also occur in another
    file at an earlier landing time.  Rows are first reduced to distinct rows
    with a count; then two window minimums over each line (one shuffle, one
    sort) give the line's earliest delivery and the earliest delivery from any
    other file, and each row needs one comparison.  No deliveries are paired.
    """
    rows = tables.purchases(spark, root).groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    line = Window.partitionBy(*PURCHASE_CSV_COLUMNS)
    first = rows.withColumn("m1", F.min(F.struct("landed_at", "source_file")).over(line))
    other = F.when(F.col("source_file") != F.col("m1.source_file"), F.col("landed_at"))
    flagged = first.withColumn("m2", F.min(other).over(line)).select(
        "source_file",
        "InvoiceNo",
        "landed_at",
        "n",
        F.when(F.col("source_file") != F.col("m1.source_file"), F.col("m1.landed_at") < F.col("landed_at"))
        .otherwise(F.coalesce(F.col("m2") < F.col("landed_at"), F.lit(False)))
        .alias("redelivered"),
    )
    return flagged.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("InvoiceNo").alias("invoices"),
        F.sum(F.when(F.col("redelivered"), F.col("n")).otherwise(0)).cast("bigint").alias("redelivered"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


SOURCE_FILE_AUDIT_SQL = """
WITH r AS (
  SELECT p.*, EXISTS (
    SELECT 1 FROM purchase_lines q
    WHERE q.source_file <> p.source_file AND q.landed_at < p.landed_at
      AND q.InvoiceNo IS NOT DISTINCT FROM p.InvoiceNo AND q.StockCode IS NOT DISTINCT FROM p.StockCode
      AND q.Description IS NOT DISTINCT FROM p.Description AND q.Quantity IS NOT DISTINCT FROM p.Quantity
      AND q.InvoiceDate IS NOT DISTINCT FROM p.InvoiceDate AND q.UnitPrice IS NOT DISTINCT FROM p.UnitPrice
      AND q.CustomerID IS NOT DISTINCT FROM p.CustomerID AND q.Country IS NOT DISTINCT FROM p.Country
  ) AS redelivered
  FROM purchase_lines p
)
SELECT source_file, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (redelivered) FROM r r2 WHERE r2.source_file = r.source_file)) AS distinct_rows,
       count(DISTINCT InvoiceNo) AS invoices,
       count(*) FILTER (WHERE redelivered) AS redelivered,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM r GROUP BY source_file
"""


def fill_numeric_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines with usable numbers: a missing or malformed quantity or price is 0, text keeps its nulls."""
    price = F.trim("UnitPrice")
    numbers = {
        "Quantity": signed_integer("Quantity"),
        "UnitPrice": F.when(price.rlike(cleaning.DECIMAL_TEXT), price.try_cast("double")),
    }
    lines = tables.purchases(spark, root).select(*tables.PURCHASE_CSV_COLUMNS)
    return cleaning.fill_numeric(lines.withColumns(numbers))


FILL_NUMERIC_NULLS_SQL = r"""
SELECT InvoiceNo, StockCode, Description,
       coalesce(CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(Quantity) AS BIGINT) END, 0) AS Quantity,
       InvoiceDate,
       coalesce(CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                     THEN TRY_CAST(trim(UnitPrice) AS DOUBLE) END, 0) AS UnitPrice,
       CustomerID, Country
FROM purchase_lines
"""


def product_names(spark: SparkSession, root: str) -> DataFrame:
    """The description used most often for each product code; of equally frequent ones the smallest."""
    code = product_code("StockCode").alias("stock_code")
    spellings = tables.purchases(spark, root).groupBy(code, "Description").agg(F.count(F.lit(1)).alias("lines"))
    # null for lines without a description, which min leaves out
    choice = F.when(F.col("Description").isNotNull(), F.struct((-F.col("lines")).alias("order"), "Description"))
    found = spellings.groupBy("stock_code").agg(
        F.min(choice).alias("best"), F.count("Description").alias("spellings"), F.sum("lines").alias("lines")
    )
    return found.select(
        "stock_code",
        F.col("best.Description").alias("name"),
        "spellings",
        F.coalesce(-F.col("best.order"), F.lit(0)).alias("name_lines"),
        "lines",
    )


PRODUCT_NAMES_SQL = """
WITH s AS (
  SELECT upper(trim(StockCode)) AS stock_code, Description, count(*) AS n FROM purchase_lines GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY Description IS NULL, n DESC, Description) AS place FROM s
)
SELECT stock_code, max(Description) FILTER (WHERE place = 1) AS name, count(Description) AS spellings,
       coalesce(max(n) FILTER (WHERE place = 1 AND Description IS NOT NULL), 0) AS name_lines,
       CAST(sum(n) AS BIGINT) AS lines
FROM r GROUP BY stock_code
"""


def similar_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Product names that may differ only by typing errors, with the purchase lines that have each."""
    name = F.upper(F.trim(F.regexp_replace("Description", "\\s+", " ")))
    counts = tables.purchases(spark, root).groupBy(name.alias("name")).agg(F.count("*").alias("lines")).where("name <> ''")
    counts = counts.checkpoint()
    pairs = spelling.similar_pairs(counts, "name")
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("name").alias(side), F.col("lines").alias(f"lines_{side}")), side)
    return pairs.select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "distance", "lines_a", "lines_b")


SIMILAR_PRODUCT_NAMES_SQL = r"""
WITH names AS (
  SELECT upper(trim(regexp_replace(Description, '\s+', ' ', 'g'))) AS name, count(*) AS lines
  FROM purchase_lines GROUP BY 1 HAVING name <> ''
)
SELECT a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.name, b.name) AS INT) AS distance,
       a.lines AS lines_a, b.lines AS lines_b
FROM names a JOIN names b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2
WHERE levenshtein(a.name, b.name) <= 2
"""
