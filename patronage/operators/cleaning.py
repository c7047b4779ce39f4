"""Cleaning and type conformance of delivered purchase rows.

``conform_strict`` and ``conform_loose`` turn delivered text into a target
table's types and add ``reject_reason``: the name of the first column the table
would refuse, or null.  Computing validity as a column lets a load decide
before writing anything, instead of failing half-way through an insert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.dates import parse_invoice_time
from patronage.functions.text import scrub
from patronage.schemas import PURCHASES_LOOSE, PURCHASES_STRICT, varchar_limits
from patronage.sources.tables import PURCHASE_CSV_COLUMNS

# Default values the purchase loader fills in for missing values.
DEFAULT_CUSTOMER_ID = 10000
DEFAULT_DESCRIPTION = "No Description"

# Whole numbers, optionally written with a point and zeros (12345.0).
WHOLE_NUMBER = "^[+-]?[0-9]+([.]0*)?\\z"
INTEGER_TEXT = "^[+-]?[0-9]+\\z"
DECIMAL_TEXT = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\z"
FLOAT_TEXT = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"

# Columns of the strict table whose text may have spaces around it.
NUMBER_COLUMNS = ("quantity", "unit_price", "customer_id")

# Text the strict loader treats as a missing value.
MISSING_MARKERS = ("", "N/A")


def _missing(c: Column, is_text: bool) -> Column:
    """Null, empty or ``N/A``; spaces around it count in text columns only."""
    return c.isNull() | (c if is_text else F.trim(c)).isin(*MISSING_MARKERS)


def whole_number(text: Column, type_: str = "int") -> Column:
    """Trimmed whole-number text (``12345`` or ``12345.0``) as a number; null otherwise."""
    t = F.trim(text)
    return F.when(t.rlike(WHOLE_NUMBER), F.regexp_extract(t, "^([+-]?[0-9]+)", 1).try_cast(type_))


def fill_defaults(purchases: DataFrame, customer_type: str = "int") -> DataFrame:
    """Fill the loader's defaults: customer 10000, description ``No Description``.

    The customer id becomes its whole number (``12345.0`` gives 12345); other
    text becomes null.  Empty text counts as missing.  A wider ``customer_type``
    keeps numbers beyond the int range, for loads that refuse them.
    """
    cust = F.col("CustomerID")
    desc = F.col("Description")
    filled_cust = F.when(cust.isNull() | (cust == ""), F.lit(DEFAULT_CUSTOMER_ID)).otherwise(whole_number(cust, customer_type))
    filled_desc = F.when(desc.isNull() | (desc == ""), F.lit(DEFAULT_DESCRIPTION)).otherwise(desc)
    out = []
    for c in PURCHASE_CSV_COLUMNS:
        if c == "CustomerID":
            out.append(filled_cust.cast(customer_type).alias(c))
        elif c == "Description":
            out.append(filled_desc.alias(c))
        else:
            out.append(F.col(c))
    return purchases.select(*out)


def fill_numeric(df: DataFrame, value: int | float = 0) -> DataFrame:
    """Replace nulls in numeric columns only; text columns are left as they are."""
    return df.na.fill(value)


def double_text(c: Column) -> Column:
    """A double as its shortest decimal, whole values with ``.0`` and never with an exponent."""
    text = c.cast("string")
    part = lambda i: F.regexp_extract(text, "^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)$", i)
    sign, digits, power = part(1), F.concat(part(2), part(3)), part(4).try_cast("int")
    # the first digit stands before the point, so the point moves right by the power
    whole = F.rpad(F.left(digits, power + 1), power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), F.regexp_replace(digits, "0+$", ""))
    return F.when(~text.contains("E"), text).when(power >= 0, large).otherwise(small)


def stringify(df: DataFrame, null_as: str | None = None) -> DataFrame:
    """Cast every column to text; nulls stay null unless ``null_as`` is given."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        text = double_text(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.cast("string")
        if null_as is not None:
            text = F.coalesce(text, F.lit(null_as))
        cols.append(text.alias(f.name))
    return df.select(*cols)


def scrub_all(df: DataFrame) -> DataFrame:
    """Delete every character that is not a Unicode letter, number or ``_``, in every column."""
    return df.select(*[scrub(F.col(c)).alias(c) for c in df.columns])


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def conform_strict(purchases: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Convert delivered purchase text (columns by position) to the strict table's types.

    Null, empty or ``N/A`` values become null and are not failures.  A present
    value that does not convert, overflows or is too long becomes null and
    fails; ``reject_reason`` names the first failing target column.  Columns
    named in ``keep`` are passed through unchanged, prefixed with ``raw_``.
    """
    src = purchases.columns[:8]
    names = PURCHASES_STRICT.names
    limits = varchar_limits(PURCHASES_STRICT)
    # First projection: every conversion is evaluated once per row, into its
    # own column; the second projection only compares those columns.
    converted = []
    for name, col_name in zip(names, src):
        raw = F.col(f"`{col_name}`")
        t = F.trim(raw)
        if name in limits:
            value = raw
            ok = F.length(raw) <= limits[name]
        elif name == "quantity":
            value = F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))
            ok = None
        elif name == "invoice_date":
            value = parse_invoice_time(raw)
            ok = None
        elif name == "unit_price":
            value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(8,3)"))
            ok = None
        elif name == "customer_id":
            value = whole_number(raw)
            ok = None
        else:
            raise AssertionError(name)
        converted += [
            _missing(raw, name not in NUMBER_COLUMNS).alias(f"__m_{name}"),
            value.alias(f"__v_{name}"),
            (ok if ok is not None else F.lit(True)).alias(f"__ok_{name}"),
        ]
    kept = [F.col(f"`{c}`").alias(f"raw_{c}") for c in (keep or [])]
    stage = purchases.select(*converted, *kept)
    failed = {}
    values = {}
    for name in names:
        m, v, ok = F.col(f"__m_{name}"), F.col(f"__v_{name}"), F.col(f"__ok_{name}")
        good = v.isNotNull() & ok
        values[name] = F.when(~m & good, v)
        failed[name] = ~m & ~good
    return stage.select(
        *[values[n].alias(n) for n in names],
        _first_failure([(n, failed[n]) for n in names]).alias("reject_reason"),
        *[F.col(f"raw_{c}") for c in (keep or [])],
    )


def conform_loose(filled: DataFrame) -> DataFrame:
    """Convert defaulted purchase rows to the loose table's types, marking refused rows.

    A row is refused when a text exceeds its length, ``Quantity`` is not an
    integer text, ``UnitPrice`` is not a number or a value is out of range.
    Null values load as null.
    """
    limits = varchar_limits(PURCHASES_LOOSE)
    names = PURCHASES_LOOSE.names
    values: dict[str, Column] = {}
    failed: dict[str, Column] = {}
    for name in names:
        raw = F.col(name)
        t = F.trim(raw)
        if name in limits:
            value, ok = raw, F.length(raw) <= limits[name]
        elif name == "Quantity":
            value = F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))
            ok = value.isNotNull()
        elif name == "UnitPrice":
            value = F.when(t.rlike(FLOAT_TEXT), t.try_cast("double"))
            ok = F.abs(value) < float("inf")
        elif name == "CustomerID":
            value = raw.try_cast("int")
            ok = value.isNotNull()
        else:
            raise AssertionError(name)
        values[name] = F.when(raw.isNotNull() & ok, value)
        failed[name] = raw.isNotNull() & ~F.coalesce(ok, F.lit(False))
    return filled.select(
        *[values[n].alias(n) for n in names],
        _first_failure([(n, failed[n]) for n in names]).alias("reject_reason"),
    )
