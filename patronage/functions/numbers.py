"""Number parsing and formatting for delivered text columns.

Two families of rules exist side by side:

* *whole-number* rules, which reproduce how the customer metric has always
  counted money: the quantity loses every non-word character (so signs and
  points vanish) and the unit price is truncated toward zero before multiplying;
* *exact* rules, which read signed integers and exact decimals and leave
  anything malformed as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.text import strip_non_word

# Patterns end in \\z, as $ would also match before a final line break.

# Text accepted by the truncating long conversion: optional sign, then digits
# with an optional point and optional digits, or a point and optional digits.
TRUNCATABLE_NUMBER = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*)\\z"

# An optionally signed integer.
SIGNED_INTEGER = "^[+-]?[0-9]+\\z"

# An optionally signed decimal: digits with an optional point and digits, or a
# point and digits.
SIGNED_DECIMAL = "^[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)\\z"

# A customer number: digits, optionally followed by a point and zeros.
CUSTOMER_NUMBER = "^([0-9]+)([.]0+)?\\z"

# Exact prices and amounts are held with ten decimal places.
PRICE_TYPE = "decimal(28,10)"
AMOUNT_TYPE = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long_truncating(text: Column | str) -> Column:
    """Read text as a long, cutting any fraction toward zero.

    ``"2.55"`` gives 2, ``"-3.9"`` gives -3, ``".5"`` and ``"."`` give 0, ``"5."``
    gives 5. Surrounding spaces are ignored.  Anything else (``"1,000"``,
    ``"1e3"``, ``"abc"``, out of long range) gives null.  This is the lenient
    string-to-long cast of older Spark releases, written without relying on the
    session's ANSI setting.
    """
    t = F.trim(_col(text))
    whole = F.substring_index(t, ".", 1)
    as_long = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(
        whole.try_cast("bigint")
    )
    return F.when(t.rlike(TRUNCATABLE_NUMBER), as_long)


def quantity_whole(quantity: Column | str) -> Column:
    """Quantity under the whole-number rules.

    Every character other than ASCII letters, digits and underscore is removed
    and the rest read as a long; null unless the rest is all digits and fits.
    So ``-6`` counts 6 and ``1.5`` counts 15.
    """
    return strip_non_word(quantity).try_cast("bigint")


def price_whole(price: Column | str) -> Column:
    """Unit price under the whole-number rules: truncated toward zero, null without any digit."""
    return F.when(_col(price).rlike("[0-9]"), to_long_truncating(price))


def signed_integer(text: Column | str) -> Column:
    """Trimmed text as a long if it is an optionally signed integer that fits, else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast("bigint"))


def exact_decimal(text: Column | str, type_: str = PRICE_TYPE) -> Column:
    """Trimmed text as an exact decimal if it is an optionally signed decimal, else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(SIGNED_DECIMAL), t.try_cast(type_))


def exact_product(quantity: Column | str, price: Column | str) -> Column:
    """A long times a price of ``PRICE_TYPE``, exact in all decimals; null from 10^27 on.

    Whole and fractional part are multiplied apart, as the type of the product
    of two long decimals would have too few decimals.
    """
    price, quantity = _col(price), _col(quantity).cast("decimal(19,0)")
    whole = F.floor(price)
    parts = quantity * whole, quantity * (price - whole).cast("decimal(10,10)")
    return F.try_add(parts[0].try_cast("decimal(37,10)"), parts[1]).cast(AMOUNT_TYPE)


def exact_amount(quantity: Column | str, price: Column | str) -> Column:
    """Signed integer quantity times exact decimal price; null if either is malformed."""
    return exact_product(signed_integer(quantity), exact_decimal(price))


def money(amount: Column | str) -> Column:
    """Sum of exact amounts, rounded half up to cents; null without amounts, and if the sum reaches 10^28."""
    return F.round(F.try_sum(_col(amount)), 2).cast("decimal(38,2)")


def customer_number(text: Column | str) -> Column:
    """Trimmed customer text as a long when it is digits, optionally ``.0``-suffixed."""
    t = F.trim(_col(text))
    return F.when(t.rlike(CUSTOMER_NUMBER), F.regexp_extract(t, CUSTOMER_NUMBER, 1).try_cast("bigint"))


def customer_key_normal_form(text: Column | str) -> Column:
    """Trim spaces and drop a trailing point followed only by zeros (``' 12345.0'`` -> ``12345``)."""
    return F.regexp_replace(F.trim(_col(text)), "[.]0+\\z", "")


def format_amount(value: Column | str, places: int = 2) -> Column:
    """Format with a comma every three digits and a fixed number of decimals: ``1,234,567.00``."""
    return F.format_number(_col(value), places)


def parse_amount(text: Column | str) -> Column:
    """Remove grouping commas and read the whole part as a long."""
    return to_long_truncating(F.regexp_replace(_col(text), ",", ""))
