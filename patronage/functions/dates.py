"""Date and time parsing for delivered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice time as delivered: M/d/yyyy H:mm, with one or two digits for month,
# day and hour and exactly two for minutes.
INVOICE_TIME = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\\z"

# A date and time written exactly as yyyy-MM-dd HH:mm:ss.
ISO_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\\z"

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE = "^([0-9]{4})-([0-9]{2})-([0-9]{2})\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_invoice_time(text: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm`` into a ``timestamp_ntz``; null unless it names a real time.

    The shape is checked with a regular expression, a second one puts the parts
    in the order of an ISO time and ``try_cast`` reads that, so impossible dates
    (``2/30/2021``) and hours (``24:00``) give null instead of failing,
    independent of time zone.
    """
    t = _col(text)
    iso = F.regexp_replace(t, INVOICE_TIME, "$3-$1-$2 $4:$5")
    return F.when(t.rlike(INVOICE_TIME), iso.try_cast("timestamp_ntz"))


def parse_iso_time(text: Column | str) -> Column:
    """Text exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, as a ``timestamp_ntz``; else null."""
    t = _col(text)
    parts = F.split(t, "[- :]")
    return F.when(t.rlike(ISO_TIME), F.try_make_timestamp_ntz(*(F.get(parts, i).cast("int") for i in range(6))))


def parse_iso_date(text: Column | str) -> Column:
    """Text exactly ``yyyy-MM-dd`` naming a real calendar date, as a date; else null."""
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, ISO_DATE, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), F.lit(0), F.lit(0), F.lit(0))
    return F.when(t.rlike(ISO_DATE), F.to_date(ts))


def is_iso_date(text: Column | str) -> Column:
    """True iff the text is exactly ``yyyy-MM-dd`` and names a real date."""
    return parse_iso_date(text).isNotNull()
