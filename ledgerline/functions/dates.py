"""Calendar-month expressions.

Months are handled as integer indexes (``year * 12 + month - 1``) wherever a
report walks through them: the arithmetic never overflows the date range, even
for the 9999-12-31 sentinel end date, and integer ranges explode cheaply.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col) -> Column:
    """First day of the date's month, as a date (NULL stays NULL)."""
    return F.trunc(_c(col), "month")


def month_label(col) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_c(col), "yyyy-MM")


def month_index(col) -> Column:
    """Integer month number of a date: ``year * 12 + month - 1``."""
    c = _c(col)
    return F.year(c) * 12 + F.month(c) - 1


def date_of_month_index(col) -> Column:
    """First day of the month with the given integer month number."""
    c = _c(col)
    return F.make_date(F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))


def utc_date(col) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(col)) / 86400).cast("int"))


def utc_text(col) -> Column:
    """A timestamp's date and time in UTC as text, whatever the session time zone."""
    seconds = (F.unix_micros(_c(col)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)).cast("string")
