"""UTC calendar arithmetic on epoch seconds.

Ledger times are epoch seconds.  Months and days are derived with date
arithmetic (``date_from_unix_date``) rather than through ``TimestampType``,
so the answer never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Text form of a month in every result: two-digit month, slash, year.
MONTH_FORMAT = "MM/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(epoch: Column | str) -> Column:
    """UTC calendar date of epoch seconds; NULL when no date is that far away."""
    days = F.floor(_col(epoch) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def month_start(epoch: Column | str) -> Column:
    """First day of the UTC month of epoch seconds, as a date."""
    return F.trunc(utc_day(epoch), "month")


def month_label_of(date: Column | str) -> Column:
    """``MM/yyyy`` text of a date."""
    return F.date_format(_col(date), MONTH_FORMAT)


def month_label(epoch: Column | str) -> Column:
    """``MM/yyyy`` text of the UTC month of epoch seconds."""
    return month_label_of(month_start(epoch))


def month_start_of_label(label: Column | str) -> Column:
    """Parse a ``MM/yyyy`` label back to the first day of that month."""
    return F.to_date(_col(label), MONTH_FORMAT)


def utc_hour(epoch: Column | str) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return F.floor(F.pmod(_col(epoch), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_weekday(epoch: Column | str) -> Column:
    """ISO day of week in UTC: 1 for Monday through 7 for Sunday."""
    return (F.weekday(utc_day(epoch)) + 1).cast("int")


def with_month(df: DataFrame, epoch: str = "block_timestamp", name: str = "month") -> DataFrame:
    """Add the ``MM/yyyy`` UTC month label of an epoch-seconds column."""
    return df.withColumn(name, month_label(epoch))


def with_month_start(df: DataFrame, label: str = "month", name: str = "month_start") -> DataFrame:
    """Add the date a ``MM/yyyy`` label stands for."""
    return df.withColumn(name, month_start_of_label(label))
