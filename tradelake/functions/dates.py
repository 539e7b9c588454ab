"""Date expressions: business dates, dates embedded in lake paths, periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First ISO date (yyyy-mm-dd) anywhere in a string.
ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def business_date(local_ts: Column, cutoff_hour: int = 15) -> Column:
    """Trading day a local wall-clock time belongs to.

    From ``cutoff_hour`` o'clock on, a time belongs to its own calendar day;
    before that, to the previous day.  No trading calendar applies.
    """
    if cutoff_hour == 0:
        return F.to_date(local_ts)
    shifted = local_ts - F.make_dt_interval(F.lit(0), F.lit(cutoff_hour))
    return F.to_date(shifted)


def calendar_date(local_ts: Column) -> Column:
    """Plain calendar date of a local time (the business date with cutoff 0)."""
    return F.to_date(local_ts)


def date_in_path(path: Column) -> Column:
    """First ``yyyy-mm-dd`` in a path as a DATE; NULL if absent or not a real date."""
    text = F.regexp_extract(path, ISO_DATE_PATTERN, 0)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def iso_date(day: Column) -> Column:
    """A date as ISO text, ``yyyy-mm-dd``."""
    return F.date_format(day, "yyyy-MM-dd")


def month_of(day: Column) -> Column:
    """``yyyy-mm`` of a date."""
    return F.date_format(day, "yyyy-MM")


def period_start_end(period: str) -> tuple[dt.date, dt.date]:
    """First and last day of a ``yyyy`` or ``yyyy-mm`` period.

    A period is matched as the ISO-text prefix of a date, so filtering on this
    closed range lets Parquet and partition pruning apply.
    """
    period = period.strip()
    if len(period) == 4 and period.isdigit():
        year = int(period)
        return dt.date(year, 1, 1), dt.date(year, 12, 31)
    if len(period) == 7 and period[4] == "-" and period[:4].isdigit() and period[5:].isdigit():
        year, month = int(period[:4]), int(period[5:])
        first = dt.date(year, month, 1)
        following = dt.date(year + month // 12, month % 12 + 1, 1)
        return first, following - dt.timedelta(days=1)
    raise ValueError(f"period must be 'yyyy' or 'yyyy-mm', got {period!r}")
