"""Calendar arithmetic: tenure, pay periods and date text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenure_in_months(start: Column | str, as_of: date | Column) -> Column:
    """Whole monthly anniversaries from start to as_of (negative for a later start).

    An anniversary on a day the month lacks falls on its last day, which is
    what add_months does.  With m the difference in calendar months and a the
    m-th anniversary, the tenure is m-1 when start <= as_of < a, m+1 when
    a < as_of < start, else m.  Null start gives null.
    """
    s = _col(start)
    end = F.lit(as_of)
    m = (F.year(end) - F.year(s)) * 12 + (F.month(end) - F.month(s))
    anniversary = F.add_months(s, m)
    return (
        F.when(s.isNull(), F.lit(None).cast("int"))
        .when((s <= end) & (end < anniversary), m - 1)
        .when((anniversary < end) & (end < s), m + 1)
        .otherwise(m)
        .cast("int")
    )


def period_date(year: Column | str, month: Column | str) -> Column:
    """First day of the pay month; null unless year is 1..9999 and month 1..12."""
    y, m = _col(year), _col(month)
    valid = y.between(1, 9999) & m.between(1, 12)
    return F.when(valid, F.make_date(y, m, F.lit(1)))


def valid_period(year: Column | str, month: Column | str) -> Column:
    """True when year and month name a real calendar month: 1..9999 and 1..12.

    Each is mentioned once, as distance from the middle of its range, because
    a filter on typed lines repeats the typing for every mention.
    """
    y, m = _col(year).cast("bigint"), _col(month).cast("bigint")
    return F.coalesce((F.abs(y - 5000) <= 4999) & (F.abs(m * 2 - 13) <= 11), F.lit(False))


def day_month_year(d: Column | str) -> Column:
    """A date as zero-padded dd-MM-yyyy text."""
    return F.date_format(_col(d), "dd-MM-yyyy")
