"""Calendar arithmetic on ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def months_before(ts: Column | str, months: int) -> Column:
    """``ts`` minus whole calendar months, clamping the day to the month's end
    and keeping the time of day (Aug 31 10:00 minus 6 months is Feb 29 10:00)."""
    return _c(ts) - F.make_interval(F.lit(0), F.lit(int(months)))


def month_start(ts: Column | str) -> Column:
    """The first day of the month of ``ts``, at 00:00."""
    return F.date_trunc("month", _c(ts)).cast("timestamp_ntz")


def quarter_start(ts: Column | str) -> Column:
    """The first day of the calendar quarter of ``ts``, at 00:00."""
    return F.date_trunc("quarter", _c(ts)).cast("timestamp_ntz")


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Days between the date parts of ``start`` and ``end``."""
    return F.datediff(_c(end), _c(start))


def whole_months(first: Column | str, last: Column | str) -> Column:
    """Whole calendar months from ``first`` to ``last``.

    12 x year difference + month difference, minus one when ``last`` falls
    earlier in its month (day and time of day) than ``first`` does in its
    own, so Jan 31 to Feb 29 is 0 months.
    """
    a, b = _c(first), _c(last)
    months = (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
    earlier = (b - F.date_trunc("month", b).cast("timestamp_ntz")) < (
        a - F.date_trunc("month", a).cast("timestamp_ntz"))
    return (months - F.when(earlier, 1).otherwise(0)).cast("int")
