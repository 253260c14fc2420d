"""Measures and scalar expressions of the reports.

Sums and means are Spark's own over the values as they are stored, so nothing is rounded. A sum
of doubles may differ in its last bits between runs that partition the data differently.
Medians are in :mod:`lakemarts.operators.medians`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals(c: str | Column, other: object) -> Column:
    """Case-sensitive, three-valued equality: NULL when either side is NULL."""
    rhs = other if isinstance(other, Column) else F.lit(other)
    return _col(c) == rhs


def indicator(c: str | Column, value: object) -> Column:
    """1 when the column equals ``value`` exactly, else 0; NULL gives 0."""
    return F.when(equals(c, value), F.lit(1)).otherwise(F.lit(0))


def category_count(c: str | Column, value: object) -> Column:
    """Rows whose column equals ``value`` exactly, as a bigint that is never NULL."""
    return F.count_if(equals(c, value))


def to_date(c: str | Column) -> Column:
    """The calendar date of a date, a timestamp or ISO text.

    A timestamp without time zone keeps its own date; ISO text is parsed, and text that
    is not a date raises an error rather than turning into NULL.
    """
    return F.to_date(_col(c))


def month_key(c: str | Column) -> Column:
    """Calendar month of a date-like column as ``yyyy-MM`` text; NULL for NULL."""
    return F.date_format(to_date(c), "yyyy-MM")


def day_diff(end: str | Column, start: str | Column) -> Column:
    """Signed calendar days from ``start`` to ``end``; time of day is ignored."""
    return F.datediff(to_date(end), to_date(start))


def mean_day_diff(end: str | Column, start: str | Column) -> Column:
    """Mean of :func:`day_diff` over rows that have both dates; NULL if none do.

    The integer sum is exact, so the mean does not depend on partitioning.
    """
    diff = day_diff(end, start)
    return F.try_divide(F.sum(diff).cast("double"), F.count(diff))
