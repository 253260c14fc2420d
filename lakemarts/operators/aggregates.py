"""Grouped aggregations.

Spark aggregates in two phases: each task combines its own rows per key, and only those
partial results are shuffled. Counts, sums, minima and maxima combine to a few bytes per
key, so a key holding a large share of the rows costs its reducer one small record per map
task rather than its rows.

An exact distinct count and a median need the values of a group. How often each value occurs per
group answers both, and gives the other measures of the column as well, so a profile reads and joins
its input once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.operators.medians import mark_median

# Parts in which the distinct ids of one group are counted.
ID_PARTS = 16


def group_stats(df: DataFrame, keys: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` with ``measures``; NULL keys form their own group."""
    return df.groupBy(*keys).agg(*measures)


def distinct_count(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL ``column`` values per ``keys``, as ``name``."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(column)).alias(name))


def grouped_profile(
    df: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, str, str]], distinct: tuple[str, str] | None = None
) -> DataFrame:
    """Per ``keys``: the number of distinct non-NULL values, and measures of number columns.

    ``distinct`` is the ``(name, column)`` of the distinct count. A measure is ``(name, kind, column)``
    with the kind ``count``, ``sum``, ``mean``, ``median`` (the lower one), ``min`` or ``max``; NULLs
    are skipped, and a group without any value has NULL, or the count 0. Numbers are read as doubles.
    The output is ``keys``, the distinct count, then the measures.
    """
    columns = list(dict.fromkeys(c for _, _, c in measures))
    no_id = F.lit(None).cast(df.schema[distinct[1]].dataType) if distinct else F.lit(None).cast("int")
    parts = [F.struct(F.lit(i).alias("_i"), no_id.alias("_id"), F.col(c).cast("double").alias("_value")) for i, c in enumerate(columns)]
    if distinct:
        # Negative parts hold the ids, spread so that one group's fill no single task.
        part = -1 - F.pmod(F.hash(distinct[1]), F.lit(ID_PARTS))
        parts.append(F.struct(part.alias("_i"), F.col(distinct[1]).alias("_id"), F.lit(None).cast("double").alias("_value")))
    values = df.select(*keys, F.inline(F.array(*parts)))
    counts = values.groupBy(*keys, "_i", "_id", "_value").agg(F.count("_value").alias("_n"))
    marked = mark_median(counts, [*keys, "_i"], "_value", "_n", "_median")
    total = F.col("_value") * F.col("_n")

    def measure(kind: str, column: str) -> Column:
        own = lambda c: F.when(F.col("_i") == columns.index(column), c)
        return {
            "count": lambda: F.coalesce(F.sum(own(F.col("_n"))), F.lit(0)),
            "sum": lambda: F.sum(own(total)),
            "mean": lambda: F.try_divide(F.sum(own(total)), F.sum(own(F.col("_n")))),
            "median": lambda: F.max(own(F.col("_median"))),
            "min": lambda: F.min(own(F.col("_value"))),
            "max": lambda: F.max(own(F.col("_value"))),
        }[kind]()

    found = [F.count("_id").alias(distinct[0])] if distinct else []
    return marked.groupBy(*keys).agg(*found, *[measure(kind, column).alias(name) for name, kind, column in measures])
