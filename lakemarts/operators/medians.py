"""The lower median, exact for groups of any size, from the counts of a group's values.

Counts are combined on each task and spread over all reducers by group and value, so a group that
holds a large share of the rows is never gathered. Of these counts a running sum is taken in the
order of the values, and the median is the value at which it reaches half of the group. Only this
last step has a group's distinct values in one task; measures with two decimals have few of them
compared with rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mark_median(counts: DataFrame, group: Sequence[str], value: str, count: str, name: str) -> DataFrame:
    """``counts`` with ``name``: the row's ``value`` if it is ranked ceil(n / 2) among the group's n values, else NULL.

    ``count`` is how often a value occurs, 0 for NULL. The median is one of the values, never
    between two: for 1, 2, 3, 4 it is 2.
    """
    rows = Window.partitionBy(*group)
    running = F.sum(count).over(rows.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumn("_up_to", running).withColumn("_half", F.ceil(F.sum(count).over(rows) / 2))
    middle = (F.col("_up_to") >= F.col("_half")) & (F.col("_up_to") - F.col(count) < F.col("_half"))
    return ranked.withColumn(name, F.when(middle, F.col(value))).drop("_up_to", "_half")
