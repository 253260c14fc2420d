"""Column builders used by every report.

All of them return :class:`pyspark.sql.Column` expressions made of built-in Spark
functions, so they run inside whole-stage code generation and never call Python per row.
"""

from lakemarts.functions.measures import (
    category_count,
    day_diff,
    equals,
    indicator,
    mean_day_diff,
    month_key,
    to_date,
)

__all__ = [
    "category_count",
    "day_diff",
    "equals",
    "indicator",
    "mean_day_diff",
    "month_key",
    "to_date",
]
