"""Checking that input tables carry the columns a report reads, with usable types.

The check looks at the schema in the Parquet footers only; it reads no rows. It runs
before anything is built, so a missing or mistyped column fails the run at once with the
names of every offending column instead of failing half way through a write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Kinds of input column and the types that serve each.
KEY = "key"  # integers
MEASURE = "measure"  # any number
CATEGORY = "category"  # text
DATE = "date"  # a date, a timestamp, or ISO text


def usable(kind: str, dtype: DataType) -> bool:
    if kind == KEY:
        return isinstance(dtype, IntegralType)
    if kind == MEASURE:
        return isinstance(dtype, NumericType)
    if kind == CATEGORY:
        return isinstance(dtype, StringType)
    if kind == DATE:
        return isinstance(dtype, (DateType, TimestampType, TimestampNTZType, StringType))
    raise ValueError(f"unknown column kind {kind!r}")


class InputColumnsError(ValueError):
    """Raised when input tables lack columns a report reads, or hold them as unusable types."""


def column_checks(
    schemas: Mapping[str, StructType], required: Mapping[str, Iterable[tuple[str, str]]]
) -> list[tuple[str, str, str | None, bool]]:
    """``(table, column, type, ok)`` for each required column; names match ignoring case."""
    rows = []
    for table, cols in required.items():
        fields = {f.name.lower(): f for f in schemas[table].fields}
        for name, kind in cols:
            field = fields.get(name.lower())
            dtype = field.dataType.simpleString() if field else None
            rows.append((table, name, dtype, bool(field) and usable(kind, field.dataType)))
    return rows


def check_columns(
    schemas: Mapping[str, StructType], required: Mapping[str, Iterable[tuple[str, str]]]
) -> None:
    """Raise :class:`InputColumnsError` naming every missing or unusable column."""
    bad = [
        f"{t}.{c} ({'missing' if d is None else d})"
        for t, c, d, ok in column_checks(schemas, required)
        if not ok
    ]
    if bad:
        raise InputColumnsError("input columns missing or unusable: " + ", ".join(bad))


def column_check_table(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    required: Mapping[str, Iterable[tuple[str, str]]],
) -> DataFrame:
    """The checks of :func:`column_checks` as a DataFrame."""
    return spark.createDataFrame(
        column_checks(schemas, required),
        "table_name string, column_name string, data_type string, ok boolean",
    )
