"""Publishing Parquet folders as named, typed catalog tables.

A published table is external: the catalog holds its name, declared columns and location,
and the files stay where they were written. Dropping the name never deletes the files.
Republishing drops the earlier definition and registers the name again, which also
discards any file listing Spark cached for the old files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class ManagedTableError(ValueError):
    """Raised instead of replacing a table whose files would be deleted with it."""


def quote(identifier: str) -> str:
    """Backquote every part of a possibly qualified name."""
    return ".".join(f"`{p.replace('`', '``')}`" for p in identifier.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def register_parquet_table(
    spark: SparkSession, name: str, location: str, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Expose the Parquet files at ``location`` as table ``name`` with the declared ``columns``.

    Any earlier definition of the name is dropped first; its files are left alone. A table whose
    files the catalog owns would lose them, so such a name raises :class:`ManagedTableError`. Only
    the declared columns are exposed, in their order and with their types. Returns the
    table read by name.
    """
    ddl = ", ".join(f"{quote(c)} {t}" for c, t in columns)
    loc = location.replace("'", "\\'")
    if spark.catalog.tableExists(quote(name)) and spark.catalog.getTable(quote(name)).tableType == "MANAGED":
        raise ManagedTableError(f"{name} is a managed table; dropping it would delete its files")
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(f"CREATE TABLE {quote(name)} ({ddl}) USING parquet LOCATION '{loc}'")
    return spark.table(name)
