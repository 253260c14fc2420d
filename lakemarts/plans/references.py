"""Auditing the references between the raw tables before marts are built on them.

The marts join with left outer joins, so a missing or unknown key is no error there: its rows
end up under NULL names. The audit says how many rows that concerns, per reference.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.sources.lake import RAW_TABLES, read_tables

# Referring table and column, then the table and column referred to.
REFERENCES = (
    ("raw_nation", "n_regionkey", "raw_region", "r_regionkey"),
    ("raw_supplier", "s_nationkey", "raw_nation", "n_nationkey"),
    ("raw_customer", "c_nationkey", "raw_nation", "n_nationkey"),
    ("raw_partsupp", "ps_partkey", "raw_part", "p_partkey"),
    ("raw_lineitem", "l_partkey", "raw_part", "p_partkey"),
    ("raw_partsupp", "ps_suppkey", "raw_supplier", "s_suppkey"),
    ("raw_lineitem", "l_suppkey", "raw_supplier", "s_suppkey"),
    ("raw_orders", "o_custkey", "raw_customer", "c_custkey"),
    ("raw_lineitem", "l_orderkey", "raw_orders", "o_orderkey"),
)


def reference_counts(referring: DataFrame, column: str, referenced: DataFrame, key: str) -> DataFrame:
    """One row: ``row_count, null_rows, orphan_rows, orphan_keys`` of a reference.

    Rows are counted per key before the join, so a key that holds a large share of them, NULL
    included, is one row in it. All counts of an empty table are 0.
    """
    counts = referring.groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    known = referenced.select(F.col(key).alias("_known")).distinct()
    joined = counts.join(known, F.col("_key") == F.col("_known"), "left")
    orphan = F.col("_key").isNotNull() & F.col("_known").isNull()
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))
    return joined.agg(
        total(F.lit(True)).alias("row_count"),
        total(F.col("_key").isNull()).alias("null_rows"),
        total(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )


def audit_references(
    spark: SparkSession, lake: str, references: Sequence[tuple[str, str, str, str]] = REFERENCES
) -> DataFrame:
    """Per reference between raw tables: its rows, those without a key, and those whose key is unknown.

    ``orphan_rows`` have a key that occurs nowhere in the referenced column, and ``orphan_keys``
    counts these keys once each.
    """
    tables = read_tables(spark, lake, RAW_TABLES)
    audits = [
        reference_counts(tables[table], column, tables[other], key).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(other).alias("referenced_table"), "*"
        )
        for table, column, other, key in references
    ]
    return reduce(DataFrame.unionByName, audits)


REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{other}' AS referenced_table,
       count(*) AS row_count,
       count(*) FILTER ({column} IS NULL) AS null_rows,
       count(*) FILTER ({column} NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL)) AS orphan_keys
FROM {table}"""
    for table, column, other, key in REFERENCES
)
