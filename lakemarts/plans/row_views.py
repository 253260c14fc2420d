"""Row-level views of raw tables: scans, projections, derived columns and global sorts.

These keep one output row per stored row, repeats included. Projections read only the
selected columns from Parquet; the derived columns are built-in expressions evaluated in
generated code. The global sorts use Spark's range partitioning, which samples the keys
to cut the table into ordered, evenly sized ranges that are sorted in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.functions import day_diff, equals, indicator, month_key
from lakemarts.sources.lake import read_table


def scan_lineitems(spark: SparkSession, lake: str) -> DataFrame:
    """The raw line items as stored: every row, column, name, position and type."""
    return read_table(spark, lake, "raw_lineitem")


SCAN_LINEITEMS_SQL = "SELECT * FROM raw_lineitem"


def lineitem_report_columns(spark: SparkSession, lake: str) -> DataFrame:
    """The line item columns the per-order report reads, in its order, unchanged."""
    return read_table(spark, lake, "raw_lineitem").select(
        "l_orderkey",
        "l_extendedprice",
        "l_discount",
        "l_tax",
        "l_shipdate",
        "l_receiptdate",
        "l_returnflag",
    )


LINEITEM_REPORT_COLUMNS_SQL = """
SELECT l_orderkey, l_extendedprice, l_discount, l_tax, l_shipdate, l_receiptdate, l_returnflag
FROM raw_lineitem
"""


def return_flag_indicators(spark: SparkSession, lake: str) -> DataFrame:
    """Per line: 0/1 indicators of the return flags ``A``, ``R`` and ``N``; NULL gives 0."""
    lines = read_table(spark, lake, "raw_lineitem")
    return lines.select(
        "l_orderkey",
        "l_linenumber",
        "l_returnflag",
        indicator("l_returnflag", "A").alias("is_a"),
        indicator("l_returnflag", "R").alias("is_r"),
        indicator("l_returnflag", "N").alias("is_n"),
    )


RETURN_FLAG_INDICATORS_SQL = """
SELECT l_orderkey, l_linenumber, l_returnflag,
       CASE WHEN l_returnflag = 'A' THEN 1 ELSE 0 END AS is_a,
       CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END AS is_r,
       CASE WHEN l_returnflag = 'N' THEN 1 ELSE 0 END AS is_n
FROM raw_lineitem
"""


def line_equality_tests(spark: SparkSession, lake: str) -> DataFrame:
    """Per line: is the flag exactly ``R``, and was it received on its commit day.

    Both are three-valued: NULL when a compared value is NULL.
    """
    lines = read_table(spark, lake, "raw_lineitem")
    return lines.select(
        "l_orderkey",
        "l_linenumber",
        "l_returnflag",
        "l_commitdate",
        "l_receiptdate",
        equals("l_returnflag", "R").alias("flag_is_r"),
        equals("l_receiptdate", F.col("l_commitdate")).alias("on_commit_day"),
    )


LINE_EQUALITY_TESTS_SQL = """
SELECT l_orderkey, l_linenumber, l_returnflag, l_commitdate, l_receiptdate,
       l_returnflag = 'R' AS flag_is_r,
       l_receiptdate = l_commitdate AS on_commit_day
FROM raw_lineitem
"""


def order_months(spark: SparkSession, lake: str) -> DataFrame:
    """Per order row: its calendar month as ``yyyy-MM`` text; NULL for a NULL date."""
    orders = read_table(spark, lake, "raw_orders")
    return orders.select("o_orderkey", "o_loaded_at", "o_orderdate", month_key("o_orderdate").alias("o_month"))


ORDER_MONTHS_SQL = """
SELECT o_orderkey, o_loaded_at, o_orderdate, strftime(o_orderdate, '%Y-%m') AS o_month
FROM raw_orders
"""


def line_delivery_days(spark: SparkSession, lake: str) -> DataFrame:
    """Per line: signed calendar days from shipment to receipt; NULL if a date is NULL."""
    lines = read_table(spark, lake, "raw_lineitem")
    return lines.select(
        "l_orderkey",
        "l_linenumber",
        "l_shipdate",
        "l_receiptdate",
        day_diff("l_receiptdate", "l_shipdate").alias("delivery_days"),
    )


LINE_DELIVERY_DAYS_SQL = """
SELECT l_orderkey, l_linenumber, l_shipdate, l_receiptdate,
       CAST(date_diff('day', l_shipdate, l_receiptdate) AS INTEGER) AS delivery_days
FROM raw_lineitem
"""


def orders_by_key(spark: SparkSession, lake: str) -> DataFrame:
    """All order rows sorted by ``o_orderkey`` ascending, NULL first."""
    return read_table(spark, lake, "raw_orders").orderBy(F.col("o_orderkey").asc_nulls_first())


ORDERS_BY_KEY_SQL = "SELECT * FROM raw_orders ORDER BY o_orderkey NULLS FIRST"


def customers_by_nation_segment(spark: SparkSession, lake: str) -> DataFrame:
    """All customer rows sorted by nation key, segment and customer key, NULLs first.

    Text sorts by code point, so case and leading spaces matter.
    """
    return read_table(spark, lake, "raw_customer").orderBy(
        F.col("c_nationkey").asc_nulls_first(),
        F.col("c_mktsegment").asc_nulls_first(),
        F.col("c_custkey").asc_nulls_first(),
    )


CUSTOMERS_BY_NATION_SEGMENT_SQL = """
SELECT * FROM raw_customer
ORDER BY c_nationkey NULLS FIRST, c_mktsegment NULLS FIRST, c_custkey NULLS FIRST
"""


def latest_order_versions(spark: SparkSession, lake: str) -> DataFrame:
    """One row per ``o_orderkey``: the version of the order loaded last.

    Corrected orders arrive again with a later ``o_loaded_at``; exact repeats share it. A
    maximum by load time per key combines on each task before the shuffle, so this needs
    no window over whole orders, and a key with many versions costs one row per task.
    """
    orders = read_table(spark, lake, "raw_orders")
    latest = orders.groupBy("o_orderkey").agg(
        F.max_by(F.struct(*[F.col(c) for c in orders.columns]), F.col("o_loaded_at")).alias("_latest")
    )
    return latest.select("_latest.*")


LATEST_ORDER_VERSIONS_SQL = """
SELECT * EXCLUDE (version_rank)
FROM (
  SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY o_loaded_at DESC) AS version_rank
  FROM raw_orders
)
WHERE version_rank = 1
"""
