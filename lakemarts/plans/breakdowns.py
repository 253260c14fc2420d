"""Grouped breakdowns of single raw tables.

Each job takes a session and the lake root holding the raw tables and returns a lazy
DataFrame with one row per group. Group keys are used exactly as stored: NULL forms its
own group, and case or space variants of a text value are separate groups. Repeated rows
count each time they occur.

All aggregates combine partially on each task before the shuffle, so a key holding a
large share of the rows (supplier 1, order 1) reaches its reducer as one small partial
result per task; medians are taken from value counts (:mod:`lakemarts.operators.medians`).
Each job has a SQL statement beside it that states the same result for any engine with the
raw tables registered under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.functions import (
    category_count,
    mean_day_diff,
)
from lakemarts.operators import (
    distinct_count,
    group_stats,
    grouped_profile,
    join_on_keys,
)
from lakemarts.sources.lake import read_table


def lines_per_supplier(spark: SparkSession, lake: str) -> DataFrame:
    """Per ``l_suppkey`` of the line items: line count and total quantity.

    Suppliers missing from the supplier table are included.
    """
    lines = read_table(spark, lake, "raw_lineitem")
    return group_stats(
        lines,
        ["l_suppkey"],
        [F.count(F.lit(1)).alias("line_count"), F.sum("l_quantity").alias("sum_quantity")],
    )


LINES_PER_SUPPLIER_SQL = """
SELECT l_suppkey,
       count(*) AS line_count,
       sum(l_quantity) AS sum_quantity
FROM raw_lineitem
GROUP BY l_suppkey
"""


def orders_by_priority_and_status(spark: SparkSession, lake: str) -> DataFrame:
    """Per (``o_orderpriority``, ``o_orderstatus``): order rows and total price."""
    orders = read_table(spark, lake, "raw_orders")
    return group_stats(
        orders,
        ["o_orderpriority", "o_orderstatus"],
        [F.count(F.lit(1)).alias("order_rows"), F.sum("o_totalprice").alias("sum_totalprice")],
    )


ORDERS_BY_PRIORITY_AND_STATUS_SQL = """
SELECT o_orderpriority, o_orderstatus,
       count(*) AS order_rows,
       sum(o_totalprice) AS sum_totalprice
FROM raw_orders
GROUP BY o_orderpriority, o_orderstatus
"""


def order_counts_by_priority(spark: SparkSession, lake: str) -> DataFrame:
    """Per ``o_orderpriority``: orders, orders with a price, orders with a date."""
    orders = read_table(spark, lake, "raw_orders")
    return group_stats(
        orders,
        ["o_orderpriority"],
        [
            F.count("o_orderkey").alias("order_rows"),
            F.count("o_totalprice").alias("priced_rows"),
            F.count("o_orderdate").alias("dated_rows"),
        ],
    )


ORDER_COUNTS_BY_PRIORITY_SQL = """
SELECT o_orderpriority,
       count(o_orderkey) AS order_rows,
       count(o_totalprice) AS priced_rows,
       count(o_orderdate) AS dated_rows
FROM raw_orders
GROUP BY o_orderpriority
"""


def distinct_parts_and_orders_per_supplier(spark: SparkSession, lake: str) -> DataFrame:
    """Per ``l_suppkey``: exact numbers of distinct parts and distinct orders in its lines.

    Each distinct count is its own aggregation: Spark de-duplicates (supplier, value)
    pairs on each task and shuffles them on both columns, so the busiest supplier's
    values spread over all reducers. The two per-supplier results are then joined.
    """
    lines = read_table(spark, lake, "raw_lineitem").select("l_suppkey", "l_partkey", "l_orderkey")
    parts = distinct_count(lines, ["l_suppkey"], "l_partkey", "distinct_parts")
    orders = distinct_count(lines, ["l_suppkey"], "l_orderkey", "distinct_orders")
    return join_on_keys(parts, orders, ["l_suppkey"])


DISTINCT_PARTS_AND_ORDERS_PER_SUPPLIER_SQL = """
SELECT l_suppkey,
       count(DISTINCT l_partkey) AS distinct_parts,
       count(DISTINCT l_orderkey) AS distinct_orders
FROM raw_lineitem
GROUP BY l_suppkey
"""


def supply_totals_per_supplier(spark: SparkSession, lake: str) -> DataFrame:
    """Per ``ps_suppkey``: total available quantity (64-bit) and total supply cost."""
    offers = read_table(spark, lake, "raw_partsupp")
    return group_stats(
        offers,
        ["ps_suppkey"],
        [
            F.sum(F.col("ps_availqty").cast("bigint")).alias("total_availqty"),
            F.sum("ps_supplycost").alias("total_supplycost"),
        ],
    )


SUPPLY_TOTALS_PER_SUPPLIER_SQL = """
SELECT ps_suppkey,
       CAST(sum(ps_availqty) AS BIGINT) AS total_availqty,
       sum(ps_supplycost) AS total_supplycost
FROM raw_partsupp
GROUP BY ps_suppkey
"""


def mean_balance_by_segment(spark: SparkSession, lake: str) -> DataFrame:
    """Per ``c_mktsegment``: mean account balance, negative balances included."""
    customers = read_table(spark, lake, "raw_customer")
    return group_stats(customers, ["c_mktsegment"], [F.avg("c_acctbal").alias("avg_acctbal")])


MEAN_BALANCE_BY_SEGMENT_SQL = """
SELECT c_mktsegment,
       avg(c_acctbal) AS avg_acctbal
FROM raw_customer
GROUP BY c_mktsegment
"""


def first_orders_by_priority(spark: SparkSession, lake: str) -> DataFrame:
    """Per ``o_orderpriority``: lowest price, first order date, first load time."""
    orders = read_table(spark, lake, "raw_orders")
    return group_stats(
        orders,
        ["o_orderpriority"],
        [
            F.min("o_totalprice").alias("min_totalprice"),
            F.min("o_orderdate").alias("first_orderdate"),
            F.min("o_loaded_at").alias("first_loaded_at"),
        ],
    )


FIRST_ORDERS_BY_PRIORITY_SQL = """
SELECT o_orderpriority,
       min(o_totalprice) AS min_totalprice,
       min(o_orderdate) AS first_orderdate,
       min(o_loaded_at) AS first_loaded_at
FROM raw_orders
GROUP BY o_orderpriority
"""


def last_lines_by_ship_mode(spark: SparkSession, lake: str) -> DataFrame:
    """Per ``l_shipmode``: highest line value, last receipt date, last load time."""
    lines = read_table(spark, lake, "raw_lineitem")
    return group_stats(
        lines,
        ["l_shipmode"],
        [
            F.max("l_extendedprice").alias("max_extendedprice"),
            F.max("l_receiptdate").alias("last_receiptdate"),
            F.max("l_loaded_at").alias("last_loaded_at"),
        ],
    )


LAST_LINES_BY_SHIP_MODE_SQL = """
SELECT l_shipmode,
       max(l_extendedprice) AS max_extendedprice,
       max(l_receiptdate) AS last_receiptdate,
       max(l_loaded_at) AS last_loaded_at
FROM raw_lineitem
GROUP BY l_shipmode
"""


def median_line_value_per_order(spark: SparkSession, lake: str) -> DataFrame:
    """Per ``l_orderkey``: median line value, never interpolated.

    The order holding a tenth of all lines is spread over its values.
    """
    lines = read_table(spark, lake, "raw_lineitem")
    return grouped_profile(lines, ["l_orderkey"], [("median_extendedprice", "median", "l_extendedprice")])


MEDIAN_LINE_VALUE_PER_ORDER_SQL = """
SELECT l_orderkey,
       quantile_disc(l_extendedprice, 0.5) AS median_extendedprice
FROM raw_lineitem
GROUP BY l_orderkey
"""


def order_status_mix_by_priority(spark: SparkSession, lake: str) -> DataFrame:
    """Per ``o_orderpriority``: orders whose status is exactly ``F``, ``O`` and ``P``.

    Other spellings (``f``, `` O``, ``X``) and NULL count in none; absent statuses give 0.
    """
    orders = read_table(spark, lake, "raw_orders")
    return group_stats(
        orders,
        ["o_orderpriority"],
        [
            category_count("o_orderstatus", "F").alias("f_order_status"),
            category_count("o_orderstatus", "O").alias("o_order_status"),
            category_count("o_orderstatus", "P").alias("p_order_status"),
        ],
    )


ORDER_STATUS_MIX_BY_PRIORITY_SQL = """
SELECT o_orderpriority,
       count(*) FILTER (WHERE o_orderstatus = 'F') AS f_order_status,
       count(*) FILTER (WHERE o_orderstatus = 'O') AS o_order_status,
       count(*) FILTER (WHERE o_orderstatus = 'P') AS p_order_status
FROM raw_orders
GROUP BY o_orderpriority
"""


def mean_delivery_days_by_ship_mode(spark: SparkSession, lake: str) -> DataFrame:
    """Per ``l_shipmode``: mean days from shipment to receipt over lines with both dates."""
    lines = read_table(spark, lake, "raw_lineitem")
    return group_stats(
        lines,
        ["l_shipmode"],
        [mean_day_diff("l_receiptdate", "l_shipdate").alias("avg_delivery_days")],
    )


MEAN_DELIVERY_DAYS_BY_SHIP_MODE_SQL = """
SELECT l_shipmode,
       CAST(sum(date_diff('day', l_shipdate, l_receiptdate)) AS DOUBLE)
         / count(date_diff('day', l_shipdate, l_receiptdate)) AS avg_delivery_days
FROM raw_lineitem
GROUP BY l_shipmode
"""


def supply_cost_profile_per_supplier(spark: SparkSession, lake: str) -> DataFrame:
    """Per ``ps_suppkey``: distinct parts offered and the supply cost profile.

    The cost mean, median, minimum and maximum count a repeated offer each time; the
    distinct part count does not.
    """
    offers = read_table(spark, lake, "raw_partsupp").select("ps_suppkey", "ps_partkey", "ps_supplycost")
    return grouped_profile(
        offers,
        ["ps_suppkey"],
        [
            ("avg_supplycost", "mean", "ps_supplycost"),
            ("mean_supplycost", "median", "ps_supplycost"),
            ("min_supplycost", "min", "ps_supplycost"),
            ("max_supplycost", "max", "ps_supplycost"),
        ],
        distinct=("parts_count", "ps_partkey"),
    )


SUPPLY_COST_PROFILE_PER_SUPPLIER_SQL = """
SELECT ps_suppkey,
       count(DISTINCT ps_partkey) AS parts_count,
       avg(ps_supplycost) AS avg_supplycost,
       quantile_disc(ps_supplycost, 0.5) AS mean_supplycost,
       min(ps_supplycost) AS min_supplycost,
       max(ps_supplycost) AS max_supplycost
FROM raw_partsupp
GROUP BY ps_suppkey
"""
