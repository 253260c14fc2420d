"""Join views over the raw tables: each fact row with what its keys point to.

All are left outer joins that keep every fact row, repeats included. A dimension row
delivered twice returns its fact rows twice; an unmatched or NULL key gives NULLs for
everything beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemarts.operators import (
    customer_geography,
    order_nation,
    orders_with_customer,
    part_supply,
    supplier_geography,
)
from lakemarts.sources.lake import read_table


def orders_with_customers(spark: SparkSession, lake: str) -> DataFrame:
    """Order rows joined to every customer row with their ``o_custkey``."""
    orders = read_table(spark, lake, "raw_orders").select("o_orderkey", "o_loaded_at", "o_custkey")
    customers = read_table(spark, lake, "raw_customer")
    return orders_with_customer(orders, customers, ["c_custkey", "c_name", "c_nationkey"])


ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.o_orderkey, o.o_loaded_at, o.o_custkey, c.c_custkey, c.c_name, c.c_nationkey
FROM raw_orders o
LEFT JOIN raw_customer c ON o.o_custkey = c.c_custkey
"""


def customers_with_geography(spark: SparkSession, lake: str) -> DataFrame:
    """Customer rows with nation name, region key and region name."""
    return customer_geography(
        read_table(spark, lake, "raw_customer"),
        read_table(spark, lake, "raw_nation"),
        read_table(spark, lake, "raw_region"),
    )


CUSTOMERS_WITH_GEOGRAPHY_SQL = """
SELECT c.c_custkey, c.c_nationkey, n.n_name, n.n_regionkey, r.r_name
FROM raw_customer c
LEFT JOIN raw_nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN raw_region r ON n.n_regionkey = r.r_regionkey
"""


def suppliers_with_geography(spark: SparkSession, lake: str) -> DataFrame:
    """Supplier rows with nation name, region key and region name."""
    return supplier_geography(
        read_table(spark, lake, "raw_supplier"),
        read_table(spark, lake, "raw_nation"),
        read_table(spark, lake, "raw_region"),
    )


SUPPLIERS_WITH_GEOGRAPHY_SQL = """
SELECT s.s_suppkey, s.s_nationkey, n.n_name, n.n_regionkey, r.r_name
FROM raw_supplier s
LEFT JOIN raw_nation n ON s.s_nationkey = n.n_nationkey
LEFT JOIN raw_region r ON n.n_regionkey = r.r_regionkey
"""


def orders_with_nation(spark: SparkSession, lake: str) -> DataFrame:
    """Order rows with their customer's nation key and nation name."""
    orders = read_table(spark, lake, "raw_orders").select("o_orderkey", "o_loaded_at", "o_custkey")
    return order_nation(
        orders,
        read_table(spark, lake, "raw_customer"),
        read_table(spark, lake, "raw_nation"),
    )


ORDERS_WITH_NATION_SQL = """
SELECT o.o_orderkey, o.o_loaded_at, o.o_custkey, c.c_nationkey, n.n_name
FROM raw_orders o
LEFT JOIN raw_customer c ON o.o_custkey = c.c_custkey
LEFT JOIN raw_nation n ON c.c_nationkey = n.n_nationkey
"""


def resolved_supply_offers(spark: SparkSession, lake: str) -> DataFrame:
    """Supply offers with their part's attributes and their supplier's nation."""
    offers = read_table(spark, lake, "raw_partsupp").select("ps_partkey", "ps_suppkey", "ps_supplycost")
    return part_supply(
        offers,
        read_table(spark, lake, "raw_part"),
        read_table(spark, lake, "raw_supplier"),
        read_table(spark, lake, "raw_nation"),
    )


RESOLVED_SUPPLY_OFFERS_SQL = """
SELECT ps.ps_partkey, ps.ps_suppkey, ps.ps_supplycost,
       p.p_type, p.p_container, p.p_size, p.p_retailprice,
       s.s_nationkey, n.n_name
FROM raw_partsupp ps
LEFT JOIN raw_part p ON ps.ps_partkey = p.p_partkey
LEFT JOIN raw_supplier s ON ps.ps_suppkey = s.s_suppkey
LEFT JOIN raw_nation n ON s.s_nationkey = n.n_nationkey
"""
