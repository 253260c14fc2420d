"""Trade between nations and the suppliers that hold it up, over all line items.

The raw tables repeat rows and hold earlier versions of orders. Here every line counts once,
identified by its order and line number, and an order is what its latest version says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.operators import order_nation
from lakemarts.operators.joins import left_lookup, supplier_nations
from lakemarts.sources.lake import read_table


def nation_trade_flows(spark: SparkSession, lake: str) -> DataFrame:
    """Per supplier nation, customer nation and year of shipment: lines and their discounted value.

    Unknown nations and missing dates are groups of their own. ``revenue`` adds up the lines
    that have both price and discount, NULL if none has.
    """
    lines = (
        read_table(spark, lake, "raw_lineitem")
        .select("l_orderkey", "l_linenumber", "l_suppkey", "l_shipdate", "l_extendedprice", "l_discount")
        .dropDuplicates(["l_orderkey", "l_linenumber"])
    )
    nation = read_table(spark, lake, "raw_nation").select("n_nationkey", "n_name")
    suppliers = read_table(spark, lake, "raw_supplier").select("s_suppkey", "s_nationkey").dropDuplicates(["s_suppkey"])
    customers = read_table(spark, lake, "raw_customer").select("c_custkey", "c_nationkey").dropDuplicates(["c_custkey"])
    orders = read_table(spark, lake, "raw_orders").groupBy("o_orderkey").agg(F.max_by("o_custkey", "o_loaded_at").alias("o_custkey"))

    sold = left_lookup(lines, supplier_nations(suppliers, nation), "l_suppkey", "s_suppkey", ["n_name"])
    # An order's lines from one nation in one year are added up first, so that one with very many
    # lines is a few rows in the join with the orders.
    per_order = sold.groupBy("l_orderkey", F.col("n_name").alias("supplier_nation"), F.year("l_shipdate").alias("ship_year")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("value")
    )
    bought = order_nation(orders, customers, nation).withColumnRenamed("n_name", "customer_nation")
    flows = left_lookup(per_order, bought, "l_orderkey", "o_orderkey", ["customer_nation"])
    return flows.groupBy("supplier_nation", "customer_nation", "ship_year").agg(
        F.sum("lines").alias("line_count"), F.sum("value").alias("revenue")
    )


NATION_TRADE_FLOWS_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (l_orderkey, l_linenumber) * FROM raw_lineitem
), orders AS (
  SELECT DISTINCT ON (o_orderkey) o_orderkey, o_custkey FROM raw_orders ORDER BY o_orderkey, o_loaded_at DESC
), suppliers AS (
  SELECT DISTINCT s_suppkey, n_name FROM raw_supplier LEFT JOIN raw_nation ON s_nationkey = n_nationkey
), customers AS (
  SELECT DISTINCT c_custkey, n_name FROM raw_customer LEFT JOIN raw_nation ON c_nationkey = n_nationkey
)
SELECT s.n_name AS supplier_nation, c.n_name AS customer_nation, CAST(year(l_shipdate) AS INTEGER) AS ship_year,
       count(*) AS line_count, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lines
LEFT JOIN suppliers s ON l_suppkey = s_suppkey
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customers c ON o_custkey = c_custkey
GROUP BY ALL
"""


def suppliers_delaying_orders(spark: SparkSession, lake: str) -> DataFrame:
    """Suppliers that alone were late in a finished order of several suppliers, and in how many orders.

    A line is late if it was received after its commit date. An order is finished if the status
    of its latest version is ``F``.
    """
    late = F.coalesce(F.col("l_receiptdate") > F.col("l_commitdate"), F.lit(False))
    deliveries = read_table(spark, lake, "raw_lineitem").groupBy("l_orderkey", "l_suppkey").agg(F.max(late).alias("late"))
    delayed = (
        deliveries.groupBy("l_orderkey")
        .agg(
            F.count("l_suppkey").alias("suppliers"),
            F.count_if("late").alias("late_suppliers"),
            F.max(F.when(F.col("late"), F.col("l_suppkey"))).alias("l_suppkey"),
        )
        .where("suppliers > 1 and late_suppliers = 1 and l_suppkey is not null")
    )
    loaded, finished = F.col("o_loaded_at"), F.col("o_orderstatus") == "F"
    orders = (
        read_table(spark, lake, "raw_orders")
        .groupBy("o_orderkey")
        .agg(F.max(loaded).alias("latest"), F.max(F.when(finished, loaded)).alias("latest_finished"))
        .where("latest = latest_finished")
    )
    counts = (
        delayed.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
        .groupBy("l_suppkey")
        .agg(F.count(F.lit(1)).alias("delayed_orders"))
    )
    suppliers = read_table(spark, lake, "raw_supplier").select("s_suppkey", "s_name", "s_nationkey").dropDuplicates(["s_suppkey"])
    nation = read_table(spark, lake, "raw_nation")
    named = left_lookup(suppliers, nation, "s_nationkey", "n_nationkey", ["n_name"])
    return left_lookup(counts, named, "l_suppkey", "s_suppkey", ["s_name", "n_name"]).select(
        "l_suppkey", "s_name", "n_name", "delayed_orders"
    )


SUPPLIERS_DELAYING_ORDERS_SQL = """
WITH finished AS (
  SELECT DISTINCT o_orderkey
  FROM (SELECT *, max(o_loaded_at) OVER (PARTITION BY o_orderkey) AS latest FROM raw_orders)
  WHERE o_loaded_at = latest AND o_orderstatus = 'F'
), late AS (
  SELECT DISTINCT l_orderkey, l_suppkey FROM raw_lineitem WHERE l_receiptdate > l_commitdate
), delays AS (
  SELECT DISTINCT l_orderkey, l_suppkey
  FROM late l
  WHERE l_orderkey IN (SELECT o_orderkey FROM finished)
    AND EXISTS (SELECT 1 FROM raw_lineitem o WHERE o.l_orderkey = l.l_orderkey AND o.l_suppkey <> l.l_suppkey)
    AND NOT EXISTS (SELECT 1 FROM late o WHERE o.l_orderkey = l.l_orderkey AND o.l_suppkey <> l.l_suppkey)
), suppliers AS (
  SELECT DISTINCT s_suppkey, s_name, n_name FROM raw_supplier LEFT JOIN raw_nation ON s_nationkey = n_nationkey
)
SELECT l_suppkey, s_name, n_name, count(*) AS delayed_orders
FROM delays LEFT JOIN suppliers ON l_suppkey = s_suppkey
GROUP BY ALL
"""
