"""Who orders, for how much, and who comes back: orders as their latest versions say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemarts.operators import left_lookup, with_geography
from lakemarts.sources.lake import output_root, overwrite_parquet, read_table

# Registers of a month's summary, as a power of two: estimates are within about 1 percent, as a rule.
SKETCH_SIZE = 14


def current_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """``o_orderkey`` and ``columns`` of each order's version loaded last."""
    latest = F.max_by(F.struct(*columns), "o_loaded_at").alias("latest")
    return orders.groupBy("o_orderkey").agg(latest).select("o_orderkey", "latest.*")


def order_value_subtotals(spark: SparkSession, lake: str) -> DataFrame:
    """Orders, customers and value by region, nation and segment, for every subset of the three.

    Orders are added up per customer first. A customer is in one region, nation and segment, so all
    subtotals, the numbers of different customers included, are sums of these few rows.
    """
    orders = current_orders(read_table(spark, lake, "raw_orders"), "o_custkey", "o_totalprice")
    bought = orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("value"))
    customers = read_table(spark, lake, "raw_customer").select("c_custkey", "c_nationkey", "c_mktsegment").dropDuplicates(["c_custkey"])
    placed = with_geography(customers, "c_nationkey", read_table(spark, lake, "raw_nation"), read_table(spark, lake, "raw_region"))
    names = ["r_name", "n_name", "c_mktsegment"]
    totals = left_lookup(bought, placed, "o_custkey", "c_custkey", names).cube(*names).agg(
        *[(F.grouping(c) == 1).alias(total) for c, total in zip(names, ("all_regions", "all_nations", "all_segments"))],
        F.sum("orders").alias("orders_count"),
        F.count("o_custkey").alias("customers_count"),
        F.sum("value").alias("order_value"),
    )
    # Without any order even the grand total has no row.
    return totals.where("orders_count is not null")


ORDER_VALUE_SUBTOTALS_SQL = """
WITH orders AS (
  SELECT DISTINCT ON (o_orderkey) * FROM raw_orders ORDER BY o_orderkey, o_loaded_at DESC
), customers AS (
  SELECT DISTINCT c_custkey, c_mktsegment, n_name, r_name
  FROM raw_customer LEFT JOIN raw_nation ON c_nationkey = n_nationkey LEFT JOIN raw_region ON n_regionkey = r_regionkey
)
SELECT r_name, n_name, c_mktsegment,
       grouping(r_name) = 1 AS all_regions, grouping(n_name) = 1 AS all_nations, grouping(c_mktsegment) = 1 AS all_segments,
       count(*) AS orders_count, count(DISTINCT o_custkey) AS customers_count, sum(o_totalprice) AS order_value
FROM orders LEFT JOIN customers ON o_custkey = c_custkey
GROUP BY CUBE (r_name, n_name, c_mktsegment)
"""


def customer_retention(spark: SparkSession, lake: str) -> DataFrame:
    """How many customers won in a quarter order again in each later one, and their orders.

    Orders are counted per customer and quarter first, so even the heaviest buyer is a row a quarter.
    """
    orders = current_orders(read_table(spark, lake, "raw_orders"), "o_custkey", "o_orderdate")
    number = F.year("o_orderdate") * 4 + F.quarter("o_orderdate") - 1
    quarters = orders.where("o_custkey is not null and o_orderdate is not null").groupBy("o_custkey", number.alias("quarter"))
    quarters = quarters.agg(F.count(F.lit(1)).alias("orders"))
    first = quarters.withColumn("first", F.min("quarter").over(Window.partitionBy("o_custkey")))
    kept = first.groupBy("first", (F.col("quarter") - F.col("first")).alias("quarters_later"))
    kept = kept.agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders_count"))
    return kept.select(F.expr("concat(first div 4, '-Q', first % 4 + 1)").alias("first_quarter"), "quarters_later", "customers", "orders_count")


CUSTOMER_RETENTION_SQL = """
WITH orders AS (
  SELECT o_custkey, year(o_orderdate) * 4 + quarter(o_orderdate) - 1 AS quarter
  FROM (SELECT DISTINCT ON (o_orderkey) * FROM raw_orders ORDER BY o_orderkey, o_loaded_at DESC)
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), won AS (
  SELECT o_custkey, min(quarter) AS first FROM orders GROUP BY o_custkey
)
SELECT (first // 4) || '-Q' || (first % 4 + 1) AS first_quarter, CAST(quarter - first AS INTEGER) AS quarters_later,
       count(DISTINCT o_custkey) AS customers, count(*) AS orders_count
FROM orders JOIN won USING (o_custkey)
GROUP BY first, quarter
"""


def summarise_months(orders: DataFrame) -> DataFrame:
    """``month, buyers``: a sketch of the customers with an order dated in each month, of bounded size."""
    dated = orders.where("o_orderdate is not null").groupBy(F.date_format("o_orderdate", "yyyy-MM").alias("month"))
    return dated.agg(F.hll_sketch_agg("o_custkey", F.lit(SKETCH_SIZE)).alias("buyers"))


def customers_in_ranges(months: DataFrame) -> DataFrame:
    """``first_month, last_month, customers`` for every range of the summarised ``months``.

    Each month counts towards all ranges that begin with it or earlier, and a range grows month by month.
    There are as many months as the calendar has, so their names fit into the plan.
    """
    names = sorted(r["month"] for r in months.select("month").collect())
    begins = F.explode(F.array(*[F.lit(m) for m in names]) if names else F.array().cast("array<string>"))
    begun = months.select(begins.alias("first_month"), "month", "buyers").where("first_month <= month")
    grown = F.hll_union_agg("buyers").over(Window.partitionBy("first_month").orderBy("month"))
    return begun.select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(grown).cast("double").alias("customers"))


def customers_by_month_range(spark: SparkSession, lake: str) -> DataFrame:
    """Store a summary of each month's customers, and estimate from these alone how many ordered in any range of months."""
    orders = read_table(spark, lake, "raw_orders").select("o_custkey", "o_orderdate")
    return customers_in_ranges(overwrite_parquet(summarise_months(orders), f"{output_root(spark)}/monthly_customers"))
