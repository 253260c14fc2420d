"""Which supply offers are cheapest, and which parts are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemarts.operators import part_supply
from lakemarts.sources.lake import read_table

# An order with more different parts than this is not spelt out in pairs.
LARGE_ORDER = 100


def cheapest_offers(spark: SparkSession, lake: str, most: int = 3) -> DataFrame:
    """The offers with one of the ``most`` lowest ranks by cost for each part type and supplier nation, ties included.

    Spark keeps each task's lowest ranks before the shuffle, so a group's offers never meet in one task.
    """
    offers = read_table(spark, lake, "raw_partsupp").where("ps_supplycost is not null")
    offers = offers.select("ps_partkey", "ps_suppkey", "ps_supplycost").dropDuplicates(["ps_partkey", "ps_suppkey"])
    suppliers = read_table(spark, lake, "raw_supplier").select("s_suppkey", "s_nationkey").dropDuplicates(["s_suppkey"])
    named = part_supply(offers, read_table(spark, lake, "raw_part"), suppliers, read_table(spark, lake, "raw_nation"), ["p_type"])
    rank = F.rank().over(Window.partitionBy("n_name", "p_type").orderBy("ps_supplycost"))
    ranked = named.withColumn("cost_rank", rank).where(F.col("cost_rank") <= most)
    return ranked.select("n_name", "p_type", "ps_partkey", "ps_suppkey", "ps_supplycost", "cost_rank")


CHEAPEST_OFFERS_SQL = """
WITH offers AS (
  SELECT DISTINCT ps_partkey, ps_suppkey, ps_supplycost FROM raw_partsupp WHERE ps_supplycost IS NOT NULL
), suppliers AS (
  SELECT DISTINCT s_suppkey, n_name FROM raw_supplier LEFT JOIN raw_nation ON s_nationkey = n_nationkey
)
SELECT n_name, p_type, ps_partkey, ps_suppkey, ps_supplycost,
       CAST(rank() OVER (PARTITION BY n_name, p_type ORDER BY ps_supplycost) AS INTEGER) AS cost_rank
FROM offers LEFT JOIN raw_part ON ps_partkey = p_partkey LEFT JOIN suppliers ON ps_suppkey = s_suppkey
QUALIFY cost_rank <= 3
"""


def parts_ordered_together(spark: SparkSession, lake: str, min_orders: int = 3) -> DataFrame:
    """The pairs of parts that at least ``min_orders`` orders contain, with the orders of each part.

    A pair's parts are each in that many orders, so rarer ones are left out first. Only orders of up to
    :data:`LARGE_ORDER` parts are spelt out in pairs. A large order adds to the pairs that are known from
    them, and to those whose parts are both in ``min_orders`` large orders; no other pair can
    be frequent, so an order with very many parts is never paired with itself.
    """
    baskets = read_table(spark, lake, "raw_lineitem").select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part")).distinct()
    orders_of = baskets.groupBy("part").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    frequent = baskets.join(orders_of.select("part"), "part", "left_semi")
    large_orders = frequent.groupBy("order").agg(F.count(F.lit(1)).alias("parts")).where(F.col("parts") > LARGE_ORDER).select("order")
    large = frequent.join(large_orders, "order", "left_semi")

    gathered = frequent.join(large_orders, "order", "left_anti").groupBy("order").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    one = gathered.select("parts", F.posexplode("parts").alias("at", "part_a"))
    pairs = one.select("part_a", F.explode(F.expr("slice(parts, at + 2, size(parts))")).alias("part_b"))
    small = pairs.groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("n"))

    often = large.join(large.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).select("part"), "part", "left_semi")
    a, b = (often.select("order", F.col("part").alias(name)) for name in ("part_a", "part_b"))
    unknown = a.join(b, "order").where("part_a < part_b").groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("n"))
    unknown = unknown.where(F.col("n") >= min_orders).join(small, ["part_a", "part_b"], "left_anti")
    # Pairs of small orders that are also in large ones.
    with_a = small.select("part_a", "part_b").join(large.withColumnRenamed("part", "part_a"), "part_a")
    added = with_a.join(large.withColumnRenamed("part", "part_b"), ["part_b", "order"]).groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("n"))

    together = small.unionByName(added).unionByName(unknown).groupBy("part_a", "part_b").agg(F.sum("n").alias("orders_together"))
    found = together.where(F.col("orders_together") >= min_orders)
    for side in ("a", "b"):
        found = found.join(orders_of.select(F.col("part").alias(f"part_{side}"), F.col("orders").alias(f"orders_{side}")), f"part_{side}")
    return found.select("part_a", "part_b", "orders_together", "orders_a", "orders_b")


PARTS_ORDERED_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT l_orderkey, l_partkey FROM raw_lineitem
), orders_of AS (
  SELECT l_partkey, count(*) AS orders FROM baskets GROUP BY l_partkey
), pairs AS (
  SELECT a.l_partkey AS part_a, b.l_partkey AS part_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT part_a, part_b, orders_together, a.orders AS orders_a, b.orders AS orders_b
FROM pairs JOIN orders_of a ON part_a = a.l_partkey JOIN orders_of b ON part_b = b.l_partkey
"""
