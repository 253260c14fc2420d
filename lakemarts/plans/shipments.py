"""What was known of an order when its lines were shipped, and how many lines are on their way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemarts.sources.lake import read_table


def order_state_at_shipment(spark: SparkSession, lake: str) -> DataFrame:
    """Each line with its order's load time, status and price as of the ship date, and the number of later versions.

    Corrected orders are loaded again. An order has few versions, so they are gathered into one row
    per order, which its lines look up once; no line is multiplied by versions. A line without a
    ship date, or whose order came later or not at all, keeps NULLs.
    """
    lines = read_table(spark, lake, "raw_lineitem").select("l_orderkey", "l_linenumber", "l_shipdate")
    lines = lines.dropDuplicates(["l_orderkey", "l_linenumber"])
    version = F.struct("o_loaded_at", "o_orderstatus", "o_totalprice")
    versions = read_table(spark, lake, "raw_orders").groupBy("o_orderkey").agg(F.collect_set(version).alias("versions"))
    by_then = lambda v: F.to_date(v["o_loaded_at"]) <= F.col("l_shipdate")
    known = F.array_max(F.filter("versions", by_then))
    later = F.size(F.filter("versions", lambda v: ~by_then(v)))
    found = lines.join(versions, F.col("l_orderkey") == F.col("o_orderkey"), "left").withColumn("known", known)
    return found.select(
        "l_orderkey", "l_linenumber", "l_shipdate", "known.*", F.when(F.col("versions").isNull(), 0).otherwise(later).cast("bigint").alias("later_versions")
    )


ORDER_STATE_AT_SHIPMENT_SQL = """
WITH lines AS (
  SELECT DISTINCT l_orderkey, l_linenumber, l_shipdate FROM raw_lineitem
), versions AS (
  SELECT DISTINCT o_orderkey, o_loaded_at, o_orderstatus, o_totalprice FROM raw_orders
), known AS (
  SELECT l_orderkey, l_linenumber, o_loaded_at, o_orderstatus, o_totalprice
  FROM lines JOIN versions ON l_orderkey = o_orderkey AND CAST(o_loaded_at AS DATE) <= l_shipdate
  QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY o_loaded_at DESC) = 1
), later AS (
  SELECT l_orderkey, l_linenumber, count(*) AS later_versions
  FROM lines JOIN versions ON l_orderkey = o_orderkey AND CAST(o_loaded_at AS DATE) > l_shipdate
  GROUP BY ALL
)
SELECT l_orderkey, l_linenumber, l_shipdate, o_loaded_at, o_orderstatus, o_totalprice,
       coalesce(later_versions, 0) AS later_versions
FROM lines LEFT JOIN known USING (l_orderkey, l_linenumber) LEFT JOIN later USING (l_orderkey, l_linenumber)
"""


def lines_in_transit(spark: SparkSession, lake: str) -> DataFrame:
    """Per supplier, the days on which its number of lines on the way changes, with the new number.

    A line is on its way from its ship date until the day before its receipt. Departures and
    arrivals are first netted per supplier and day, so the running sum sees at most one row a day,
    however many lines a supplier has.
    """
    lines = read_table(spark, lake, "raw_lineitem").select("l_orderkey", "l_linenumber", "l_suppkey", "l_shipdate", "l_receiptdate")
    lines = lines.dropDuplicates(["l_orderkey", "l_linenumber"])
    moving = lines.where("l_shipdate is not null and (l_receiptdate is null or l_receiptdate > l_shipdate)")
    events = moving.select(
        "l_suppkey",
        F.inline(F.array(*[F.struct(F.col(c).alias("day"), F.lit(n).alias("change")) for c, n in (("l_shipdate", 1), ("l_receiptdate", -1))])),
    )
    days = events.where("day is not null").groupBy("l_suppkey", "day").agg(F.sum("change").alias("change")).where("change != 0")
    so_far = Window.partitionBy("l_suppkey").orderBy("day")
    return days.select("l_suppkey", "day", F.sum("change").over(so_far).alias("lines_in_transit"))


LINES_IN_TRANSIT_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (l_orderkey, l_linenumber) * FROM raw_lineitem
), moving AS (
  SELECT * FROM lines WHERE l_shipdate IS NOT NULL AND (l_receiptdate IS NULL OR l_receiptdate > l_shipdate)
), days AS (
  SELECT l_suppkey, day, sum(change) AS change
  FROM (SELECT l_suppkey, l_shipdate AS day, 1 AS change FROM moving
        UNION ALL SELECT l_suppkey, l_receiptdate, -1 FROM moving WHERE l_receiptdate IS NOT NULL)
  GROUP BY ALL HAVING sum(change) != 0
)
SELECT l_suppkey, day, CAST(sum(change) OVER (PARTITION BY l_suppkey ORDER BY day) AS BIGINT) AS lines_in_transit
FROM days
"""
