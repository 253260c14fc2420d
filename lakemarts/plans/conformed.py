"""One spelling per category, and what cleaning does to the orders mart.

Categories arrive with stray spaces and in mixed case, which splits the groups of the marts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.plans.reports import ORDERS, ORDERS_BY_MONTH_NATION_PRIORITY_SQL
from lakemarts.sources.lake import output_root, overwrite_parquet, read_table

# The columns that marts group or count by.
CATEGORIES = {
    "raw_part": ("p_type", "p_container"),
    "raw_customer": ("c_mktsegment",),
    "raw_orders": ("o_orderstatus", "o_orderpriority"),
    "raw_lineitem": ("l_returnflag",),
}


def standard(category: str | Column) -> Column:
    """A category in upper case and without spaces around it; NULL and unknown ones stay."""
    return F.upper(F.trim(category))


def conform_categories(spark: SparkSession, lake: str) -> DataFrame:
    """Write the tables of :data:`CATEGORIES` with standard spellings, and report each spelling's rows.

    The copies go to ``conformed`` under the output folder; the raw tables stay as they are. Rows are
    counted per original text on each task, so a category with most of the rows is a few partial counts.
    """
    reports = []
    for table, columns in CATEGORIES.items():
        raw = read_table(spark, lake, table)
        overwrite_parquet(raw.withColumns({c: standard(c) for c in columns}), f"{output_root(spark)}/conformed/{table}.parquet")
        texts = raw.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns])))
        counts = texts.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))
        reports.append(
            counts.groupBy(F.lit(table).alias("table_name"), "column_name", standard("text").alias("standard_value")).agg(
                F.count("text").alias("spellings"),
                F.sum("n").alias("row_count"),
                F.sum(F.when(F.col("text") != standard("text"), F.col("n")).otherwise(0)).alias("changed_rows"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


CONFORMED_CATEGORIES_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, upper(trim({c})) AS standard_value, count(DISTINCT {c}) AS spellings,
       count(*) AS row_count, count(*) FILTER (WHERE {c} != upper(trim({c}))) AS changed_rows
FROM {table} GROUP BY upper(trim({c}))"""
    for table, columns in CATEGORIES.items()
    for c in columns
)


def changed_rows(before: DataFrame, after: DataFrame, keys: list[str], amounts: list[str], shown: list[str]) -> DataFrame:
    """``change``, ``keys`` and ``shown`` before and after, for each keyed row that isn't in both versions alike.

    ``amounts`` less than half a cent apart are equal; all other columns have to be the same.
    """
    old, new = (df.withColumn("there", F.lit(True)).alias(name) for df, name in ((before, "old"), (after, "new")))
    both = old.join(new, reduce(Column.__and__, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]), "full")

    def differs(c: str) -> Column:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        return F.coalesce(F.abs(a - b) >= 0.005, a.isNull() != b.isNull()) if c in amounts else ~a.eqNullSafe(b)

    change = F.when(F.col("old.there").isNull(), "added").when(F.col("new.there").isNull(), "removed")
    change = change.when(reduce(Column.__or__, [differs(c) for c in before.columns if c not in keys]), "changed")
    found = both.select(
        change.alias("change"),
        *[F.coalesce(f"old.{k}", f"new.{k}").alias(k) for k in keys],
        *[F.col(f"{side}.{c}").alias(f"{c}_{when}") for c in shown for side, when in (("old", "before"), ("new", "after"))],
    )
    return found.where("change is not null")


def compare_orders_marts(spark: SparkSession, lake: str) -> DataFrame:
    """The rows of the orders mart that appear, vanish or change when orders and customers are cleaned first.

    Clean orders are each order's latest version with standard spellings; a customer counts once.
    """
    orders, customer, nation = (read_table(spark, lake, f"raw_{t}") for t in ("orders", "customer", "nation"))
    latest = orders.groupBy("o_orderkey").agg(F.max_by(F.struct(*orders.columns), "o_loaded_at").alias("latest")).select("latest.*")
    clean = latest.withColumns({c: standard(c) for c in CATEGORIES["raw_orders"]})
    before = ORDERS.build(orders, customer, nation)
    after = ORDERS.build(clean, customer.select("c_custkey", "c_nationkey").dropDuplicates(["c_custkey"]), nation)
    prices = ["avg_order_price", "sum_order_price", "min_order_price", "max_order_price"]
    return changed_rows(before, after, ["o_month", "n_name", "o_orderpriority"], prices, ["orders_count", "sum_order_price"])


CHANGED_ORDERS_MART_SQL = f"""
WITH clean_orders AS (
  SELECT * REPLACE (upper(trim(o_orderstatus)) AS o_orderstatus, upper(trim(o_orderpriority)) AS o_orderpriority)
  FROM (SELECT DISTINCT ON (o_orderkey) * FROM raw_orders ORDER BY o_orderkey, o_loaded_at DESC)
), clean_customer AS (
  SELECT DISTINCT ON (c_custkey) * FROM raw_customer
), old AS (
  {ORDERS_BY_MONTH_NATION_PRIORITY_SQL.format(orders="raw_orders", customer="raw_customer", nation="raw_nation")}
), new AS (
  {ORDERS_BY_MONTH_NATION_PRIORITY_SQL.format(orders="clean_orders", customer="clean_customer", nation="raw_nation")}
), joined AS (
  SELECT CASE WHEN old.orders_count IS NULL THEN 'added' WHEN new.orders_count IS NULL THEN 'removed'
              WHEN old.orders_count != new.orders_count OR old.f_order_status != new.f_order_status
                OR old.o_order_status != new.o_order_status OR old.p_order_status != new.p_order_status
                {" ".join(f"OR coalesce(abs(old.{c} - new.{c}) >= 0.005, (old.{c} IS NULL) != (new.{c} IS NULL))"
                          for c in ("avg_order_price", "sum_order_price", "min_order_price", "max_order_price"))}
              THEN 'changed' END AS change,
         coalesce(old.o_month, new.o_month) AS o_month, coalesce(old.n_name, new.n_name) AS n_name,
         coalesce(old.o_orderpriority, new.o_orderpriority) AS o_orderpriority,
         old.orders_count AS orders_count_before, new.orders_count AS orders_count_after,
         old.sum_order_price AS sum_order_price_before, new.sum_order_price AS sum_order_price_after
  FROM old FULL JOIN new ON old.o_month IS NOT DISTINCT FROM new.o_month AND old.n_name IS NOT DISTINCT FROM new.n_name
   AND old.o_orderpriority IS NOT DISTINCT FROM new.o_orderpriority
)
SELECT * FROM joined WHERE change IS NOT NULL
"""
