"""Left lookups from a fact table into dimension tables.

Every join of the reports is a single-key left outer equi-join: each fact row is kept,
an unmatched or NULL key gives NULL dimension columns, and a key that occurs twice in the
dimension returns the fact row twice.

Spark chooses how to join: a dimension whose size in bytes is below its broadcast threshold is
shipped to every task and the fact table is not shuffled for it, any other is joined by
shuffling, where adaptive execution splits hot fact keys
(``spark.sql.adaptive.skewJoin.enabled``). Only the dimension columns that are asked for are
read, so the Parquet scans stay pruned.

In a shuffled join every fact row with a NULL key would hash to the same reducer, and
NULL keys can be a sizeable share of a dirty fact table. Such rows are given one of
``NULL_KEY_SPREAD`` negative stand-in keys, taken from a hash of the row, so they spread
over the reducers; the join condition also requires the real key to be non-NULL, so a
stand-in never matches even if the dimension holds that value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of stand-in keys NULL fact keys are spread over in a shuffled join.
NULL_KEY_SPREAD = 1024

def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join of two results that share their group keys, NULL keys matching NULL.

    The output has ``keys`` once, then the other columns of ``left`` and of ``right``.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
        *[c for c in right.columns if c not in keys],
    )
    cond = reduce(
        lambda a, b: a & b,
        [left[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(keys)],
    )
    return left.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def left_lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Fact rows with ``columns`` of the dimension rows whose ``dim_key`` equals ``fact_key``.

    Left outer: every fact row is kept, unmatched or NULL keys give NULL ``columns``, and
    repeated dimension keys multiply the fact row. The output is the fact columns followed
    by ``columns``.
    """
    right = dim.select(dim_key, *[c for c in columns if c != dim_key])
    stand_in = F.lit(-1) - F.pmod(F.xxhash64(*[fact[c] for c in fact.columns]), F.lit(NULL_KEY_SPREAD))
    cond = (F.coalesce(fact[fact_key], stand_in) == right[dim_key]) & fact[fact_key].isNotNull()
    joined = fact.join(right, cond, "left")
    return joined.select(*[fact[c] for c in fact.columns], *[right[c] for c in columns])


def geography(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Nations with their region name: ``n_nationkey, n_name, n_regionkey, r_name``.

    A nation whose region is missing keeps its name with a NULL ``r_name``.
    """
    nations = nation.select("n_nationkey", "n_name", "n_regionkey")
    return left_lookup(nations, region, "n_regionkey", "r_regionkey", ["r_name"])


def with_geography(
    df: DataFrame,
    nation_key: str,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """``df`` plus ``n_name, n_regionkey, r_name`` of the nation in column ``nation_key``.

    Nation and region are joined first (both tiny) and looked up once, so the fact side
    is probed by a single hash join. A NULL or unknown nation key gives NULL for all
    three columns.
    """
    return left_lookup(
        df,
        geography(nation, region),
        nation_key,
        "n_nationkey",
        ["n_name", "n_regionkey", "r_name"],
    )


def customer_geography(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Each customer row with its nation and region names, repeats kept."""
    base = customer.select("c_custkey", "c_nationkey")
    return with_geography(base, "c_nationkey", nation, region)


def supplier_geography(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Each supplier row with its nation and region names, repeats kept."""
    base = supplier.select("s_suppkey", "s_nationkey")
    return with_geography(base, "s_nationkey", nation, region)


def orders_with_customer(orders: DataFrame, customer: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Order rows with ``columns`` of every customer row that has their ``o_custkey``."""
    return left_lookup(orders, customer, "o_custkey", "c_custkey", columns)


def order_nation(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Order rows with their customer's ``c_nationkey`` and ``n_name``.

    Customers are given their nation name first, which probes the small nation table once
    per customer rather than once per order; then orders look up customers.
    """
    customers = left_lookup(
        customer.select("c_custkey", "c_nationkey"), nation, "c_nationkey", "n_nationkey", ["n_name"]
    )
    return left_lookup(orders, customers, "o_custkey", "c_custkey", ["c_nationkey", "n_name"])


def supplier_nations(supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """``s_suppkey, s_nationkey, n_name`` of every supplier row."""
    return left_lookup(supplier.select("s_suppkey", "s_nationkey"), nation, "s_nationkey", "n_nationkey", ["n_name"])


def part_supply(
    partsupp: DataFrame,
    part: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    part_columns: Sequence[str] = ("p_type", "p_container", "p_size", "p_retailprice"),
) -> DataFrame:
    """Supply offers with their part's ``part_columns`` and their supplier's nation.

    Output: the offer's columns, then ``part_columns``, ``s_nationkey`` and ``n_name``.
    Offers whose part or supplier is missing are kept with NULLs; parts without offers
    do not appear.
    """
    with_part = left_lookup(partsupp, part, "ps_partkey", "p_partkey", list(part_columns))
    return left_lookup(with_part, supplier_nations(supplier, nation), "ps_suppkey", "s_suppkey", ["s_nationkey", "n_name"])
