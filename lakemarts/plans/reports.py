"""The five reports: what each computes from its input DataFrames.

Each report is a function from input DataFrames to an unsorted DataFrame with one row per
group, plus a :class:`ReportSpec` that names its inputs, the input columns it reads, its
output columns with their SQL types, and its sort order. Marts and jobs work from the
specs; the functions themselves do no I/O.

Column names keep the mart spellings, including ``unique_supplers_count``. Columns named
``mean_*`` are medians, except ``mean_tax``, which is an arithmetic mean.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions import (
    category_count,
    day_diff,
    month_key,
)
from lakemarts.operators import (
    grouped_profile,
    mark_median,
    order_nation,
    part_supply,
    with_geography,
)
from lakemarts.sources.inputs import CATEGORY, DATE, KEY, MEASURE


@dataclass(frozen=True)
class ReportSpec:
    """How one report is built and what it promises."""

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    reads: dict[str, tuple[tuple[str, str], ...]]
    columns: tuple[tuple[str, str], ...]
    order_by: tuple[str, ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


def conform(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """``df`` reduced to ``columns`` in that order, each cast to its declared type."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])


def balance_profile(column: str) -> list[tuple[str, str, str]]:
    """Mean, median, minimum and maximum of a balance column, in mart naming."""
    return [
        ("avg_acctbal", "mean", column),
        ("mean_acctbal", "median", column),
        ("min_acctbal", "min", column),
        ("max_acctbal", "max", column),
    ]


# ---------------------------------------------------------------------------------------
# Line items: one row per order.


def lineitems_summary(lineitem: DataFrame) -> DataFrame:
    """Per ``l_orderkey``: lines, value, median discount, mean tax, delivery days, flags.

    ``count`` counts non-NULL order keys, so a NULL-key group has 0. ``delivery_days`` is
    the mean of receipt minus ship date over lines that have both. The flag counts match
    ``A``, ``R`` and ``N`` exactly; anything else, NULL included, counts in none.
    """
    days = day_diff("l_receiptdate", "l_shipdate")
    # The lines of each discount first, as their number gives the median; what they add up to goes along.
    discounts = lineitem.groupBy("l_orderkey", "l_discount").agg(
        F.count("l_discount").alias("_n"),
        F.count("l_orderkey").alias("count"),
        F.sum("l_extendedprice").alias("sum_extendprice"),
        F.sum("l_tax").alias("_tax"),
        F.count("l_tax").alias("_taxed"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_timed"),
        category_count("l_returnflag", "A").alias("a_return_flags"),
        category_count("l_returnflag", "R").alias("r_return_flags"),
        category_count("l_returnflag", "N").alias("n_return_flags"),
    )
    total = lambda c: F.sum(c).alias(c)
    return mark_median(discounts, ["l_orderkey"], "l_discount", "_n", "_median").groupBy("l_orderkey").agg(
        total("count"),
        total("sum_extendprice"),
        F.max("_median").alias("mean_discount"),
        F.try_divide(F.sum("_tax"), F.sum("_taxed")).alias("mean_tax"),
        F.try_divide(F.sum("_days"), F.sum("_timed")).alias("delivery_days"),
        total("a_return_flags"),
        total("r_return_flags"),
        total("n_return_flags"),
    )


LINEITEMS_COLUMNS = (
    ("l_orderkey", "bigint"),
    ("count", "bigint"),
    ("sum_extendprice", "double"),
    ("mean_discount", "double"),
    ("mean_tax", "double"),
    ("delivery_days", "double"),
    ("a_return_flags", "bigint"),
    ("r_return_flags", "bigint"),
    ("n_return_flags", "bigint"),
)

LINEITEMS = ReportSpec(
    name="lineitems",
    inputs=("lineitem",),
    build=lineitems_summary,
    reads={
        "lineitem": (
            ("l_orderkey", KEY),
            ("l_extendedprice", MEASURE),
            ("l_discount", MEASURE),
            ("l_tax", MEASURE),
            ("l_returnflag", CATEGORY),
            ("l_shipdate", DATE),
            ("l_receiptdate", DATE),
        )
    },
    columns=LINEITEMS_COLUMNS,
    order_by=("l_orderkey",),
)


# ---------------------------------------------------------------------------------------
# Orders: per month, customer nation and priority.


def orders_summary(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Per (``o_month``, ``n_name``, ``o_orderpriority``): order count, price and status mix.

    Orders are joined to every customer row with their key (else kept once with a NULL
    nation), so a customer delivered twice doubles its orders. ``o_month`` is the order
    date as ``yyyy-MM``.
    """
    base = orders.select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"
    )
    joined = order_nation(base, customer, nation).withColumn("o_month", month_key("o_orderdate"))
    return joined.groupBy("o_month", "n_name", "o_orderpriority").agg(
        F.count("o_orderkey").alias("orders_count"),
        F.avg("o_totalprice").alias("avg_order_price"),
        F.sum("o_totalprice").alias("sum_order_price"),
        F.min("o_totalprice").alias("min_order_price"),
        F.max("o_totalprice").alias("max_order_price"),
        category_count("o_orderstatus", "F").alias("f_order_status"),
        category_count("o_orderstatus", "O").alias("o_order_status"),
        category_count("o_orderstatus", "P").alias("p_order_status"),
    )


ORDERS = ReportSpec(
    name="orders",
    inputs=("orders", "customer", "nation"),
    build=orders_summary,
    reads={
        "nation": (("n_nationkey", KEY), ("n_name", CATEGORY)),
        "customer": (("c_custkey", KEY), ("c_nationkey", KEY)),
        "orders": (
            ("o_orderkey", KEY),
            ("o_custkey", KEY),
            ("o_orderstatus", CATEGORY),
            ("o_totalprice", MEASURE),
            ("o_orderdate", DATE),
            ("o_orderpriority", CATEGORY),
        ),
    },
    columns=(
        ("o_month", "string"),
        ("n_name", "string"),
        ("o_orderpriority", "string"),
        ("orders_count", "bigint"),
        ("avg_order_price", "double"),
        ("sum_order_price", "double"),
        ("min_order_price", "double"),
        ("max_order_price", "double"),
        ("f_order_status", "bigint"),
        ("o_order_status", "bigint"),
        ("p_order_status", "bigint"),
    ),
    order_by=("n_name", "o_orderpriority", "o_month"),
)


# ---------------------------------------------------------------------------------------
# Customers: per region, nation and market segment.


def customers_summary(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Per (``r_name``, ``n_name``, ``c_mktsegment``): distinct customers, balance profile.

    A customer row delivered twice counts once in ``unique_customers_count`` and twice in
    the balance mean and median.
    """
    base = customer.select("c_custkey", "c_nationkey", "c_acctbal", "c_mktsegment")
    geo = with_geography(base, "c_nationkey", nation, region)
    return grouped_profile(
        geo,
        ["r_name", "n_name", "c_mktsegment"],
        balance_profile("c_acctbal"),
        distinct=("unique_customers_count", "c_custkey"),
    )


CUSTOMERS = ReportSpec(
    name="customers",
    inputs=("customer", "nation", "region"),
    build=customers_summary,
    reads={
        "region": (("r_regionkey", KEY), ("r_name", CATEGORY)),
        "nation": (("n_nationkey", KEY), ("n_name", CATEGORY), ("n_regionkey", KEY)),
        "customer": (
            ("c_custkey", KEY),
            ("c_nationkey", KEY),
            ("c_acctbal", MEASURE),
            ("c_mktsegment", CATEGORY),
        ),
    },
    columns=(
        ("r_name", "string"),
        ("n_name", "string"),
        ("c_mktsegment", "string"),
        ("unique_customers_count", "bigint"),
        ("avg_acctbal", "double"),
        ("mean_acctbal", "double"),
        ("min_acctbal", "double"),
        ("max_acctbal", "double"),
    ),
    order_by=("n_name", "c_mktsegment", "r_name"),
)


# ---------------------------------------------------------------------------------------
# Suppliers: per region and nation.


def suppliers_summary(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Per (``r_name``, ``n_name``): distinct suppliers and their balance profile."""
    base = supplier.select("s_suppkey", "s_nationkey", "s_acctbal")
    geo = with_geography(base, "s_nationkey", nation, region)
    return grouped_profile(
        geo,
        ["r_name", "n_name"],
        balance_profile("s_acctbal"),
        distinct=("unique_supplers_count", "s_suppkey"),
    )


SUPPLIERS = ReportSpec(
    name="suppliers",
    inputs=("supplier", "nation", "region"),
    build=suppliers_summary,
    reads={
        "region": (("r_regionkey", KEY), ("r_name", CATEGORY)),
        "nation": (("n_nationkey", KEY), ("n_name", CATEGORY), ("n_regionkey", KEY)),
        "supplier": (("s_suppkey", KEY), ("s_nationkey", KEY), ("s_acctbal", MEASURE)),
    },
    columns=(
        ("r_name", "string"),
        ("n_name", "string"),
        ("unique_supplers_count", "bigint"),
        ("avg_acctbal", "double"),
        ("mean_acctbal", "double"),
        ("min_acctbal", "double"),
        ("max_acctbal", "double"),
    ),
    order_by=("n_name", "r_name"),
)


# ---------------------------------------------------------------------------------------
# Parts: per supplier nation, part type and container.


def parts_summary(partsupp: DataFrame, part: DataFrame, supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """Per (``n_name``, ``p_type``, ``p_container``): parts, size, price and cost profiles.

    Rows are supply offers, so a part offered by two suppliers of one nation counts once
    in ``parts_count`` but twice in ``size`` and in the price statistics. Offers whose
    part is missing form groups with ``parts_count`` 0; parts nobody offers are absent.
    """
    offers = part_supply(
        partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost"),
        part,
        supplier,
        nation,
        part_columns=("p_partkey", "p_type", "p_container", "p_size", "p_retailprice"),
    )
    return grouped_profile(
        offers,
        ["n_name", "p_type", "p_container"],
        [
            ("avg_retailprice", "mean", "p_retailprice"),
            ("size", "sum", "p_size"),
            ("mean_retailprice", "median", "p_retailprice"),
            ("min_retailprice", "min", "p_retailprice"),
            ("max_retailprice", "max", "p_retailprice"),
            ("avg_supplycost", "mean", "ps_supplycost"),
            ("mean_supplycost", "median", "ps_supplycost"),
            ("min_supplycost", "min", "ps_supplycost"),
            ("max_supplycost", "max", "ps_supplycost"),
        ],
        distinct=("parts_count", "p_partkey"),
    )


PARTS_COLUMNS = (
    ("n_name", "string"),
    ("p_type", "string"),
    ("p_container", "string"),
    ("parts_count", "bigint"),
    ("avg_retailprice", "double"),
    ("size", "bigint"),
    ("mean_retailprice", "double"),
    ("min_retailprice", "double"),
    ("max_retailprice", "double"),
    ("avg_supplycost", "double"),
    ("mean_supplycost", "double"),
    ("min_supplycost", "double"),
    ("max_supplycost", "double"),
)

PARTS = ReportSpec(
    name="parts",
    inputs=("partsupp", "part", "supplier", "nation"),
    build=parts_summary,
    reads={
        "nation": (("n_nationkey", KEY), ("n_name", CATEGORY)),
        "supplier": (("s_suppkey", KEY), ("s_nationkey", KEY)),
        "part": (
            ("p_partkey", KEY),
            ("p_type", CATEGORY),
            ("p_container", CATEGORY),
            ("p_size", MEASURE),
            ("p_retailprice", MEASURE),
        ),
        "partsupp": (("ps_partkey", KEY), ("ps_suppkey", KEY), ("ps_supplycost", MEASURE)),
    },
    columns=PARTS_COLUMNS,
    order_by=("n_name", "p_type", "p_container"),
)


REPORTS: dict[str, ReportSpec] = {s.name: s for s in (CUSTOMERS, LINEITEMS, ORDERS, PARTS, SUPPLIERS)}


def build_report(spec: ReportSpec, tables: dict[str, DataFrame]) -> DataFrame:
    """The report of ``spec`` over ``tables`` (keyed by the spec's input names), typed and sorted."""
    out = conform(spec.build(*[tables[t] for t in spec.inputs]), spec.columns)
    return out.orderBy(*spec.order_by)


# ---------------------------------------------------------------------------------------
# The same reports in plain SQL, with the input table names as ``str.format`` fields.
# ``quantile_disc(x, 0.5)`` is the lower median.

LINE_SUMMARY_PER_ORDER_SQL = """
SELECT l_orderkey,
       count(l_orderkey) AS count,
       sum(l_extendedprice) AS sum_extendprice,
       quantile_disc(l_discount, 0.5) AS mean_discount,
       avg(l_tax) AS mean_tax,
       CAST(sum(date_diff('day', CAST(l_shipdate AS DATE), CAST(l_receiptdate AS DATE))) AS DOUBLE)
         / count(date_diff('day', CAST(l_shipdate AS DATE), CAST(l_receiptdate AS DATE))) AS delivery_days,
       count(*) FILTER (WHERE l_returnflag = 'A') AS a_return_flags,
       count(*) FILTER (WHERE l_returnflag = 'R') AS r_return_flags,
       count(*) FILTER (WHERE l_returnflag = 'N') AS n_return_flags
FROM {lineitem}
GROUP BY l_orderkey
ORDER BY l_orderkey NULLS FIRST
"""

ORDERS_BY_MONTH_NATION_PRIORITY_SQL = """
WITH joined AS (
  SELECT o.o_orderkey, o.o_orderstatus, o.o_totalprice, o.o_orderpriority,
         strftime(CAST(o.o_orderdate AS DATE), '%Y-%m') AS o_month,
         n.n_name
  FROM {orders} o
  LEFT JOIN {customer} c ON o.o_custkey = c.c_custkey
  LEFT JOIN {nation} n ON c.c_nationkey = n.n_nationkey
)
SELECT o_month, n_name, o_orderpriority,
       count(o_orderkey) AS orders_count,
       avg(o_totalprice) AS avg_order_price,
       sum(o_totalprice) AS sum_order_price,
       min(o_totalprice) AS min_order_price,
       max(o_totalprice) AS max_order_price,
       count(*) FILTER (WHERE o_orderstatus = 'F') AS f_order_status,
       count(*) FILTER (WHERE o_orderstatus = 'O') AS o_order_status,
       count(*) FILTER (WHERE o_orderstatus = 'P') AS p_order_status
FROM joined
GROUP BY o_month, n_name, o_orderpriority
ORDER BY n_name NULLS FIRST, o_orderpriority NULLS FIRST, o_month NULLS FIRST
"""

CUSTOMER_BALANCES_BY_SEGMENT_SQL = """
WITH joined AS (
  SELECT c.c_custkey, c.c_acctbal, c.c_mktsegment, n.n_name, r.r_name
  FROM {customer} c
  LEFT JOIN {nation} n ON c.c_nationkey = n.n_nationkey
  LEFT JOIN {region} r ON n.n_regionkey = r.r_regionkey
)
SELECT r_name, n_name, c_mktsegment,
       count(DISTINCT c_custkey) AS unique_customers_count,
       avg(c_acctbal) AS avg_acctbal,
       quantile_disc(c_acctbal, 0.5) AS mean_acctbal,
       min(c_acctbal) AS min_acctbal,
       max(c_acctbal) AS max_acctbal
FROM joined
GROUP BY r_name, n_name, c_mktsegment
ORDER BY n_name NULLS FIRST, c_mktsegment NULLS FIRST, r_name NULLS FIRST
"""

SUPPLIER_BALANCES_BY_NATION_SQL = """
WITH joined AS (
  SELECT s.s_suppkey, s.s_acctbal, n.n_name, r.r_name
  FROM {supplier} s
  LEFT JOIN {nation} n ON s.s_nationkey = n.n_nationkey
  LEFT JOIN {region} r ON n.n_regionkey = r.r_regionkey
)
SELECT r_name, n_name,
       count(DISTINCT s_suppkey) AS unique_supplers_count,
       avg(s_acctbal) AS avg_acctbal,
       quantile_disc(s_acctbal, 0.5) AS mean_acctbal,
       min(s_acctbal) AS min_acctbal,
       max(s_acctbal) AS max_acctbal
FROM joined
GROUP BY r_name, n_name
ORDER BY n_name NULLS FIRST, r_name NULLS FIRST
"""

PART_SUPPLY_PROFILE_SQL = """
WITH joined AS (
  SELECT ps.ps_supplycost, p.p_partkey, p.p_type, p.p_container, p.p_size, p.p_retailprice, n.n_name
  FROM {partsupp} ps
  LEFT JOIN {part} p ON ps.ps_partkey = p.p_partkey
  LEFT JOIN {supplier} s ON ps.ps_suppkey = s.s_suppkey
  LEFT JOIN {nation} n ON s.s_nationkey = n.n_nationkey
)
SELECT n_name, p_type, p_container,
       count(DISTINCT p_partkey) AS parts_count,
       avg(p_retailprice) AS avg_retailprice,
       CAST(sum(p_size) AS BIGINT) AS size,
       quantile_disc(p_retailprice, 0.5) AS mean_retailprice,
       min(p_retailprice) AS min_retailprice,
       max(p_retailprice) AS max_retailprice,
       avg(ps_supplycost) AS avg_supplycost,
       quantile_disc(ps_supplycost, 0.5) AS mean_supplycost,
       min(ps_supplycost) AS min_supplycost,
       max(ps_supplycost) AS max_supplycost
FROM joined
GROUP BY n_name, p_type, p_container
ORDER BY n_name NULLS FIRST, p_type NULLS FIRST, p_container NULLS FIRST
"""


def report_sql(template: str, prefix: str = "") -> str:
    """A report's SQL over tables named ``<prefix><table>`` (``raw_`` for the raw layer)."""
    names = ("lineitem", "orders", "customer", "nation", "region", "supplier", "part", "partsupp")
    return template.format(**{n: f"{prefix}{n}" for n in names})
