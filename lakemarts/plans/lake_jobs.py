"""Jobs that move tables around the lake and expose them in the catalog.

Targets are folders under the session's output root (see
:func:`lakemarts.sources.lake.output_root`), fixed per job so a rerun replaces what the
previous run wrote. Each writing job returns the rows read back from its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemarts.sources.catalog import register_parquet_table
from lakemarts.sources.lake import (
    RAW_LAYER_CONF,
    RAW_TABLES,
    copy_table,
    land_tables,
    limit_rows,
    output_root,
    overwrite_parquet,
    preview,
    read_table,
    sample_copy,
    table_path,
    write_sorted,
)


def raw_layer(spark: SparkSession) -> str:
    """Root of the lake's raw layer: ``lakemarts.raw.dir``, else ``<output root>/raw``."""
    return (spark.conf.get(RAW_LAYER_CONF, None) or f"{output_root(spark)}/raw").rstrip("/")


def land_raw_layer(spark: SparkSession, source: str) -> DataFrame:
    """Copy the eight raw tables unchanged from ``source`` into the raw layer.

    Returns ``table_name, row_count`` per table, counted on the landed folders.
    """
    return land_tables(spark, source, raw_layer(spark), RAW_TABLES)


LANDED_ROW_COUNTS_SQL = """
SELECT 'raw_region' AS table_name, count(*) AS row_count FROM raw_region
UNION ALL SELECT 'raw_nation', count(*) FROM raw_nation
UNION ALL SELECT 'raw_supplier', count(*) FROM raw_supplier
UNION ALL SELECT 'raw_part', count(*) FROM raw_part
UNION ALL SELECT 'raw_partsupp', count(*) FROM raw_partsupp
UNION ALL SELECT 'raw_customer', count(*) FROM raw_customer
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'raw_lineitem', count(*) FROM raw_lineitem
"""


def copy_customers_between_uris(spark: SparkSession, lake: str) -> DataFrame:
    """Copy ``raw_customer`` from the lake to a separate report location; return the copy."""
    return copy_table(
        spark,
        table_path(lake, "raw_customer"),
        f"{output_root(spark)}/reports/raw_customer_copy",
    )


CUSTOMERS_COPY_SQL = "SELECT * FROM raw_customer"


def overwrite_orders_copy(spark: SparkSession, lake: str) -> DataFrame:
    """Write ``raw_orders`` over a fixed folder, replacing any earlier run; return its rows."""
    orders = read_table(spark, lake, "raw_orders")
    return overwrite_parquet(orders, f"{output_root(spark)}/sinks/orders_copy")


ORDERS_COPY_SQL = "SELECT * FROM raw_orders"


def write_lineitems_sorted(spark: SparkSession, lake: str, max_files: int = 4) -> DataFrame:
    """Write ``raw_lineitem`` ordered by ``l_orderkey`` into at most ``max_files`` files.

    Lines of one order may span neighbouring files, so the order holding a tenth of all
    lines does not make one file much larger than the rest.
    """
    lines = read_table(spark, lake, "raw_lineitem")
    return write_sorted(
        lines,
        f"{output_root(spark)}/sinks/lineitem_by_order",
        ["l_orderkey"],
        max_files,
        split_ties=True,
    )


LINEITEMS_COPY_SQL = "SELECT * FROM raw_lineitem"


def preview_nations(spark: SparkSession, lake: str) -> DataFrame:
    """Print up to 20 nation rows and return the rows printed."""
    return preview(read_table(spark, lake, "raw_nation"), 20)


def take_orders(spark: SparkSession, lake: str) -> DataFrame:
    """At most 100 arbitrary order rows, unchanged."""
    return limit_rows(read_table(spark, lake, "raw_orders"), 100)


def copy_region_sample(spark: SparkSession, lake: str) -> DataFrame:
    """Smoke check: copy up to 100 region rows to a new location, show and return them."""
    return sample_copy(
        spark,
        table_path(lake, "raw_region"),
        f"{output_root(spark)}/smoke/region_sample",
        100,
    )


REGION_SAMPLE_SQL = "SELECT * FROM raw_region"


SUPPLY_OFFER_COLUMNS = (
    ("ps_partkey", "bigint"),
    ("ps_suppkey", "bigint"),
    ("ps_supplycost", "double"),
)


def register_supply_offers(spark: SparkSession, lake: str) -> DataFrame:
    """Expose the files of ``raw_partsupp`` as table ``supply_offers`` with three columns.

    Nothing is copied: the table reads the raw files in place.
    """
    return register_parquet_table(spark, "supply_offers", table_path(lake, "raw_partsupp"), SUPPLY_OFFER_COLUMNS)


SUPPLY_OFFERS_SQL = "SELECT ps_partkey, ps_suppkey, ps_supplycost FROM raw_partsupp"
