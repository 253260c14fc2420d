"""Runnable jobs for the marts and the reports.

Each job takes a session and a lake root. Mart jobs read the raw layer (``raw_*`` tables),
publish the mart in the catalog and return the published rows in output order. Report
jobs compute the same reports over already cleaned tables named without the prefix
(``customer``, ``nation``, ...) and return them sorted, without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemarts.plans.marts import input_checks, mart_files, publish_mart, refresh_marts
from lakemarts.plans.reports import (
    CUSTOMER_BALANCES_BY_SEGMENT_SQL,
    CUSTOMERS,
    LINE_SUMMARY_PER_ORDER_SQL,
    ORDERS,
    ORDERS_BY_MONTH_NATION_PRIORITY_SQL,
    PART_SUPPLY_PROFILE_SQL,
    SUPPLIER_BALANCES_BY_NATION_SQL,
    SUPPLIERS,
    ReportSpec,
    build_report,
    report_sql,
)
from lakemarts.sources.lake import RAW_TABLES, read_tables


def publish_customers_mart(spark: SparkSession, lake: str) -> DataFrame:
    """Customer counts and balance profile per region, nation and segment, as ``customers``."""
    return publish_mart(spark, lake, "customers")


def publish_lineitems_mart(spark: SparkSession, lake: str) -> DataFrame:
    """Per-order line item summary, as ``lineitems``."""
    return publish_mart(spark, lake, "lineitems")


def publish_orders_mart(spark: SparkSession, lake: str) -> DataFrame:
    """Orders per month, customer nation and priority, as ``orders``."""
    return publish_mart(spark, lake, "orders")


def publish_parts_mart(spark: SparkSession, lake: str) -> DataFrame:
    """Parts, sizes, prices and supply costs per supplier nation, type and container, as ``parts``."""
    return publish_mart(spark, lake, "parts")


def publish_suppliers_mart(spark: SparkSession, lake: str) -> DataFrame:
    """Supplier counts and balance profile per region and nation, as ``suppliers``."""
    return publish_mart(spark, lake, "suppliers")


CUSTOMERS_MART_SQL = report_sql(CUSTOMER_BALANCES_BY_SEGMENT_SQL, "raw_")
LINEITEMS_MART_SQL = report_sql(LINE_SUMMARY_PER_ORDER_SQL, "raw_")
ORDERS_MART_SQL = report_sql(ORDERS_BY_MONTH_NATION_PRIORITY_SQL, "raw_")
PARTS_MART_SQL = report_sql(PART_SUPPLY_PROFILE_SQL, "raw_")
SUPPLIERS_MART_SQL = report_sql(SUPPLIER_BALANCES_BY_NATION_SQL, "raw_")


def refresh_all_marts(spark: SparkSession, lake: str) -> DataFrame:
    """Rebuild and publish all five marts; ``mart, row_count`` of each published table."""
    return refresh_marts(spark, lake)


MART_ROW_COUNTS_SQL = f"""
SELECT 'customers' AS mart, count(*) AS row_count FROM ({CUSTOMERS_MART_SQL})
UNION ALL SELECT 'lineitems', count(*) FROM ({LINEITEMS_MART_SQL})
UNION ALL SELECT 'orders', count(*) FROM ({ORDERS_MART_SQL})
UNION ALL SELECT 'parts', count(*) FROM ({PARTS_MART_SQL})
UNION ALL SELECT 'suppliers', count(*) FROM ({SUPPLIERS_MART_SQL})
"""


def mart_file_layout(spark: SparkSession, lake: str) -> DataFrame:
    """Rebuild and publish all five marts; the files of each and their key ranges."""
    refresh_marts(spark, lake)
    return mart_files(spark)


def raw_input_checks(spark: SparkSession, lake: str) -> DataFrame:
    """Each raw column the marts read, its stored type, and whether the type is usable."""
    return input_checks(spark, lake)


def raw_column_types(spark: SparkSession, lake: str) -> DataFrame:
    """``table_name, column_name, data_type`` of every raw column, from the files' schemas alone.

    Types have Spark's short names (``bigint``, ``string``, ``timestamp_ntz``, ...), as in
    :func:`raw_input_checks`.
    """
    tables = read_tables(spark, lake, RAW_TABLES)
    rows = [(t, f.name.lower(), f.dataType.simpleString()) for t, df in tables.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def _shared_report(spark: SparkSession, lake: str, spec: ReportSpec) -> DataFrame:
    return build_report(spec, read_tables(spark, lake, spec.inputs))


def orders_report(spark: SparkSession, lake: str) -> DataFrame:
    """The orders report over the cleaned ``orders``, ``customer`` and ``nation`` tables."""
    return _shared_report(spark, lake, ORDERS)


def customers_report(spark: SparkSession, lake: str) -> DataFrame:
    """The customers report over the cleaned ``customer``, ``nation`` and ``region`` tables."""
    return _shared_report(spark, lake, CUSTOMERS)


def suppliers_report(spark: SparkSession, lake: str) -> DataFrame:
    """The suppliers report over the cleaned ``supplier``, ``nation`` and ``region`` tables."""
    return _shared_report(spark, lake, SUPPLIERS)


ORDERS_REPORT_SQL = report_sql(ORDERS_BY_MONTH_NATION_PRIORITY_SQL)
CUSTOMERS_REPORT_SQL = report_sql(CUSTOMER_BALANCES_BY_SEGMENT_SQL)
SUPPLIERS_REPORT_SQL = report_sql(SUPPLIER_BALANCES_BY_NATION_SQL)
