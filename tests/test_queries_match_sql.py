"""Every job that has SQL beside it returns exactly what that SQL returns.

Run on the clean sf0.01 tables and on the odd tables, which add NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from table_compare import assert_matches_sql, duck_for
from lakemarts.plans import breakdowns, buyers, conformed, current_layer, lake_jobs, lookups, mart_jobs, offers, references, row_views, shipments, trade

JOBS = [
    (breakdowns.lines_per_supplier, breakdowns.LINES_PER_SUPPLIER_SQL),
    (breakdowns.orders_by_priority_and_status, breakdowns.ORDERS_BY_PRIORITY_AND_STATUS_SQL),
    (breakdowns.order_counts_by_priority, breakdowns.ORDER_COUNTS_BY_PRIORITY_SQL),
    (breakdowns.distinct_parts_and_orders_per_supplier, breakdowns.DISTINCT_PARTS_AND_ORDERS_PER_SUPPLIER_SQL),
    (breakdowns.supply_totals_per_supplier, breakdowns.SUPPLY_TOTALS_PER_SUPPLIER_SQL),
    (breakdowns.mean_balance_by_segment, breakdowns.MEAN_BALANCE_BY_SEGMENT_SQL),
    (breakdowns.first_orders_by_priority, breakdowns.FIRST_ORDERS_BY_PRIORITY_SQL),
    (breakdowns.last_lines_by_ship_mode, breakdowns.LAST_LINES_BY_SHIP_MODE_SQL),
    (breakdowns.median_line_value_per_order, breakdowns.MEDIAN_LINE_VALUE_PER_ORDER_SQL),
    (breakdowns.order_status_mix_by_priority, breakdowns.ORDER_STATUS_MIX_BY_PRIORITY_SQL),
    (breakdowns.mean_delivery_days_by_ship_mode, breakdowns.MEAN_DELIVERY_DAYS_BY_SHIP_MODE_SQL),
    (breakdowns.supply_cost_profile_per_supplier, breakdowns.SUPPLY_COST_PROFILE_PER_SUPPLIER_SQL),
    (row_views.orders_by_key, row_views.ORDERS_BY_KEY_SQL),
    (row_views.customers_by_nation_segment, row_views.CUSTOMERS_BY_NATION_SEGMENT_SQL),
    (row_views.scan_lineitems, row_views.SCAN_LINEITEMS_SQL),
    (row_views.lineitem_report_columns, row_views.LINEITEM_REPORT_COLUMNS_SQL),
    (row_views.return_flag_indicators, row_views.RETURN_FLAG_INDICATORS_SQL),
    (row_views.line_equality_tests, row_views.LINE_EQUALITY_TESTS_SQL),
    (row_views.order_months, row_views.ORDER_MONTHS_SQL),
    (row_views.line_delivery_days, row_views.LINE_DELIVERY_DAYS_SQL),
    (row_views.latest_order_versions, row_views.LATEST_ORDER_VERSIONS_SQL),
    (lookups.orders_with_customers, lookups.ORDERS_WITH_CUSTOMERS_SQL),
    (lookups.customers_with_geography, lookups.CUSTOMERS_WITH_GEOGRAPHY_SQL),
    (lookups.suppliers_with_geography, lookups.SUPPLIERS_WITH_GEOGRAPHY_SQL),
    (lookups.orders_with_nation, lookups.ORDERS_WITH_NATION_SQL),
    (lookups.resolved_supply_offers, lookups.RESOLVED_SUPPLY_OFFERS_SQL),
    (lake_jobs.copy_customers_between_uris, lake_jobs.CUSTOMERS_COPY_SQL),
    (lake_jobs.overwrite_orders_copy, lake_jobs.ORDERS_COPY_SQL),
    (lake_jobs.write_lineitems_sorted, lake_jobs.LINEITEMS_COPY_SQL),
    (lake_jobs.copy_region_sample, lake_jobs.REGION_SAMPLE_SQL),
    (lake_jobs.land_raw_layer, lake_jobs.LANDED_ROW_COUNTS_SQL),
    (lake_jobs.register_supply_offers, lake_jobs.SUPPLY_OFFERS_SQL),
    (mart_jobs.publish_customers_mart, mart_jobs.CUSTOMERS_MART_SQL),
    (mart_jobs.publish_lineitems_mart, mart_jobs.LINEITEMS_MART_SQL),
    (mart_jobs.publish_orders_mart, mart_jobs.ORDERS_MART_SQL),
    (mart_jobs.publish_parts_mart, mart_jobs.PARTS_MART_SQL),
    (mart_jobs.publish_suppliers_mart, mart_jobs.SUPPLIERS_MART_SQL),
    (mart_jobs.refresh_all_marts, mart_jobs.MART_ROW_COUNTS_SQL),
    (references.audit_references, references.REFERENCE_AUDIT_SQL),
    (current_layer.build_current_layer, current_layer.CURRENT_LAYER_SQL),
    (trade.nation_trade_flows, trade.NATION_TRADE_FLOWS_SQL),
    (trade.suppliers_delaying_orders, trade.SUPPLIERS_DELAYING_ORDERS_SQL),
    (shipments.order_state_at_shipment, shipments.ORDER_STATE_AT_SHIPMENT_SQL),
    (shipments.lines_in_transit, shipments.LINES_IN_TRANSIT_SQL),
    (buyers.order_value_subtotals, buyers.ORDER_VALUE_SUBTOTALS_SQL),
    (buyers.customer_retention, buyers.CUSTOMER_RETENTION_SQL),
    (offers.cheapest_offers, offers.CHEAPEST_OFFERS_SQL),
    (offers.parts_ordered_together, offers.PARTS_ORDERED_TOGETHER_SQL),
    (conformed.conform_categories, conformed.CONFORMED_CATEGORIES_SQL),
    (conformed.compare_orders_marts, conformed.CHANGED_ORDERS_MART_SQL),
    (mart_jobs.orders_report, mart_jobs.ORDERS_REPORT_SQL),
    (mart_jobs.customers_report, mart_jobs.CUSTOMERS_REPORT_SQL),
    (mart_jobs.suppliers_report, mart_jobs.SUPPLIERS_REPORT_SQL),
]


@pytest.fixture(scope="module")
def ducks(sf001, odd):
    return {"sf0.01": (sf001, duck_for(sf001)), "odd": (odd, duck_for(odd))}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, ducks, tables, job, sql):
    folder, con = ducks[tables]
    assert assert_matches_sql(job(spark, folder), con, sql) > 0


def test_sorted_jobs_return_rows_in_order(spark, sf001):
    keys = [r.o_orderkey for r in row_views.orders_by_key(spark, sf001).select("o_orderkey").collect()]
    assert keys == sorted(keys)
    rows = row_views.customers_by_nation_segment(spark, sf001).collect()
    tuples = [(r.c_nationkey, r.c_mktsegment, r.c_custkey) for r in rows]
    assert tuples == sorted(tuples, key=lambda t: tuple((x is not None, x) for x in t))


def test_marts_return_rows_in_output_order(spark, odd):
    rows = mart_jobs.publish_orders_mart(spark, odd).collect()
    keys = [(r.n_name, r.o_orderpriority, r.o_month) for r in rows]
    assert keys == sorted(keys, key=lambda t: tuple((x is not None, x or "") for x in t))


SHUFFLED = [
    (lookups.orders_with_customers, lookups.ORDERS_WITH_CUSTOMERS_SQL),
    (lookups.customers_with_geography, lookups.CUSTOMERS_WITH_GEOGRAPHY_SQL),
    (lookups.orders_with_nation, lookups.ORDERS_WITH_NATION_SQL),
    (lookups.resolved_supply_offers, lookups.RESOLVED_SUPPLY_OFFERS_SQL),
    (mart_jobs.orders_report, mart_jobs.ORDERS_REPORT_SQL),
    (mart_jobs.refresh_all_marts, mart_jobs.MART_ROW_COUNTS_SQL),
    (mart_jobs.publish_parts_mart, mart_jobs.PARTS_MART_SQL),
    (mart_jobs.publish_customers_mart, mart_jobs.CUSTOMERS_MART_SQL),
]


@pytest.mark.parametrize("job,sql", SHUFFLED, ids=[j.__name__ for j, _ in SHUFFLED])
def test_job_matches_sql_without_broadcasts(spark, ducks, job, sql):
    """The same results when every dimension is joined by shuffling both sides."""
    folder, con = ducks["odd"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert assert_matches_sql(job(spark, folder), con, sql) > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
