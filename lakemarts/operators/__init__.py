"""Relational operators the reports are made of: lookups and grouped aggregations."""

from lakemarts.operators.aggregates import distinct_count, group_stats, grouped_profile
from lakemarts.operators.joins import (
    customer_geography,
    geography,
    join_on_keys,
    left_lookup,
    order_nation,
    orders_with_customer,
    part_supply,
    supplier_geography,
    supplier_nations,
    with_geography,
)
from lakemarts.operators.medians import mark_median

__all__ = [
    "customer_geography",
    "distinct_count",
    "geography",
    "group_stats",
    "grouped_profile",
    "join_on_keys",
    "left_lookup",
    "mark_median",
    "order_nation",
    "orders_with_customer",
    "part_supply",
    "supplier_geography",
    "supplier_nations",
    "with_geography",
]
