"""Current orders from files as they arrive, monthly summaries, and pairs of parts in large orders."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from lakemarts.plans import buyers, offers
from lakemarts.plans.row_views import LATEST_ORDER_VERSIONS_SQL
from lakemarts.streaming import current_orders
from lakemarts.streaming.current_orders import follow_orders, stream_current_orders
from table_compare import assert_matches_sql, canonical, duck_for


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_current_orders_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert assert_matches_sql(stream_current_orders(spark, folder), duck_for(folder), LATEST_ORDER_VERSIONS_SQL) > 0
    # A second run finds no new files and changes nothing.
    assert assert_matches_sql(stream_current_orders(spark, folder), duck_for(folder), LATEST_ORDER_VERSIONS_SQL) > 0


def test_orders_may_arrive_in_any_order_and_the_job_may_stop(spark, odd, tmp_path, monkeypatch):
    orders = spark.read.parquet(f"{odd}/raw_orders.parquet")
    source, table = str(tmp_path / "arrivals"), "orders_in_pieces"
    # The latest versions arrive first.
    pieces = [orders.where(F.pmod(F.hash("o_loaded_at"), F.lit(3)) == i).coalesce(1) for i in range(3)]
    pieces[2].write.parquet(source)
    follow_orders(spark, source, table, keys_per_folder=500)
    pieces[0].write.mode("append").parquet(source)
    pieces[1].write.mode("append").parquet(source)

    def stops(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as m:
        m.setattr(current_orders, "publish", stops)
        with pytest.raises(Exception, match="stopped on purpose"):
            follow_orders(spark, source, table, files_at_once=1, keys_per_folder=500)
    found = follow_orders(spark, source, table, files_at_once=1, keys_per_folder=500)
    expected = duck_for(odd).execute(LATEST_ORDER_VERSIONS_SQL).fetchall()
    assert canonical(found.collect()) == canonical(expected)
    assert canonical(spark.table(table).collect()) == canonical(expected)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_customers_of_every_range_are_estimated_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = {(r.first_month, r.last_month): r.customers for r in buyers.customers_by_month_range(spark, folder).collect()}
    exact = duck_for(folder).execute(
        """WITH o AS (SELECT DISTINCT strftime(o_orderdate, '%Y-%m') AS m, o_custkey AS c FROM raw_orders WHERE o_orderdate IS NOT NULL),
           months AS (SELECT DISTINCT m FROM o)
           SELECT a.m, b.m, count(DISTINCT c) FROM months a JOIN months b ON a.m <= b.m JOIN o ON o.m BETWEEN a.m AND b.m GROUP BY ALL"""
    ).fetchall()
    assert len(found) == len(exact) > 1000
    assert all(abs(found[a, b] - n) <= 0.05 * n for a, b, n in exact)


def test_pairs_of_large_orders_are_counted(spark, tmp_path, monkeypatch):
    """Pairs that occur only in small orders, only in large ones, and in both."""
    monkeypatch.setattr(offers, "LARGE_ORDER", 4)
    baskets = {1: range(0, 9), 2: range(2, 12), 3: range(1, 8), 4: [1, 2], 5: [1, 2, 20], 6: [20, 21], 7: [20, 21, 1], 8: [21, 20, 5, 6], 9: [1], 10: range(2, 7)}
    rows = [(o, p) for o, parts in baskets.items() for p in parts] * 2
    spark.createDataFrame(rows, "l_orderkey long, l_partkey long").write.parquet(f"{tmp_path}/raw_lineitem.parquet")
    found = {(r.part_a, r.part_b): (r.orders_together, r.orders_a, r.orders_b) for r in offers.parts_ordered_together(spark, str(tmp_path)).collect()}
    orders = lambda *parts: sum(set(parts) <= set(b) for b in baskets.values())
    pairs = itertools.combinations(sorted({p for b in baskets.values() for p in b}), 2)
    assert found == {(a, b): (orders(a, b), orders(a), orders(b)) for a, b in pairs if orders(a, b) >= 3}
