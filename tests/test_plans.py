"""Physical plans: pruned scans, size-checked broadcasts, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from lakemarts.operators import left_lookup
from lakemarts.plans import breakdowns, lookups, row_views
from lakemarts.plans.marts import build_mart, load_raw, mart_inputs
from lakemarts.plans.reports import REPORTS


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(plan: str) -> dict[str, set[str]]:
    """Columns read per scanned table, from the plan's ``ReadSchema`` lines."""
    found: dict[str, set[str]] = {}
    blocks = plan.split("Scan parquet")
    for block in blocks[1:]:
        loc = re.search(r"Location: InMemoryFileIndex \[[^\]]*/([a-z_]+)\.parquet\]", block)
        schema = re.search(r"ReadSchema: struct<([^>]*)>", block)
        if loc and schema:
            cols = {c.split(":")[0] for c in schema.group(1).split(",") if c}
            found.setdefault(loc.group(1), set()).update(cols)
    return found


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_mart_plans_read_only_what_they_use(spark, sf001, name):
    raw = load_raw(spark, sf001, mart_inputs(name))
    plan = plan_text(build_mart(raw, name))
    spec = REPORTS[name]
    read = read_schemas(plan)
    for logical, cols in spec.reads.items():
        table = f"raw_{logical}"
        assert read[table] <= {c for c, _ in cols}, (table, read[table])
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["customers", "suppliers", "orders", "parts"])
def test_small_dimensions_are_broadcast(spark, sf001, name):
    raw = load_raw(spark, sf001, mart_inputs(name))
    plan = plan_text(build_mart(raw, name))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_read_and_join_their_facts_once(spark, sf001, name):
    raw = load_raw(spark, sf001, mart_inputs(name))
    fact = {"parts": "partsupp", "lineitems": "lineitem"}.get(name, name.removesuffix("s") if name != "orders" else name)
    assert len(re.findall(rf"Location: InMemoryFileIndex \[[^\]]*/raw_{fact}\.parquet\]", plan_text(build_mart(raw, name)))) == 1


def test_building_a_report_starts_no_job(spark, sf001):
    raw = {name: load_raw(spark, sf001, mart_inputs(name)) for name in REPORTS}
    spark.sparkContext.setJobGroup("building", "reports are lazy")
    try:
        for name in REPORTS:
            build_mart(raw[name], name)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    finally:
        spark.sparkContext._jsc.sc().clearJobGroup()


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    plan = plan_text(breakdowns.lines_per_supplier(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 1
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, flags=re.M)) == 2


@pytest.mark.parametrize(
    "job",
    [row_views.return_flag_indicators, row_views.order_months, lookups.orders_with_nation],
)
def test_row_views_have_no_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_null_keys_spread_in_a_shuffled_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Made-up rows: nine in ten fact keys are NULL, and the dimension holds the
        # negative keys a stand-in could take.
        facts = spark.range(2_000).select(
            F.when(F.col("id") % 10 == 0, F.col("id") % 50).alias("k"), F.col("id").alias("v")
        )
        dim = spark.range(-2_000, 50).select(F.col("id").alias("d"), (F.col("id") * 2).alias("w"))
        out = left_lookup(facts, dim, "k", "d", ["w"])
        plan = plan_text(out)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        got = sorted((r.v, r.k, r.w) for r in out.collect())
        want = sorted((i, (i % 50) if i % 10 == 0 else None, 2 * (i % 50) if i % 10 == 0 else None) for i in range(2_000))
        assert got == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
