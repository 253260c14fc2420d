"""Publishing tables and marts: declared types, republishing, validation and failures."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_compare import canonical
from lakemarts.plans.marts import (
    MART_NAMES,
    IncompleteMartError,
    MartRefreshError,
    attach_marts,
    input_checks,
    load_raw,
    mart_columns,
    publish_mart,
    publish_report,
    refresh_marts,
)
from lakemarts.plans.mart_jobs import raw_column_types
from lakemarts.plans.reports import REPORTS, SUPPLIERS
from lakemarts.sources.catalog import ManagedTableError, register_parquet_table
from lakemarts.sources.inputs import InputColumnsError
from lakemarts.sources.lake import RAW_TABLES, read_table, table_path


def test_registered_table_exposes_only_declared_columns(spark, sf001):
    cols = [("ps_partkey", "bigint"), ("ps_suppkey", "bigint"), ("ps_supplycost", "double")]
    location = table_path(sf001, "raw_partsupp")
    t = register_parquet_table(spark, "test_supply_offers", location, cols)
    assert t.schema.simpleString() == "struct<ps_partkey:bigint,ps_suppkey:bigint,ps_supplycost:double>"
    assert t.count() == read_table(spark, sf001, "raw_partsupp").count()
    spark.sql("DROP TABLE test_supply_offers")
    assert os.path.exists(location)


def test_republish_shows_only_the_rewritten_rows(spark, tmp_path):
    location = str(tmp_path / "stage")
    cols = [("id", "bigint"), ("tag", "string")]
    spark.range(10).withColumn("tag", F.lit("first")).write.parquet(location)
    assert register_parquet_table(spark, "test_stage", location, cols).count() == 10
    spark.range(3).withColumn("tag", F.lit("second")).write.mode("overwrite").parquet(location)
    again = register_parquet_table(spark, "test_stage", location, cols)
    assert sorted(tuple(r) for r in again.collect()) == [(0, "second"), (1, "second"), (2, "second")]


def test_published_mart_has_declared_types_and_sorted_files(spark, sf001, tmp_path):
    location = str(tmp_path / "lineitems")
    out = publish_mart(spark, sf001, "lineitems", database="test_marts", location=location)
    spec = REPORTS["lineitems"]
    table = spark.table("test_marts.lineitems")
    assert [(f.name, f.dataType.simpleString()) for f in table.schema.fields] == list(spec.columns)
    files = sorted(f.removeprefix("file://") for f in table.inputFiles())
    assert 1 <= len(files) <= 4
    last = None
    for f in files:
        keys = pq.read_table(f, columns=["l_orderkey"]).column(0).to_pylist()
        assert keys == sorted(keys)
        assert last is None or keys[0] > last
        last = keys[-1]
    keys = [r.l_orderkey for r in out.select("l_orderkey").collect()]
    assert keys == sorted(keys)


def test_second_publish_with_fewer_rows_replaces_the_first(spark, sf001, tmp_path):
    location = str(tmp_path / "suppliers")
    raw = load_raw(spark, sf001, ["raw_supplier", "raw_nation", "raw_region"])
    full = SUPPLIERS.build(raw["raw_supplier"], raw["raw_nation"], raw["raw_region"])
    spark.sql("CREATE DATABASE IF NOT EXISTS test_marts2")
    publish_report(spark, full, SUPPLIERS, "test_marts2.suppliers", location)
    first = spark.table("test_marts2.suppliers").count()
    fewer = SUPPLIERS.build(raw["raw_supplier"].limit(5), raw["raw_nation"], raw["raw_region"])
    publish_report(spark, fewer, SUPPLIERS, "test_marts2.suppliers", location)
    table = spark.table("test_marts2.suppliers")
    assert table.count() < first
    assert canonical(table.collect()) == canonical(fewer.select(*SUPPLIERS.column_names).collect())
    assert len(table.inputFiles()) <= 4


def test_failure_inside_the_write_keeps_the_published_rows(spark, sf001, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS test_marts3")
    location = str(tmp_path / "suppliers")
    raw = load_raw(spark, sf001, ["raw_supplier", "raw_nation", "raw_region"])
    good = SUPPLIERS.build(raw["raw_supplier"], raw["raw_nation"], raw["raw_region"])
    publish_report(spark, good, SUPPLIERS, "test_marts3.suppliers", location)
    before = canonical(spark.table("test_marts3.suppliers").collect())
    # Made up for the test: a row that fails while it is written.
    fails = F.when(F.col("unique_supplers_count") > 0, F.raise_error(F.lit("broken row")).cast("bigint"))
    for _ in range(2):
        with pytest.raises(Exception, match="broken row"):
            publish_report(spark, good.withColumn("unique_supplers_count", fails), SUPPLIERS, "test_marts3.suppliers", location)
        spark.catalog.refreshTable("test_marts3.suppliers")
        assert canonical(spark.table("test_marts3.suppliers").collect()) == before
    publish_report(spark, good.limit(2), SUPPLIERS, "test_marts3.suppliers", location)
    assert spark.table("test_marts3.suppliers").count() == 2


def test_marts_are_readable_by_their_plain_names(spark, odd):
    assert publish_mart(spark, odd, "customers").count() == spark.table("customers").count()


def test_marts_can_be_attached_again_from_their_files(spark, odd):
    refresh_marts(spark, odd, database="test_again")
    rows = {n: canonical(spark.table(f"test_again.{n}").collect()) for n in MART_NAMES}
    for n in MART_NAMES:
        spark.sql(f"DROP TABLE test_again.{n}")
    assert set(attach_marts(spark, "test_again")) == set(MART_NAMES)
    assert {n: canonical(spark.table(f"test_again.{n}").collect()) for n in MART_NAMES} == rows
    with pytest.raises(IncompleteMartError, match="customers, lineitems, orders, parts, suppliers"):
        attach_marts(spark, "test_never_published")


def test_managed_tables_are_not_replaced(spark, tmp_path):
    spark.range(3).write.saveAsTable("test_managed")
    with pytest.raises(ManagedTableError):
        register_parquet_table(spark, "test_managed", str(tmp_path), [("id", "bigint")])
    assert spark.table("test_managed").count() == 3
    spark.sql("DROP TABLE test_managed")


def test_input_checks_cover_every_read_column(spark, sf001):
    rows = input_checks(spark, sf001).collect()
    assert len(rows) == 33
    assert all(r.ok for r in rows)
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("raw_lineitem", "l_shipdate")] == "date"
    assert types[("raw_orders", "o_orderkey")] == "bigint"


@pytest.fixture
def broken_raw(spark, odd, tmp_path):
    """A copy of the raw tables with one column dropped and one made text (made up for the test)."""
    root = str(tmp_path / "raw")
    for t in RAW_TABLES:
        df = read_table(spark, odd, t)
        if t == "raw_part":
            df = df.drop("p_container")
        if t == "raw_lineitem":
            df = df.withColumn("l_discount", F.col("l_discount").cast("string"))
        df.write.parquet(table_path(root, t))
    return root


def test_missing_and_unusable_columns_fail_before_any_mart(spark, broken_raw):
    with pytest.raises(InputColumnsError) as err:
        refresh_marts(spark, broken_raw, database="test_broken")
    assert "raw_part.p_container" in str(err.value)
    assert "raw_lineitem.l_discount" in str(err.value)
    if spark.catalog.databaseExists("test_broken"):
        assert spark.catalog.listTables("test_broken") == []
    with pytest.raises(InputColumnsError):
        input_checks(spark, broken_raw)
    checks = {(r.table_name, r.column_name): r for r in input_checks(spark, broken_raw, fail=False).collect()}
    assert checks[("raw_part", "p_container")].data_type is None
    assert not checks[("raw_lineitem", "l_discount")].ok


def test_one_failing_mart_does_not_stop_the_others(spark, odd, tmp_path):
    root = str(tmp_path / "raw")
    for t in RAW_TABLES:
        df = read_table(spark, odd, t)
        if t == "raw_orders":
            # Made up for the test: a date column delivered as text with one unparseable value.
            df = df.withColumn(
                "o_orderdate",
                F.when(F.col("o_orderkey") == 1, F.lit("garbage")).otherwise(F.col("o_orderdate").cast("string")),
            )
        df.write.parquet(table_path(root, t))
    with pytest.raises(MartRefreshError) as err:
        refresh_marts(spark, root, database="test_partial")
    assert list(err.value.failures) == ["orders"]
    published = {t.name for t in spark.catalog.listTables("test_partial")}
    assert published == set(MART_NAMES) - {"orders"}


def test_refresh_twice_gives_the_same_tables(spark, odd):
    first = {r.mart: r.row_count for r in refresh_marts(spark, odd, database="test_twice").collect()}
    snapshot = {n: canonical(spark.table(f"test_twice.{n}").collect()) for n in MART_NAMES}
    second = {r.mart: r.row_count for r in refresh_marts(spark, odd, database="test_twice").collect()}
    assert first == second
    for n in MART_NAMES:
        assert canonical(spark.table(f"test_twice.{n}").collect()) == snapshot[n]


def test_refresh_takes_file_counts_per_mart(spark, sf001):
    refresh_marts(spark, sf001, database="test_files", max_files={"lineitems": 2, "suppliers": 1})
    for name, most in (("lineitems", 2), ("suppliers", 1), ("orders", 4)):
        files = spark.table(f"test_files.{name}").inputFiles()
        assert 1 <= len(files) <= most


def test_empty_report_publishes_an_empty_typed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS test_empty")
    empty = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in SUPPLIERS.columns))
    table = publish_report(spark, empty, SUPPLIERS, "test_empty.suppliers", str(tmp_path / "suppliers"))
    assert table.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in table.schema.fields] == list(SUPPLIERS.columns)


def test_concurrent_and_sequential_refresh_agree(spark, odd):
    refresh_marts(spark, odd, database="test_serial", parallelism=1)
    refresh_marts(spark, odd, database="test_parallel")
    for name in MART_NAMES:
        serial = canonical(spark.table(f"test_serial.{name}").collect())
        assert canonical(spark.table(f"test_parallel.{name}").collect()) == serial


def test_upper_case_raw_columns_give_the_same_marts(spark, odd, tmp_path):
    root = str(tmp_path / "raw")
    for t in RAW_TABLES:
        df = read_table(spark, odd, t)
        df.select(*[F.col(c).alias(c.upper()) for c in df.columns]).write.parquet(table_path(root, t))
    assert all(r.ok for r in input_checks(spark, root).collect())
    refresh_marts(spark, odd, database="test_lower")
    refresh_marts(spark, root, database="test_upper")
    for name in MART_NAMES:
        upper = spark.table(f"test_upper.{name}")
        assert upper.columns == REPORTS[name].column_names
        assert canonical(upper.collect()) == canonical(spark.table(f"test_lower.{name}").collect())


def test_every_raw_column_has_a_type(spark, odd):
    rows = raw_column_types(spark, odd).collect()
    assert len(rows) == 63
    assert {r.data_type for r in rows} == {"bigint", "int", "double", "string", "date", "timestamp_ntz"}


def test_mart_columns_count_their_values(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "k bigint, s string")
    assert [tuple(r) for r in mart_columns({"m": df}).collect()] == [("m", 1, "k", "bigint", 2), ("m", 2, "s", "string", 1)]
