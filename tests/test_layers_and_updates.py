"""The current layer, incremental updates of the lineitems mart, and what the marts' footers say."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakemarts.cli import run
from lakemarts.plans import current_layer
from lakemarts.plans.current_layer import build_current_layer, distinct_rows, dropped_rows
from lakemarts.plans.marts import build_mart, load_raw, mart_files, publish_mart
from lakemarts.sources.footers import NoStatisticsError, file_range
from lakemarts.sources.lake import RAW_TABLES, OverlapError, read_table
from table_compare import canonical

SINCE = "2025-01-01 00:00:00"


def test_current_and_dropped_rows_are_the_raw_table(spark, odd, tmp_path):
    counts = {r.table_name: r for r in build_current_layer(spark, odd, str(tmp_path / "first")).collect()}
    for table in RAW_TABLES:
        raw = read_table(spark, odd, table)
        current = read_table(spark, str(tmp_path / "first/current"), table)
        dropped = read_table(spark, str(tmp_path / "first/dropped"), table)
        assert current.dtypes == raw.dtypes
        assert canonical(current.collect() + dropped.drop("reason").collect()) == canonical(raw.collect())
        assert counts[table].rows_read == raw.count()
    orders = read_table(spark, str(tmp_path / "first/current"), "raw_orders")
    assert orders.count() == orders.select("o_orderkey").distinct().count()

    again = build_current_layer(spark, str(tmp_path / "first/current"), str(tmp_path / "second")).collect()
    assert all(r.repeats_dropped == r.outdated_dropped == 0 for r in again)
    with pytest.raises(OverlapError):
        build_current_layer(spark, str(tmp_path / "first/current"), str(tmp_path / "first"))


def test_many_copies_are_dropped_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(current_layer, "COPIES_AT_ONCE", 7)
    rows = spark.createDataFrame([(1, None)] * 30 + [(2, "x")] * 8 + [(3, "y")], "k long, v string")
    dropped = dropped_rows(distinct_rows(rows)).groupBy("k", "reason").count().collect()
    assert {(r.k, r.reason, r["count"]) for r in dropped} == {(1, "repeat", 29), (2, "repeat", 7)}


def test_update_equals_a_full_build(spark, odd, capsys):
    raw = load_raw(spark, odd, ["raw_lineitem"])
    earlier = {"raw_lineitem": raw["raw_lineitem"].where(F.col("l_loaded_at") < F.lit(SINCE).cast("timestamp_ntz"))}
    full = canonical(build_mart(raw, "lineitems").collect())
    publish_mart(spark, odd, "lineitems", database="updated", raw=earlier)
    assert canonical(spark.table("updated.lineitems").collect()) != full
    for _ in range(2):
        assert run(spark, ["update", odd, "--since", SINCE, "--database", "updated", "--max-files", "3"]) == 0
        assert canonical(spark.table("updated.lineitems").collect()) == full
    assert "l_orderkey" in capsys.readouterr().out


def test_footers_tell_the_marts_key_ranges(spark, odd):
    for mart, key in (("customers", "n_name"), ("lineitems", "l_orderkey")):
        publish_mart(spark, odd, mart, database="layout", max_files=3)
        files = mart_files(spark, "layout", [mart]).orderBy("file_number").collect()
        by_file = spark.table(f"layout.{mart}").groupBy(F.input_file_name().alias("file")).agg(
            F.count("*").alias("n"), F.count_if(F.col(key).isNull()), F.min(key), F.max(key)
        )
        expected = sorted((tuple(r)[1:] for r in by_file.collect()), key=lambda r: (r[2] is not None, r[2]))
        assert [(f.row_count, f.null_keys, f.min_key, f.max_key) for f in files] == [
            (n, nulls, *(None if v is None else str(v) for v in (a, b))) for n, nulls, a, b in expected
        ]
        assert {f.file_count for f in files} == {len(files)} and len(files) <= 3


def test_a_footer_without_a_range_is_refused(spark, tmp_path):
    spark.createDataFrame([("x" * 10_000,)], "name string").coalesce(1).write.parquet(str(tmp_path / "long"))
    (path,) = spark.read.parquet(str(tmp_path / "long")).inputFiles()
    with pytest.raises(NoStatisticsError):
        file_range(spark, path, "name")
