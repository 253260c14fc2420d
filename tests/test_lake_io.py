"""Reads, writes, copies and previews against scratch folders."""

from __future__ import annotations

import contextlib
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_compare import canonical
from lakemarts.sources.lake import (
    RAW_TABLES,
    OverlapError,
    concurrently,
    copy_table,
    land_tables,
    limit_rows,
    overwrite_parquet,
    preview,
    read_table,
    sample_copy,
    table_path,
    write_sorted,
)


def part_files(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_overwrite_replaces_an_earlier_run(spark, sf001, tmp_path):
    target = str(tmp_path / "orders_copy")
    spark.range(50).withColumn("junk", F.lit("x")).write.parquet(target)
    orders = read_table(spark, sf001, "raw_orders")
    back = overwrite_parquet(orders, target)
    assert back.schema == orders.schema
    assert canonical(back.collect()) == canonical(orders.collect())


def test_write_sorted_bounds_files_and_sorts_each(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "raw_lineitem")
    for max_files, split in ((4, False), (4, True), (2, True), (1, False)):
        target = str(tmp_path / f"sorted_{max_files}_{split}")
        back = write_sorted(lines, target, ["l_orderkey"], max_files, split_ties=split)
        assert back.count() == lines.count()
        files = part_files(target)
        assert 1 <= len(files) <= max_files
        previous_max = None
        for f in files:
            keys = pq.read_table(os.path.join(target, f), columns=["l_orderkey"]).column(0).to_pylist()
            assert keys == sorted(keys)
            if previous_max is not None:
                assert keys[0] >= previous_max
            previous_max = keys[-1]


def test_split_ties_spreads_a_hot_key_over_files(spark, tmp_path):
    # Made-up rows: key 1 holds 90% of them.
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(1)).alias("k"), F.col("id").alias("v")
    )
    target = str(tmp_path / "hot")
    write_sorted(rows, target, ["k"], 4, split_ties=True)
    sizes = [pq.read_metadata(os.path.join(target, f)).num_rows for f in part_files(target)]
    assert len(sizes) == 4
    assert max(sizes) < 0.5 * sum(sizes)


def test_sample_copy_keeps_at_most_the_limit_from_the_input(spark, tmp_path):
    source = str(tmp_path / "src")
    spark.range(150).withColumn("name", F.concat(F.lit("r"), F.col("id").cast("string"))).write.parquet(source)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        back = sample_copy(spark, source, str(tmp_path / "dst"), 100)
    got = [tuple(r) for r in back.collect()]
    assert len(got) == 100 and len(set(got)) == 100
    assert set(got) <= {(i, f"r{i}") for i in range(150)}
    assert "r" in out.getvalue()


def test_preview_returns_exactly_the_rows_shown(spark, sf001):
    nation = read_table(spark, sf001, "raw_nation")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        shown = preview(nation, 20)
    got = shown.collect()
    assert len(got) == 20 and len({r.n_nationkey for r in got}) == 20
    assert set(map(tuple, got)) <= set(map(tuple, nation.collect()))
    for r in got:
        assert r.n_name in out.getvalue()


def test_limit_rows_takes_rows_of_the_input(spark, sf001):
    orders = read_table(spark, sf001, "raw_orders")
    got = limit_rows(orders, 100).collect()
    assert len(got) == 100
    all_rows = canonical(orders.collect())
    for r in canonical(got):
        assert r in all_rows


def test_copy_between_uris_leaves_the_source(spark, sf001, tmp_path):
    source = table_path(sf001, "raw_customer")
    before = os.path.getmtime(source)
    back = copy_table(spark, "file://" + source, "file://" + str(tmp_path / "copy"))
    assert canonical(back.collect()) == canonical(spark.read.parquet(source).collect())
    assert os.path.getmtime(source) == before


def test_land_tables_copies_every_raw_table(spark, odd, tmp_path):
    raw = str(tmp_path / "raw")
    before = {t: os.path.getmtime(table_path(odd, t)) for t in RAW_TABLES}
    counts = {r.table_name: r.row_count for r in land_tables(spark, odd, raw).collect()}
    assert {t: os.path.getmtime(table_path(odd, t)) for t in RAW_TABLES} == before
    assert set(counts) == set(RAW_TABLES)
    for t in RAW_TABLES:
        src = read_table(spark, odd, t)
        assert counts[t] == src.count()
        landed = read_table(spark, raw, t)
        assert landed.schema == src.schema
    again = {r.table_name: r.row_count for r in land_tables(spark, odd, raw).collect()}
    assert again == counts


def test_copies_never_touch_their_source(spark, odd, tmp_path):
    root = str(tmp_path / "lake")
    for t in RAW_TABLES:
        read_table(spark, odd, t).write.parquet(table_path(root, t))
    table = table_path(root, "raw_region")
    before = {t: part_files(table_path(root, t)) for t in RAW_TABLES}
    for target in (table, f"file:{table}/", f"{table}/inside", root):
        with pytest.raises(OverlapError):
            copy_table(spark, table, target)
        with pytest.raises(OverlapError):
            sample_copy(spark, table, target)
    with pytest.raises(OverlapError):
        land_tables(spark, root, root + "/")
    assert {t: part_files(table_path(root, t)) for t in RAW_TABLES} == before


def test_threads_keep_the_job_group(spark):
    spark.sparkContext.setJobGroup("together", "jobs of one caller")
    try:
        assert concurrently(lambda n: spark.range(n).count(), [3, 5]) == [3, 5]
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("together")) >= 2
    finally:
        spark.sparkContext._jsc.sc().clearJobGroup()
