"""Session settings that decide where jobs write and which catalog database they use."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from lakemarts.plans.lake_jobs import raw_layer
from lakemarts.plans.marts import mart_database, mart_location
from lakemarts.sources import lake
from lakemarts.sources.lake import checkpoint_dir, output_root, table_path, unshared


def test_output_root_defaults_under_the_warehouse(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    assert output_root(spark) == f"{warehouse}/lakemarts"
    assert raw_layer(spark) == f"{warehouse}/lakemarts/raw"


def test_settings_move_output_database_and_raw_layer(spark, tmp_path):
    spark.conf.set("lakemarts.output.dir", str(tmp_path / "out") + "/")
    spark.conf.set("lakemarts.mart.database", "elsewhere")
    spark.conf.set("lakemarts.raw.dir", str(tmp_path / "raw"))
    try:
        assert output_root(spark) == str(tmp_path / "out")
        assert mart_database(spark) == "elsewhere"
        assert mart_location(spark, "parts") == f"{tmp_path}/out/marts/elsewhere/parts"
        assert mart_location(spark, "parts", "other") == f"{tmp_path}/out/marts/other/parts"
        assert raw_layer(spark) == str(tmp_path / "raw")
    finally:
        for key in ("lakemarts.output.dir", "lakemarts.mart.database", "lakemarts.raw.dir"):
            spark.conf.unset(key)


def test_a_cluster_does_not_write_to_the_folder_it_started_in():
    assert unshared("yarn", "file:/home/user/spark-warehouse")
    assert not unshared("local[4]", "file:/home/user/spark-warehouse")
    assert not unshared("yarn", "hdfs://lake/spark-warehouse")
    assert not unshared("yarn", "file:/shared/warehouse")


def test_a_cluster_writes_to_the_folder_it_started_in_only_if_tasks_see_it(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    warehouse = f"file:{tmp_path}/spark-warehouse"
    session = SimpleNamespace(conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=spark.sparkContext)
    assert output_root(session) == f"{warehouse}/lakemarts"
    assert list((tmp_path / "spark-warehouse").iterdir()) == []
    monkeypatch.setattr(lake, "tasks_see", lambda *_: False)
    with pytest.raises(ValueError, match="do not share"):
        output_root(session)


def test_checkpoint_folder_is_kept_when_set(spark):
    before = spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir(spark) == before


def test_table_paths_use_one_folder_per_table():
    assert table_path("s3a://lake/raw/", "raw_orders") == "s3a://lake/raw/raw_orders.parquet"
