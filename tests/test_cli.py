"""The command line, run inside the test session."""

from __future__ import annotations

import contextlib
import io

import pytest

from lakemarts.cli import catalog_lasts, run


def test_refresh_command_publishes_the_marts(spark, odd):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert run(spark, ["refresh", odd, "--database", "cli_marts", "--max-files", "lineitems=2"]) == 0
    assert {t.name for t in spark.catalog.listTables("cli_marts")} == {
        "customers",
        "lineitems",
        "orders",
        "parts",
        "suppliers",
    }
    assert "lineitems" in out.getvalue()
    assert len(spark.table("cli_marts.lineitems").inputFiles()) <= 2


def test_check_and_land_commands(spark, odd, tmp_path):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert run(spark, ["check", odd]) == 0
        assert run(spark, ["land", odd, "--raw-dir", str(tmp_path / "raw")]) == 0
    spark.conf.unset("lakemarts.raw.dir")
    assert "raw_lineitem" in out.getvalue()
    assert (tmp_path / "raw" / "raw_orders.parquet").is_dir()


def test_bad_file_counts_are_rejected(spark, odd):
    with pytest.raises(SystemExit):
        run(spark, ["refresh", odd, "--max-files", "lineitems"])


def test_an_in_memory_catalog_does_not_last(spark):
    assert not catalog_lasts(spark)
