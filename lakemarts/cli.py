"""Command line for scheduled runs.

    python -m lakemarts refresh RAW_ROOT [--database NAME] [--max-files lineitems=2000 ...]
    python -m lakemarts update RAW_ROOT --since "2025-01-01 00:00:00" [--database NAME] [--max-files FILES]
    python -m lakemarts land SOURCE_ROOT [--raw-dir RAW_ROOT]
    python -m lakemarts check RAW_ROOT

``spark-submit lakemarts/cli.py ...`` runs the same commands on a cluster; the session comes
from the submit configuration (master, executors, ``spark.hadoop.fs.*`` credentials,
``lakemarts.*`` settings). Each command prints its result table and exits non-zero on
failure.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakemarts.plans.lake_jobs import land_raw_layer
from lakemarts.plans.marts import input_checks, refresh_marts, update_lineitems_mart
from lakemarts.sources.lake import RAW_LAYER_CONF


def _file_count(item: str) -> tuple[str, int]:
    name, _, value = item.partition("=")
    if not name or not value.isdigit():
        raise argparse.ArgumentTypeError(f"expected MART=FILES, got {item!r}")
    return name, int(value)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakemarts", description="Build and publish the reporting marts.")
    sub = p.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild and publish all five marts")
    refresh.add_argument("raw_root", help="lake root holding the raw_* tables")
    refresh.add_argument("--database", default=None, help="catalog database of the marts")
    refresh.add_argument(
        "--max-files", nargs="*", type=_file_count, default=[], metavar="MART=FILES", help="files per mart"
    )
    update = sub.add_parser("update", help="bring the lineitems mart up to date with newly loaded lines")
    update.add_argument("raw_root", help="lake root holding the raw_* tables")
    update.add_argument("--since", required=True, help="load time of the earliest new line")
    update.add_argument("--database", default=None, help="catalog database of the marts")
    update.add_argument("--max-files", type=int, default=4, help="files of the mart")
    land = sub.add_parser("land", help="copy the eight raw tables into the raw layer")
    land.add_argument("source_root", help="where the raw tables are delivered")
    land.add_argument("--raw-dir", default=None, help="raw layer root (else lakemarts.raw.dir)")
    check = sub.add_parser("check", help="check the raw tables carry every column the marts read")
    check.add_argument("raw_root", help="lake root holding the raw_* tables")
    return p


def run(spark: SparkSession, argv: Sequence[str]) -> int:
    """Run one command in ``spark``; returns the process exit status."""
    args = parser().parse_args(argv)
    if args.command == "refresh":
        files = dict(args.max_files)
        result = refresh_marts(spark, args.raw_root, database=args.database, max_files=files or 4)
    elif args.command == "update":
        result = update_lineitems_mart(spark, args.raw_root, args.since, args.database, args.max_files)
    elif args.command == "land":
        if args.raw_dir:
            spark.conf.set(RAW_LAYER_CONF, args.raw_dir)
        result = land_raw_layer(spark, args.source_root)
    else:
        result = input_checks(spark, args.raw_root)
    result.show(100, truncate=False)
    return 0


def catalog_lasts(spark: SparkSession) -> bool:
    """Whether table names outlast the session: Spark's own in-memory catalog forgets them."""
    own = spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory"
    return not own or spark.conf.get("spark.sql.catalog.spark_catalog", "builtin") != "builtin"


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    argv = sys.argv[1:] if argv is None else argv
    command = parser().parse_args(argv).command
    spark = SparkSession.builder.appName("lakemarts").getOrCreate()
    try:
        if command in ("refresh", "update") and not catalog_lasts(spark):
            print(
                "The session's catalog is in memory, so the marts' names would be gone when this command ends. "
                "Configure a lasting one, such as spark.sql.catalogImplementation=hive.",
                file=sys.stderr,
            )
            return 2
        return run(spark, argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
