"""The current layer: the raw tables without repeated deliveries and outdated order versions.

Rows that are equal in every column are one delivery that arrived several times. Orders also
arrive again with corrections, under a later load time, which outdates the earlier versions.
Nothing else is cleaned. Every dropped row is set aside with its reason, so the raw table is
always the current one and the dropped rows together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.sources.lake import (
    RAW_TABLES,
    concurrently,
    output_root,
    overwrite_parquet,
    read_tables,
    refuse_overlap,
    table_path,
)

REPEAT, OUTDATED = "repeat", "outdated"
# Tables whose rows are versions: the key, and when a version was loaded.
VERSIONED = {"raw_orders": ("o_orderkey", "o_loaded_at")}
COPIES_AT_ONCE = 10_000


def distinct_rows(rows: DataFrame, version: tuple[str, str] | None = None) -> DataFrame:
    """Each different row once, with ``_copies`` and whether a later version makes it ``_outdated``.

    Copies are combined on each task before the shuffle, and NULL equals NULL. ``version`` names
    the key and the load time of a table that holds versions.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    if not version:
        return counted.withColumn("_outdated", F.lit(False))
    key, loaded_at = version
    latest = rows.groupBy(F.col(key).alias("_key")).agg(F.max(loaded_at).alias("_latest"))
    joined = counted.join(latest, F.col(key) == F.col("_key"), "left")
    return joined.withColumn("_outdated", F.coalesce(F.col(loaded_at) < F.col("_latest"), F.lit(False))).drop("_key", "_latest")


def dropped_rows(found: DataFrame) -> DataFrame:
    """The rows of :func:`distinct_rows` that the current table lacks, each as often as it was dropped, with ``reason``."""
    columns = [c for c in found.columns if c not in ("_copies", "_outdated")]
    # A row with very many copies is multiplied in portions, which the shuffle spreads over the tasks.
    portions = F.sequence(F.lit(1).cast("long"), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE).cast("long"))
    repeats = (
        found.where("_copies > 1")
        .select(*columns, "_copies", F.explode(portions).alias("_from"))
        .repartition(F.xxhash64(*columns), F.col("_from"))
        .withColumn("_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + COPIES_AT_ONCE, F.col("_copies")) - 1)))
        .select(*columns, F.lit(REPEAT).alias("reason"))
    )
    return repeats.unionByName(found.where("_outdated").select(*columns, F.lit(OUTDATED).alias("reason")))


def build_current_layer(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Write the current tables and the dropped rows; return how many rows went where, per table.

    Current tables go to ``<target>/current``, with the names and columns of the raw ones, and
    dropped rows to ``<target>/dropped``; ``target`` is ``<output root>/layers`` by default.
    Both replace what an earlier run left. A target that touches the raw tables is refused.
    ``rows_kept`` and the dropped rows are counted on what was written.
    """
    target = (target or f"{output_root(spark)}/layers").rstrip("/")
    for layer in ("current", "dropped"):
        refuse_overlap(spark, raw_root, f"{target}/{layer}")
    raw = read_tables(spark, raw_root, RAW_TABLES)

    def build(table: str) -> DataFrame:
        rows = raw[table]
        found = distinct_rows(rows, VERSIONED.get(table))
        current = overwrite_parquet(found.where("not _outdated").select(*rows.columns), table_path(f"{target}/current", table))
        dropped = overwrite_parquet(dropped_rows(found), table_path(f"{target}/dropped", table))
        # What became of each row, told apart by its reason.
        fates = rows.select(F.lit("read").alias("fate")).union(dropped.select("reason")).union(current.select(F.lit("kept")))
        count = lambda fate: F.count_if(F.col("fate") == fate)
        return fates.agg(
            count("read").alias("rows_read"),
            count(REPEAT).alias("repeats_dropped"),
            count(OUTDATED).alias("outdated_dropped"),
            count("kept").alias("rows_kept"),
        ).select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, concurrently(build, RAW_TABLES))


CURRENT_LAYER_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS rows_read,
       (SELECT count(*) FROM {table}) - count(*) AS repeats_dropped,
       count(*) FILTER (outdated) AS outdated_dropped,
       count(*) FILTER (NOT outdated) AS rows_kept
FROM (SELECT {
        "o_loaded_at < max(o_loaded_at) OVER (PARTITION BY o_orderkey)" if table in VERSIONED else "false"
    } AS outdated FROM (SELECT DISTINCT * FROM {table}))"""
    for table in RAW_TABLES
)
