"""Reading and writing the lake.

The lake keeps one Parquet folder per table, ``<root>/<table>.parquet``; a root may be any
URI the cluster's file systems understand (``file:``, ``hdfs:``, ``s3a:``, ...). Object
store endpoints and credentials belong in the session configuration
(``spark.hadoop.fs.s3a.*``), never in a job.

Writes replace the target folder's contents (``mode("overwrite")``) so a rerun leaves no
rows of an earlier run. Every function that writes returns the rows read back from the
target, which is what a later reader will see.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings read by the jobs. When unset, output goes under the session's
# warehouse folder, the cluster's shared table storage.
OUTPUT_DIR_CONF = "lakemarts.output.dir"
RAW_LAYER_CONF = "lakemarts.raw.dir"

RAW_TABLES = (
    "raw_region",
    "raw_nation",
    "raw_supplier",
    "raw_part",
    "raw_partsupp",
    "raw_customer",
    "raw_orders",
    "raw_lineitem",
)


T = TypeVar("T")
R = TypeVar("R")


def concurrently(function: Callable[[T], R], items: Iterable[T], workers: int | None = None) -> list[R]:
    """``function`` of every item, in threads whose Spark jobs belong to the caller's job group."""
    items, session = list(items), SparkSession.active()
    with ThreadPoolExecutor(max_workers=workers or max(1, len(items))) as pool:
        # Wrapped once per item, as each thread needs its own copy of the job's properties.
        return [f.result() for f in [pool.submit(inheritable_thread_target(session)(function), x) for x in items]]


def table_path(root: str, table: str) -> str:
    """Location of ``table`` under a lake root."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The whole table with the schema its Parquet files carry; nothing is cast or filtered."""
    return spark.read.parquet(table_path(root, table))


def read_tables(spark: SparkSession, root: str, tables: Sequence[str]) -> dict[str, DataFrame]:
    """The tables as DataFrames; their footers are read concurrently (one small job each)."""
    tables = list(tables)
    return dict(zip(tables, concurrently(lambda t: read_table(spark, root, t), tables)))


def resolved(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and without a trailing slash, so that equal places compare equal."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    place = files.resolvePath(hadoop) if files.exists(hadoop) else files.makeQualified(hadoop)
    return place.toString().rstrip("/")


class OverlapError(ValueError):
    """Raised when a copy's target equals, contains or lies inside its source."""


def refuse_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise :class:`OverlapError` if writing ``target`` would touch ``source``."""
    a, b = resolved(spark, source) + "/", resolved(spark, target) + "/"
    if a.startswith(b) or b.startswith(a):
        raise OverlapError(f"the target {target} overlaps the source {source}")


def unshared(master: str, warehouse: str) -> bool:
    """Whether ``warehouse`` is the folder Spark makes where it starts, on a cluster, which may not see it."""
    is_local_file = "://" not in warehouse and warehouse.startswith(("/", "file:")) or warehouse.startswith("file:")
    return not master.startswith("local") and is_local_file and warehouse.endswith("/spark-warehouse")


@cache
def tasks_see(sc: SparkContext, folder: str) -> bool:
    """Whether all tasks of a small job find a file that the driver has just made in the local ``folder``."""
    os.makedirs(folder, exist_ok=True)
    with tempfile.NamedTemporaryFile(prefix=".shared-", dir=folder) as made:
        name, tasks = made.name, sc.defaultParallelism
        return all(sc.parallelize(range(tasks), tasks).map(lambda _: os.path.exists(name)).collect())


def output_root(spark: SparkSession) -> str:
    """Folder for the jobs' output: ``lakemarts.output.dir``, else ``<warehouse>/lakemarts``."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        warehouse, sc = spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), spark.sparkContext
        if unshared(sc.master, warehouse) and not tasks_see(sc, warehouse.removeprefix("file:").removeprefix("//")):
            raise ValueError(f"executors do not share {warehouse}: set {OUTPUT_DIR_CONF} or spark.sql.warehouse.dir")
        root = f"{warehouse}/lakemarts"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set under :func:`output_root` only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{output_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, replacing its contents; return the rows read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_sorted(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    max_files: int = 4,
    split_ties: bool = False,
) -> DataFrame:
    """Write ``df`` sorted by ``order_by`` into at most ``max_files`` Parquet files.

    Rows are range-partitioned on the sort keys, so file ``i`` holds keys no greater than
    file ``i + 1`` and each file is sorted. With ``split_ties``, rows of one key may be
    spread over neighbouring files (ordered by a hash of the whole row), so a key holding
    a large share of the rows does not fill one file alone. Returns the rows read back.
    """
    keys = [F.col(c) for c in order_by]
    if split_ties:
        keys.append(F.xxhash64(*[F.col(c) for c in df.columns]))
    ranged = df.repartitionByRange(max_files, *keys).sortWithinPartitions(*order_by)
    return overwrite_parquet(ranged, path)


# The one partition of a folder written by :func:`replace_sorted`.
CURRENT = "state=current"


def replace_sorted(df: DataFrame, folder: str, order_by: Sequence[str], max_files: int = 4) -> str:
    """Write ``df`` as :func:`write_sorted` does, and replace the earlier rows only when all is written.

    The rows are the one partition of ``folder``. Spark writes a partition aside and puts it in the
    place of the old one when the job is committed, so a failed write changes nothing, no older files
    are left, and ``df`` may read the rows that it replaces. Returns the partition's folder.
    """
    name, value = CURRENT.split("=")
    ranged = df.withColumn(name, F.lit(value)).repartitionByRange(max_files, *order_by).sortWithinPartitions(name, *order_by)
    ranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(name).parquet(folder)
    return f"{folder}/{CURRENT}"


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def copy_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the Parquet table at URI ``source`` to URI ``target``; return the target's rows.

    Raises :class:`OverlapError`, with nothing written, if the target would touch the source.
    """
    refuse_overlap(spark, source, target)
    return overwrite_parquet(spark.read.parquet(source), target)


def land_tables(
    spark: SparkSession, source_root: str, raw_root: str, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Copy each table unchanged from ``source_root`` to the raw layer at ``raw_root``.

    The copies are independent and run as concurrent Spark jobs; any failure is raised
    after all have finished. Returns one row per table, ``table_name`` and ``row_count``,
    counted on what was written; the count runs as one Spark job over all landed folders.
    """

    places = {t: (table_path(source_root, t), table_path(raw_root, t)) for t in tables}
    for source, target in places.values():
        refuse_overlap(spark, source, target)
    landed = concurrently(lambda t: copy_table(spark, *places[t]), tables)
    counts = [
        df.groupBy().count().select(F.lit(t).alias("table_name"), F.col("count").alias("row_count"))
        for t, df in zip(tables, landed)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def limit_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """At most ``n`` arbitrary rows of ``df``, unchanged."""
    return df.limit(n)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Print up to ``n`` rows and return exactly the rows printed.

    The rows are checkpointed to the session's checkpoint folder first, so the returned
    DataFrame cannot re-pick different rows after an executor loss.
    """
    checkpoint_dir(df.sparkSession)
    shown = df.limit(n).checkpoint(eager=True)
    shown.show(n, truncate=False)
    return shown


def sample_copy(spark: SparkSession, source: str, target: str, n: int = 100, preview_rows: int = 20) -> DataFrame:
    """Copy at most ``n`` rows of the table at ``source`` to ``target`` and show them.

    The preview is read from the target after the write, so it shows what was written. Raises
    :class:`OverlapError`, with nothing written, if the target would touch the source.
    """
    refuse_overlap(spark, source, target)
    written = overwrite_parquet(spark.read.parquet(source).limit(n), target)
    written.show(preview_rows, truncate=False)
    return written
