"""The current version of every order, kept up to date while files with new and corrected orders arrive.

The files are read as a stream, so each is read once, also after a restart. The table lies in one
folder per range of order keys, and a batch writes only the ranges again of which it has orders:
new orders have new keys, so most of the table is left alone. Of an order's old and new version the
one loaded last stays. Taking in a batch twice changes nothing, and a range's files are replaced only
when the new ones are complete, so the job can be stopped anywhere and started again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.sources.catalog import quote
from lakemarts.sources.lake import output_root, path_exists, table_path

KEYS_PER_FOLDER = 10_000_000
TABLE = "current_orders"


def latest(orders: DataFrame) -> DataFrame:
    """One row per ``o_orderkey``, the one loaded last."""
    return orders.groupBy("o_orderkey").agg(F.max_by(F.struct(*orders.columns), "o_loaded_at").alias("_latest")).select("_latest.*")


def merge(batch: DataFrame, folder: str, keys_per_folder: int = KEYS_PER_FOLDER) -> None:
    """Bring the table in ``folder`` up to date with the orders of ``batch``."""
    spark, columns = batch.sparkSession, batch.columns
    key_range = F.expr(f"floor(o_orderkey / {keys_per_folder})").cast("bigint")
    arrived = batch.withColumn("key_range", key_range)
    if path_exists(spark, folder):
        touched = [r[0] for r in arrived.select("key_range").distinct().collect()]
        earlier = spark.read.schema(arrived.schema).parquet(folder).where(F.col("key_range").isin(touched))
        arrived = arrived.unionByName(earlier)
    merged = latest(arrived).select(*columns, "key_range").repartition("key_range", F.pmod(F.xxhash64("o_orderkey"), F.lit(8)))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("key_range").parquet(folder)


def publish(spark: SparkSession, folder: str, orders: DataFrame, table: str) -> DataFrame:
    """Make the orders in ``folder`` readable as ``table``, which lists the folder anew whenever it is read."""
    fields = [(quote(f.name), f.dataType.simpleString()) for f in orders.schema.fields]
    if path_exists(spark, folder):
        rows = f"SELECT {', '.join(name for name, _ in fields)} FROM parquet.`{folder}`"
    else:
        rows = f"SELECT {', '.join(f'CAST(NULL AS {kind}) AS {name}' for name, kind in fields)} WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {quote(table)} AS {rows}")
    return spark.table(table)


def follow_orders(
    spark: SparkSession,
    source: str,
    table: str = TABLE,
    files_at_once: int | None = None,
    keys_per_folder: int = KEYS_PER_FOLDER,
) -> DataFrame:
    """Take in the order files at ``source`` that have arrived since the last run, and return ``table``.

    ``table`` can be read between batches, of ``files_at_once`` files each if given. What has been taken in
    is kept with the table's files under the output folder, for each source on its own.
    """
    place = f"{output_root(spark)}/{table}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    folder = f"{place}/orders"
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema)
    if files_at_once:
        stream = stream.option("maxFilesPerTrigger", files_at_once)
    # As a pattern that matches only the source itself, it may be a single file as well as a folder.
    name = source.rstrip("/")
    orders = stream.parquet(f"{name[:-1]}[{name[-1]}]")

    def take_in(batch: DataFrame, _: int) -> None:
        merge(batch, folder, keys_per_folder)
        publish(batch.sparkSession, folder, orders, table)

    query = orders.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{place}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return publish(spark, folder, orders, table)


def stream_current_orders(spark: SparkSession, lake: str) -> DataFrame:
    """The current orders of the lake, up to date with all files of ``raw_orders``."""
    return follow_orders(spark, table_path(lake, "raw_orders"))
