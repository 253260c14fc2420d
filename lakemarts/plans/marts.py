"""Building the five marts from the raw layer and publishing them as catalog tables.

Publishing one mart:

1. check that the raw tables carry every column the report reads (schema only);
2. build the report and cast it to the mart's declared columns;
3. write it as Parquet, range-partitioned and sorted in output order into at most
   ``max_files`` files, which take the place of the earlier ones when all are complete;
4. only then drop any earlier definition of the table and register it again over the new
   files, with the declared columns.

A failure in steps 1 to 3 leaves the earlier rows as they were, and afterwards a mart has no files
but its current ones. Queries that are reading the old files at that moment fail and have to be
run again.

A refresh publishes all five. They are independent: each is attempted even when another
fails, and the refresh then raises naming every failed mart. Every step replaces what an
earlier run left, so rerunning a refresh that stopped part way (during a write or between
marts) ends in the same state as one clean run.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.plans.reports import REPORTS, ReportSpec, conform
from lakemarts.sources.catalog import ensure_database, quote, register_parquet_table
from lakemarts.sources.footers import file_range
from lakemarts.sources.inputs import check_columns, column_check_table
from lakemarts.sources.lake import CURRENT, RAW_TABLES, concurrently, output_root, path_exists, read_tables, replace_sorted

log = logging.getLogger(__name__)

MART_DATABASE_CONF = "lakemarts.mart.database"
MART_NAMES = ("customers", "lineitems", "orders", "parts", "suppliers")


class MartRefreshError(RuntimeError):
    """Raised after a refresh in which some marts failed; names them."""

    def __init__(self, failures: dict[str, BaseException]):
        self.failures = failures
        detail = "; ".join(f"{name}: {type(e).__name__}: {e}" for name, e in failures.items())
        super().__init__(f"marts failed: {', '.join(failures)} ({detail})")


def raw_table(logical: str) -> str:
    """Name of a report input in the raw layer."""
    return f"raw_{logical}"


def mart_database(spark: SparkSession) -> str:
    """Database of the marts: ``lakemarts.mart.database``, else the session's current one."""
    return spark.conf.get(MART_DATABASE_CONF, None) or spark.catalog.currentDatabase()


def mart_location(spark: SparkSession, name: str, database: str | None = None) -> str:
    """Folder of mart ``name`` of ``database``: ``<output root>/marts/<database>/<name>``."""
    return f"{output_root(spark)}/marts/{database or mart_database(spark)}/{name}"


def required_raw_columns(specs: Iterable[ReportSpec]) -> dict[str, tuple[tuple[str, str], ...]]:
    """Columns the given reports read, per raw table, in raw-layer order, each once."""
    wanted: dict[str, list[tuple[str, str]]] = {}
    for spec in specs:
        for logical, cols in spec.reads.items():
            have = wanted.setdefault(raw_table(logical), [])
            for col in cols:
                if col[0] not in [c for c, _ in have]:
                    have.append(col)
    return {t: tuple(wanted[t]) for t in RAW_TABLES if t in wanted}


def load_raw(spark: SparkSession, raw_root: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """The raw tables at ``raw_root`` as DataFrames, their footers read concurrently."""
    return read_tables(spark, raw_root, list(tables))


def input_checks(
    spark: SparkSession, raw_root: str, names: Sequence[str] = MART_NAMES, fail: bool = True
) -> DataFrame:
    """One row per raw column the marts read: its type as stored and whether it is usable.

    With ``fail`` (the default), raises :class:`InputColumnsError` naming every missing or
    unusable column instead of returning rows with ``ok`` false.
    """
    required = required_raw_columns(REPORTS[n] for n in names)
    raw = load_raw(spark, raw_root, required)
    schemas = {t: df.schema for t, df in raw.items()}
    if fail:
        check_columns(schemas, required)
    return column_check_table(spark, schemas, required)


def require_inputs(raw: dict[str, DataFrame], names: Sequence[str] = MART_NAMES) -> None:
    """Raise, naming every missing or unusable column, unless ``raw`` serves the marts ``names``."""
    required = required_raw_columns(REPORTS[n] for n in names)
    check_columns({t: raw[t].schema for t in required}, required)


def build_mart(raw: dict[str, DataFrame], name: str) -> DataFrame:
    """The unsorted, typed report of mart ``name`` over the loaded raw tables ``raw``."""
    spec = REPORTS[name]
    require_inputs(raw, [name])
    return conform(spec.build(*[raw[raw_table(t)] for t in spec.inputs]), spec.columns)


def mart_inputs(name: str) -> list[str]:
    """Raw tables mart ``name`` reads."""
    return [raw_table(t) for t in REPORTS[name].inputs]


def publish_report(
    spark: SparkSession,
    report: DataFrame,
    spec: ReportSpec,
    table: str,
    location: str,
    max_files: int = 4,
) -> DataFrame:
    """Write ``report`` sorted to ``location`` in place of the earlier rows, then (re)register it as ``table``."""
    files = replace_sorted(conform(report, spec.columns), location, spec.order_by, max_files)
    return register_parquet_table(spark, table, files, spec.columns)


def publish_mart(
    spark: SparkSession,
    raw_root: str,
    name: str,
    database: str | None = None,
    location: str | None = None,
    max_files: int = 4,
    raw: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Build and publish mart ``name``; return the published table's rows in output order.

    ``raw`` may hold the raw tables already loaded (by :func:`load_raw`); otherwise the
    mart's inputs are read from ``raw_root``.
    """
    spec = REPORTS[name]
    database = database or mart_database(spark)
    ensure_database(spark, database)
    if raw is None:
        raw = load_raw(spark, raw_root, mart_inputs(name))
    report = build_mart(raw, name)
    published = publish_report(
        spark,
        report,
        spec,
        f"{database}.{name}",
        location or mart_location(spark, name, database),
        max_files,
    )
    return published.orderBy(*spec.order_by)


def update_lineitems_mart(
    spark: SparkSession, raw_root: str, since: str, database: str | None = None, max_files: int = 4
) -> DataFrame:
    """Bring the published ``lineitems`` mart up to date with the lines loaded at or after ``since``.

    Orders with such lines are summarised anew from all their lines, as medians cannot be
    continued from earlier ones; all other rows are taken over. The result is what a full build
    gives, is published like one, and running the update again changes nothing. Returns the
    published rows of the orders with new lines.
    """
    spec = REPORTS["lineitems"]
    database = database or mart_database(spark)
    table = f"{database}.lineitems"
    raw = load_raw(spark, raw_root, ["raw_lineitem"])
    lines = raw["raw_lineitem"]
    loaded = F.col("l_loaded_at") >= F.lit(since).cast(lines.schema["l_loaded_at"].dataType)
    changed = lines.where(loaded).select(F.col("l_orderkey").alias("_changed")).distinct()
    is_changed = F.col("l_orderkey").eqNullSafe(F.col("_changed"))
    anew = build_mart({"raw_lineitem": lines.join(changed, is_changed, "left_semi")}, "lineitems")
    others = spark.table(table).join(changed, is_changed, "left_anti")
    published = publish_report(spark, others.unionByName(anew), spec, table, mart_location(spark, "lineitems", database), max_files)
    return published.join(changed, is_changed, "left_semi").orderBy(*spec.order_by)


def mart_files(spark: SparkSession, database: str | None = None, names: Sequence[str] = MART_NAMES) -> DataFrame:
    """The data files of the published marts, with the rows and the range of the first sort column of each.

    One row per file: ``mart, file_number, file_count, row_count, null_keys, min_key, max_key``,
    numbered by ascending ``min_key``, NULL first. Everything comes from the files' footers, so
    sorted and bounded output can be checked without reading rows.
    """
    database = database or mart_database(spark)

    def layout(name: str) -> list[tuple]:
        key = REPORTS[name].order_by[0]
        files = [file_range(spark, path, key) for path in spark.table(f"{quote(database)}.{quote(name)}").inputFiles()]
        files.sort(key=lambda f: (f.least is not None, f.least))
        as_text = lambda v: None if v is None else str(v)
        return [(name, i, len(files), f.rows, f.nulls, as_text(f.least), as_text(f.greatest)) for i, f in enumerate(files, 1)]

    rows = [row for found in concurrently(layout, names) for row in found]
    return spark.createDataFrame(
        rows, "mart string, file_number int, file_count int, row_count long, null_keys long, min_key string, max_key string"
    )


def mart_row_counts(spark: SparkSession, database: str, names: Sequence[str]) -> DataFrame:
    """``mart, row_count`` of the published tables, counted as one job."""
    parts = [
        spark.table(f"{quote(database)}.{quote(n)}")
        .groupBy()
        .count()
        .select(F.lit(n).alias("mart"), F.col("count").alias("row_count"))
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_marts(
    spark: SparkSession,
    raw_root: str,
    database: str | None = None,
    max_files: int | Mapping[str, int] = 4,
    names: Sequence[str] = MART_NAMES,
    parallelism: int | None = None,
) -> DataFrame:
    """Rebuild and publish the marts ``names``; return each published table's row count.

    ``max_files`` bounds the files of every mart, or of each mart named in a mapping (4 for
    the others); the ``lineitems`` mart grows with the orders and wants more on large data.

    Each raw table is loaded once and the columns of all marts are checked before any
    mart is built. The marts are then published independently, as concurrent Spark jobs
    (``parallelism`` at a time, all at once by default), so one mart's small stages fill
    slots another leaves idle. If any mart fails, the others still complete and
    :class:`MartRefreshError` names the failures.
    """
    database = database or mart_database(spark)
    raw = load_raw(spark, raw_root, required_raw_columns(REPORTS[n] for n in names))
    require_inputs(raw, names)
    ensure_database(spark, database)
    def run(name: str) -> BaseException | None:
        started = time.perf_counter()
        try:
            files = max_files.get(name, 4) if isinstance(max_files, Mapping) else max_files
            publish_mart(spark, raw_root, name, database=database, max_files=files, raw=raw)
        except Exception as e:  # a failed mart must not stop the others
            log.error("mart %s failed after %.1f s: %s", name, time.perf_counter() - started, e)
            return e
        log.info("published mart %s.%s in %.1f s", database, name, time.perf_counter() - started)
        return None

    results = concurrently(run, names, parallelism)
    failures = {n: e for n, e in zip(names, results) if e is not None}
    if failures:
        raise MartRefreshError(failures)
    return mart_row_counts(spark, database, names)


def mart_columns(marts: Mapping[str, DataFrame]) -> DataFrame:
    """``mart, position, column_name, data_type, value_count`` (non-NULL values) of each mart's columns."""
    parts = []
    for name, df in marts.items():
        counted = df.agg(*[F.count(c).alias(c) for c in df.columns])
        columns = [
            F.struct(
                F.lit(name).alias("mart"),
                F.lit(i).alias("position"),
                F.lit(f.name.lower()).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f.name).alias("value_count"),
            )
            for i, f in enumerate(df.schema.fields, 1)
        ]
        parts.append(counted.select(F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, parts)


class IncompleteMartError(RuntimeError):
    """Raised after attaching marts of which some have no complete files; names them."""


def attach_marts(spark: SparkSession, database: str | None = None, names: Sequence[str] = MART_NAMES) -> dict[str, DataFrame]:
    """Register the marts ``names`` from the files of their last publication, which are always complete.

    Needs nothing but the output folder, so a session with a new catalog can read the marts of
    an earlier one. The files are not changed. A mart without files does not stop the
    others; :class:`IncompleteMartError` then names all such marts.
    """
    database = database or mart_database(spark)
    ensure_database(spark, database)
    places = {n: f"{mart_location(spark, n, database)}/{CURRENT}" for n in names}
    missing = [n for n, files in places.items() if not path_exists(spark, files)]
    attached = {
        n: register_parquet_table(spark, f"{database}.{n}", files, REPORTS[n].columns) for n, files in places.items() if n not in missing
    }
    if missing:
        raise IncompleteMartError(f"marts without complete files: {', '.join(missing)}")
    return attached
