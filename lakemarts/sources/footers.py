"""Row counts and value ranges of Parquet files, from their footers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


class NoStatisticsError(ValueError):
    """Raised for a file whose footer does not say which values a column has."""


@dataclass(frozen=True)
class FileRange:
    """One file: its rows, those that are NULL in a column, and the column's least and greatest value."""

    path: str
    rows: int
    nulls: int
    least: int | str | None
    greatest: int | str | None


def file_range(spark: SparkSession, path: str, column: str) -> FileRange:
    """What the footer of the Parquet file at ``path`` says about an integer or text ``column``.

    No rows are read. Text compares by code point. Writers leave the range out if the values
    are longer than a few thousand bytes; that raises :class:`NoStatisticsError`.
    """
    jvm = spark._jvm
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(path), spark._jsc.hadoopConfiguration()
    )
    rows = nulls = 0
    values: list[int | str] = []
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        for block in reader.getFooter().getBlocks():
            chunk = next(c for c in block.getColumns() if c.getPath().toDotString() == column)
            found = chunk.getStatistics()
            rows += block.getRowCount()
            if not found.isNumNullsSet():
                raise NoStatisticsError(f"{path} does not say how many values of {column} are missing")
            nulls += found.getNumNulls()
            if found.hasNonNullValue():
                text = chunk.getPrimitiveType().getPrimitiveTypeName().toString() == "BINARY"
                values += [v if text else int(v) for v in (found.minAsString(), found.maxAsString())]
            elif found.getNumNulls() < block.getRowCount():
                raise NoStatisticsError(f"{path} does not say between which values {column} lies")
    finally:
        reader.close()
    return FileRange(path, rows, nulls, min(values, default=None), max(values, default=None))
