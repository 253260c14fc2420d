"""Words of a text, and small helpers for Arrow batches and intermediate tables.

A word is a maximal run of ASCII letters, digits and non-ASCII characters, with ``A`` to
``Z`` lower-cased and other letters left as they are. In UTF-8 every byte of a non-ASCII
character is above 0x7F, so one byte translation and one split find exactly these words;
the operators therefore read texts as binary columns.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.sources.lake import checkpoint_dir


def _word_byte(b: int) -> int:
    if 0x41 <= b <= 0x5A:
        return b + 0x20
    return b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20


WORD_BYTES = bytes(_word_byte(b) for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; none for NULL."""
    return text.translate(WORD_BYTES).split() if text else []


def as_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes, NULL as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


BASE = 0x9E3779B97F4A7C15


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A hash of each word, the same in every process."""
    return mix(np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens)))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; a shorter text is one shingle, no words none."""
    n = min(n, len(hashes))
    if not n:
        return hashes
    with np.errstate(over="ignore"):
        out = hashes[: len(hashes) - n + 1].copy()
        for i in range(1, n):
            out = out * np.uint64(BASE) + hashes[i : len(hashes) - n + 1 + i]
        return mix(out)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``rows`` rows, which bounds the Python objects alive at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def term_counts(rows: DataFrame, group: str, terms: Callable[[bytes], set[bytes]]) -> DataFrame:
    """``group, term, n``: how many texts (column ``_text``) of a group have each of their ``terms``.

    A row with a NULL term counts the texts themselves.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, Counter] = {}
        for batch in slices(batches):
            for key, text in zip(*[c.to_pylist() for c in batch.columns]):
                totals.setdefault(key, Counter()).update(terms(text))
                totals[key][None] += 1
        for key, n in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(n), pa.int32()), pa.array(list(n), pa.binary()), pa.array(list(n.values()), pa.int64())],
                ["group", "term", "n"],
            )

    counted = rows.select(F.col(group).cast("int").alias("group"), "_text").mapInArrow(run, "group int, term binary, n long")
    return counted.groupBy("group", "term").agg(F.sum("n").alias("n"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder beside the session's checkpoints and read back.

    The folder is shared by all executors, so the rows survive the loss of any of them, and
    Spark knows the size of what it reads when it plans joins. The folder stays after the
    session, as checkpoints do.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
