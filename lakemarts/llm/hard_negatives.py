"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

A row's score for an anchor is the inner product of their vectors, whose components are first turned
into integers, so that scores and ties are exact. For most pairs it is never computed. Each vector is
cut into segments, and the mean and the deviation of every segment are stored with it. Within a
segment the inner product is the product of the means plus or minus at most the product of the
deviations, times the length. The sums of these bounds over a few long segments rule out most pairs,
those over many short segments most of the others, and what is left is scored exactly.

Anchors are taken in blocks of bounded size, each of which is sent to all tasks and compared with all
rows; every task keeps the best few rows per anchor, and these are merged. The first pass finds an
anchor's positives, and the second finds, for each positive, the rows of other labels whose
scores lie in its window.

Rows with a NULL id or label, or with a missing, NULL or non-finite component, take no part. A
shorter vector counts as if zeros followed. Rows that repeat an anchor's id are not its positives.
Equal scores are ordered by id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemarts.llm.text import saved, slices

# How many segments the bounds use, one after the other; each count divides the next.
SEGMENTS = (4, 16)
# An anchor block is sent to every task, and so are its positives.
ANCHORS = 2048
LOWEST, HIGHEST = -(2**62), 2**62
RESULT = {
    "anchor_id": "long", "positive_id": "long", "rank": "int",
    "negative_id": "long", "positive_score": "long", "negative_score": "long",
}


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long number arrays as a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def summarised(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the mean and the deviation of each of the shortest segments to ``id, label, vector``."""
    for batch in slices(batches, 4096):
        if not batch.num_rows:
            continue
        parts = matrix(batch.column(2)).astype(np.float64).reshape(batch.num_rows, SEGMENTS[-1], -1)
        summary = np.hstack([parts.mean(axis=2), parts.std(axis=2)])
        lists = pa.ListArray.from_arrays(np.arange(0, summary.size + 1, summary.shape[1], dtype=np.int32), summary.ravel())
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "label", "vector", "summary"])


def bounds(summary: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each count in :data:`SEGMENTS`, ``means, deviations`` scaled so that their products add up to bounds.

    ``length`` is that of the vectors. Deviations are a trifle too large, which covers rounding.
    """
    n = SEGMENTS[-1]
    means, squares = summary[:, :n], summary[:, n:] ** 2 + summary[:, :n] ** 2
    size = np.sqrt(squares.sum(axis=1, keepdims=True) * length / n)
    found = []
    for count in SEGMENTS:
        mean = means.reshape(len(means), count, -1).mean(axis=2)
        square = squares.reshape(len(means), count, -1).mean(axis=2)
        scale = np.sqrt(length / count)
        found.append((mean * scale, np.sqrt(np.maximum(square - mean**2, 0)) * scale + 1e-6 * size))
    return found


def best(slot: np.ndarray, row: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each slot, ties by row id."""
    order = np.lexsort((row, -score, slot))
    slot = slot[order]
    return order[np.arange(len(slot)) - np.searchsorted(slot, slot) < count]


def search(block, same: bool, count: int) -> callable:
    """``slot, id, score``: a task's best rows for each slot.

    A slot belongs to an anchor and asks for the highest scores from ``low`` to ``high``, among rows
    of the anchor's own label or (not ``same``) among the others.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, summary, owner, low, high = block.value
        levels = bounds(summary, vectors.shape[1])
        floor = low.copy()
        slots, rows, scores = [np.zeros(0, np.int64)] * 3
        first = np.searchsorted(owner, np.arange(len(ids) + 1))
        asked = np.flatnonzero(np.diff(first))
        for batch in slices(batches, 1024):
            if not batch.num_rows or not len(asked):
                continue
            row_ids, row_labels = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            row_vectors, row_summary = matrix(batch.column(2)), matrix(batch.column(3))
            least = np.minimum.reduceat(floor, first[asked]).astype(np.float64)
            most = np.maximum.reduceat(high, first[asked]).astype(np.float64)
            alike = row_labels[:, None] == labels[asked]
            r, a = np.nonzero(alike & (row_ids[:, None] != ids[asked]) if same else ~alike)
            for k, (row_means, row_deviations) in enumerate(bounds(row_summary, vectors.shape[1])):
                means, deviations = levels[k]
                if k == 0:
                    middle, spread = (row_means @ means[asked].T)[r, a], (row_deviations @ deviations[asked].T)[r, a]
                else:
                    middle = np.einsum("ij,ij->i", row_means[r], means[asked[a]])
                    spread = np.einsum("ij,ij->i", row_deviations[r], deviations[asked[a]])
                keep = (middle + spread >= least[a]) & (middle - spread <= most[a])
                r, a = r[keep], a[keep]
            exact = np.einsum("ij,ij->i", row_vectors[r], vectors[asked[a]])
            # Each pair is offered to all slots of its anchor.
            times = np.diff(first)[asked[a]]
            pair = np.repeat(np.arange(len(a)), times)
            slot = np.repeat(first[asked[a]] - np.cumsum(times) + times, times) + np.arange(len(pair))
            fits = (exact[pair] >= floor[slot]) & (exact[pair] <= high[slot])
            slots = np.append(slots, slot[fits])
            rows = np.append(rows, row_ids[r[pair[fits]]])
            scores = np.append(scores, exact[pair[fits]])
            top = best(slots, rows, scores, count)
            slots, rows, scores = slots[top], rows[top], scores[top]
            # A full slot takes no row below its last one.
            last = np.flatnonzero(np.arange(len(slots)) - np.searchsorted(slots, slots) == count - 1)
            floor[slots[last]] = scores[last]
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(rows), pa.array(scores)], ["slot", "id", "score"])

    return run


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The tasks' best rows merged, with their ``rank``."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    row_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    easiest: int = 80,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on ``rows``. Components are multiplied by ``scale`` and rounded down.
    For each anchor and each of its ``positives`` best rows of the same label, the first ``negatives``
    rows of other labels that score at most as high as the positive and at least ``easiest`` percent of that.
    """
    spark = rows.sparkSession
    numbers = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    used = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    width = used.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-width // SEGMENTS[-1])) * SEGMENTS[-1]
    padded = F.concat(numbers, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))
    plain = used.select(
        F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), padded.alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    schema = "id long, label long, vector array<long>, summary array<double>"
    stored = saved(plain.select("id", "label", "vector").mapInArrow(summarised, schema), "vectors")
    chosen = saved(plain.where("anchor").select("id", "label", "vector").mapInArrow(summarised, schema), "anchors")
    blocks = -(-chosen.count() // ANCHORS)
    parts = []
    for k in range(blocks):
        batch = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).toArrow().combine_chunks()
        if not batch.num_rows:
            continue
        ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
        one = [ids, labels, *(matrix(batch.column(i).combine_chunks()) for i in (2, 3))]
        every = np.arange(len(ids))
        sent = spark.sparkContext.broadcast((*one, every, np.full(len(ids), LOWEST), np.full(len(ids), HIGHEST)))
        found = ranked(stored.mapInArrow(search(sent, True, positives), "slot long, id long, score long"), positives)
        # At most ``positives`` rows per anchor of the block.
        nearest = found.orderBy("slot", "rank").toArrow()
        owner, positive, high = (nearest.column(i).to_numpy() for i in range(3))
        low = -((-easiest * high) // 100)
        sent = spark.sparkContext.broadcast((*one, owner, low, high))
        windows = spark.createDataFrame(
            pa.table({"slot": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": positive, "positive_score": high})
        )
        found = ranked(stored.mapInArrow(search(sent, False, negatives), "slot long, id long, score long"), negatives)
        named = found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(windows, "slot")
        parts.append(saved(named.select(*RESULT), "negatives"))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in RESULT.items()))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
