"""Passages of many words that occur in several documents.

A passage of :data:`PASSAGE` words or more is a run of windows of exactly that many words, each of
which another document has too. To compare windows, not texts, they are hashed, and most are left
out first: every window selects the word group with the smallest hash in it, the same one wherever
the window occurs.

1. The selected word groups are counted; those found in one document only are left out, and with
   them every window that selects them.
2. The remaining windows are grouped by their hash, wherever in a document they lie. Those that
   several documents have are the shared ones.
3. Shared windows of a document that overlap or touch are reported as one passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.text import as_bytes, saved, shingle_hashes, slices, word_hashes, words
from lakemarts.sources.lake import read_table

PASSAGE = 50
GROUP = 10
RUN = PASSAGE - GROUP + 1


def selected_groups(hashes: np.ndarray) -> np.ndarray:
    """For each window of a text, given as word hashes, the hash of the word group that it selects."""
    if len(hashes) < PASSAGE:
        return np.zeros(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(shingle_hashes(hashes, GROUP), RUN).min(axis=1).view(np.int64)


def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, hash`` of every selected word group, once per text."""
    for batch in slices(batches):
        found = [np.unique(selected_groups(word_hashes(words(t)))) for t in batch.column(1).to_pylist()]
        owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(np.concatenate(found))], ["id", "hash"])


def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``hash, id, place`` of all windows that select a word group listed with the text."""
    for batch in slices(batches):
        found, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text, wanted in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            hashes = word_hashes(words(text))
            at = np.flatnonzero(np.isin(selected_groups(hashes), np.array(wanted, np.int64)))
            found.append(shingle_hashes(hashes, PASSAGE)[at].view(np.int64))
            places.append(at)
        owner = np.repeat(np.arange(batch.num_rows), [len(x) for x in places[1:]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(found)), batch.column(0).take(pa.array(owner)), pa.array(np.concatenate(places))],
            ["hash", "id", "place"],
        )


def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping windows of a document as one passage, with a document that has part of it."""
    for batch in slices(batches):
        owner, start, stop, other = [], [], [], []
        for i, shared in enumerate(batch.column(1).to_pylist()):
            end = -1
            for m in sorted(shared, key=lambda m: (m["place"], m["other"])):
                if m["place"] > end:
                    owner.append(i)
                    start.append(m["place"])
                    stop.append(m["place"])
                    other.append(m["other"])
                end = stop[-1] = m["place"] + PASSAGE
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(owner, pa.int64())),
                pa.array(start, pa.int64()),
                pa.array(stop, pa.int64()),
                pa.array(other, batch.column(0).type),
            ],
            ["doc_id", "start_word", "stop_word", "other_id"],
        )


def repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage that another document has too: ``doc_id, start_word, stop_word, other_id``.

    Words count from 0 and ``stop_word`` is exclusive. ``other_id`` is one of the other documents.
    A passage that a document itself repeats is reported at each of its places. Documents without
    such a passage have no row, nor have those with a NULL id; rows with the same id are one
    document.
    """
    rows = documents.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), as_bytes(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    groups = saved(rows.mapInArrow(select, f"id {id_type}, hash long"), "places")
    repeated = groups.groupBy("hash").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("hash")
    wanted = groups.join(repeated, "hash").groupBy("id").agg(F.collect_set("hash").alias("wanted"))
    listed = rows.join(wanted.hint("merge"), "id").select("id", "text", "wanted")
    found = saved(listed.mapInArrow(windows, f"hash long, id {id_type}, place long"), "windows")

    several = found.groupBy("hash").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    other = F.when(F.col("id") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("other")
    shared = found.join(several, "hash").select("id", F.struct("place", other).alias("window"))
    by_document = shared.groupBy("id").agg(F.collect_set("window").alias("windows"))
    return by_document.mapInArrow(merge, f"doc_id {id_type}, start_word long, stop_word long, other_id {id_type}")


def document_passages(spark: SparkSession, lake: str) -> DataFrame:
    """Repeated passages in the documents of the lake."""
    return repeated_passages(read_table(spark, lake, "documents"))
