"""Exact similarity join: documents whose sets of four-word shingles overlap by 85 percent or more.

Every link counts, so the search must not miss one, and yet compare few pairs:

1. Texts with the same set are collapsed to the one with the smallest id.
2. The shingles of each set are ordered, rare ones first. Two sets that link share one of the
   leading shingles of both, so sets meet in cells, one for each such shingle; cells with the same
   members are one cell.
3. Within a cell an R-tree of count vectors finds who may be linked. Shingles are hashed into
   groups, and a set is the point of its counts per group. The sum of the smaller counts of two
   points is at least their overlap, and taken with the largest counts in a node it rules out all
   points of that node. Larger sets need more groups to be told apart, so there is a cell for each
   level of size, and a set that may be linked with one of the next level is in both.
4. The sets that may be connected through others form a family. A tree of the whole family picks
   pairs, and their true overlap is counted on the whole texts.

Only which sets are connected is handed on, never all pairs of a cell or family. Cells and families
larger than one task should hold are cut into blocks, and each pair of blocks is a task's work.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.groups import components, connected, different_groups, in_blocks, whole_groups
from lakemarts.llm.text import as_bytes, mix, saved, shingle_hashes, slices
from lakemarts.sources.lake import read_table

SHINGLE = 4
PERCENT = 85
# Counters for how common a shingle is; they only order the shingles, so sharing one does no harm.
COUNTERS = 1 << 18
# A count vector has a group for every 4 to 8 shingles, and this many groups at least.
GROUPS = 64
NODE = 64
# The most that one block of a cell (sets) or of a family (shingles) holds.
CELL, FAMILY = 4096, 1 << 21
LOWER = bytes(b + 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))


def shingle_set(text: bytes) -> np.ndarray:
    """The hashes of the text's shingles in ascending order, each once."""
    words = text.translate(LOWER).split()
    high = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    low = np.fromiter(map(zlib.adler32, words), np.uint64, len(words))
    return np.unique(shingle_hashes(mix(high << np.uint64(32) | low), SHINGLE))


def counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``counter, n``: in how many texts of the partition shingles of each counter occur."""
    n = np.zeros(COUNTERS, np.int64)
    for batch in slices(batches):
        for text in batch.column(0).to_pylist():
            np.add.at(n, counter(shingle_set(text)), 1)
    at = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], ["counter", "n"])


def frequencies(texts: DataFrame) -> np.ndarray:
    table = texts.select("text").mapInArrow(count_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(COUNTERS, np.int64)
    n[table["counter"]] = table["n"]
    return n


def level(size: int) -> int:
    """The level of size of a set; each holds sets up to twice as large as the one before."""
    return max(0, (int(size) // (8 * GROUPS)).bit_length())


def point(hashes: np.ndarray, at_level: int) -> np.ndarray:
    """How many of the shingles fall into each group. At 8 or fewer on average, 255 are never reached."""
    groups = GROUPS << at_level
    return np.bincount((hashes >> np.uint64(65 - groups.bit_length())).astype(np.int64), minlength=groups).clip(max=255).astype(np.uint8)


def described(common, percent: int) -> Callable:
    """``id, n, content, leading, points``: a text's set, by its size, digest, leading shingles and points.

    What two linked sets share is at least ``percent`` of each. So when both are ordered alike, the
    first shingle that they share has at least so many behind it, itself included.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
            leading = []
            for s in sets:
                order = np.lexsort((s, common.value[counter(s)]))
                leading.append(s[order[: len(s) + (-percent * len(s) // 100) + 1]].view(np.int64) if len(s) else None)
            points = []
            for s in sets:
                least, most = level(len(s)), level(100 * len(s) // percent)
                points.append([{"level": k, "counts": point(s, k).tobytes()} for k in range(least, most + 1)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.sha256(s.tobytes()).digest()[:16] if len(s) else None for s in sets], pa.binary()),
                    pa.array(leading, pa.list_(pa.int64())),
                    pa.array(points, pa.list_(pa.struct([("level", pa.int32()), ("counts", pa.binary())]))),
                ],
                ["id", "n", "content", "leading", "points"],
            )

    return run


class CountTree:
    """Count vectors packed into nodes of similar ones, each with the largest counts of its members."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int):
        self.counts, self.sizes, self.percent = counts, sizes, percent
        # Nodes hold sets of similar size, and among them those alike in the group that varies most.
        widest = counts[:, np.argmax(np.ptp(counts, axis=0))]
        self.order = np.lexsort((widest, np.log2(sizes) // 0.25))
        starts = np.arange(0, len(sizes), NODE)
        self.most = np.maximum.reduceat(counts[self.order], starts)
        self.least = np.minimum.reduceat(sizes[self.order], starts)

    def enough(self, shared: np.ndarray, i: int, sizes: np.ndarray) -> np.ndarray:
        return (100 + self.percent) * shared >= self.percent * (self.sizes[i] + sizes)

    def near(self, i: int, free: np.ndarray) -> np.ndarray:
        """The ``free`` points that may be linked with point ``i``."""
        nodes = np.flatnonzero(self.enough(np.minimum(self.most, self.counts[i]).sum(axis=1, dtype=np.int64), i, self.least))
        places = (nodes[:, None] * NODE + np.arange(NODE)).ravel()
        at = self.order[places[places < len(self.order)]]
        at = at[free[at]]
        return at[self.enough(np.minimum(self.counts[at], self.counts[i]).sum(axis=1, dtype=np.int64), i, self.sizes[at])]


def candidates(percent: int) -> Callable:
    """``a, b``: sets that may be connected within a cell (rows ``level, hash, i, j, id, n, counts``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 4):
            ids, sizes, counts = table.column("id").to_numpy(), table.column("n").to_numpy(), table.column("counts")
            a, b = [], []
            for start, stop in zip(starts, starts[1:]):
                points = np.frombuffer(b"".join(counts.slice(start, stop - start).to_pylist()), np.uint8).reshape(stop - start, -1)
                if stop - start == 2:
                    shared = int(np.minimum(points[0], points[1]).sum(dtype=np.int64))
                    may = (100 + percent) * shared >= percent * (sizes[start] + sizes[start + 1])
                    member, first = (np.array([1]), np.array([0])) if may else (np.zeros(0, np.int64), np.zeros(0, np.int64))
                else:
                    member, first = connected(stop - start, CountTree(points, sizes[start:stop], percent).near)
                a.append(ids[start + member])
                b.append(ids[start + first])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def overlapping(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`connected` by the true overlap of the sets, none of which is empty."""
    sizes = np.array([len(s) for s in sets])
    tree = CountTree(np.array([point(s, level(sizes.max())) for s in sets]), sizes, percent)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    stops = np.cumsum(sizes)
    own = np.zeros(len(codes), bool)

    def near(i: int, free: np.ndarray) -> np.ndarray:
        at = tree.near(i, free)
        if not len(at):
            return at
        mine = codes[stops[i] - sizes[i] : stops[i]]
        own[mine] = True
        shared = np.array([np.count_nonzero(own[codes[stops[j] - sizes[j] : stops[j]]]) for j in at])
        own[mine] = False
        return at[tree.enough(shared, i, sizes[at])]

    return connected(len(sets), near)


def links(percent: int) -> Callable:
    """``a, b``: sets connected within a family (rows ``root, i, j, id, text``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 3):
            ids = table.column("id").to_numpy()
            for start, stop in zip(starts, starts[1:]):
                texts = table.column("text").slice(start, stop - start).to_pylist()
                member, first = overlapping([shingle_set(t) for t in texts], percent)
                yield pa.RecordBatch.from_arrays([pa.array(ids[start + member]), pa.array(ids[start + first])], ["a", "b"])

    return run


def similar_sets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id that links lead to. A text of fewer words than a shingle is
    one shingle. Texts without words, NULL included, are linked with nothing, nor is a row without
    an id, which gets the component of the same text if there is one. Ids should be unique; texts
    that have the same smallest id count as linked.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), as_bytes(text).alias("text"))
    common = documents.sparkSession.sparkContext.broadcast(frequencies(rows))
    schema = "id long, n long, content binary, leading array<long>, points array<struct<level int, counts binary>>"
    sets = saved(rows.mapInArrow(described(common, percent), schema), "sets")

    same = sets.where("content is not null and id is not null").groupBy("content").agg(F.min("id").alias("first"))
    # The sets grow with the documents, so they are not broadcast at any size.
    firsts = same.select(F.col("first").alias("id"), F.col("content").alias("same")).hint("merge")
    distinct = sets.join(firsts, "id").where("content = same").dropDuplicates(["id", "content"])
    distinct = saved(distinct.select("id", "n", "leading", "points"), "distinct")

    met = distinct.select("id", "leading", F.explode("points.level").alias("level")).select("level", F.explode("leading").alias("hash"), "id")
    placed = met.join(different_groups(met, ["level", "hash"]), ["level", "hash"])
    points = distinct.select("id", "n", F.inline("points"))
    dealt = in_blocks(placed.join(points, ["id", "level"]), ["level", "hash"], F.ceil(F.col("members") / CELL))
    dealt = dealt.select("level", "hash", "i", "j", "id", "n", "counts")
    families = saved(components(dealt.mapInArrow(candidates(percent), "a long, b long")), "families")

    families = families.unionByName(families.select(F.col("root").alias("id"), "root")).distinct()
    sizes = families.join(distinct.select("id", "n"), "id").groupBy("root").agg(F.sum("n").alias("shingles"))
    chosen = families.join(sizes, "root").withColumnRenamed("id", "member").hint("merge")
    read = rows.join(chosen, F.col("id") == F.col("member"))
    dealt = in_blocks(read.select("root", "id", "text", "shingles"), ["root"], F.ceil(F.col("shingles") / FAMILY))
    linked = components(dealt.select("root", "i", "j", "id", "text").mapInArrow(links(percent), "a long, b long"))

    roots = same.join(linked.withColumnRenamed("id", "first"), "first", "left")
    found = sets.select("id", "n", "content").join(roots, "content", "left")
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("root", "first", "id").alias("component_id"))


def document_components(spark: SparkSession, lake: str) -> DataFrame:
    """Documents of the lake connected by nearly the same shingles."""
    return similar_sets(read_table(spark, lake, "documents"))
