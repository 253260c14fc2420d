"""Near duplicates: documents that share most of their five-word shingles.

The similarity of two texts is the weighted Jaccard similarity of their shingles, each weighted
by TF-IDF; texts are near duplicates from :data:`SIMILARITY`, and so are texts linked through
others. The document frequencies are those of hashed shingles (:data:`FEATURES` values) over all
documents, so a passage that many documents share counts less. In a large group of near copies,
though, what the copies share is common only because of the group. So the IDF lies between 1 and
2, and texts whose shingles are as similar without any weights are near duplicates too. How often a
shingle occurs in its text counts by its logarithm: a line repeated a hundred times doesn't make
texts similar that share nothing else.

1. Texts with the same words are collapsed to the one with the smallest id.
2. Improved consistent weighted sampling draws ``BANDS * ROWS`` shingles of each text such that
   two texts draw the same with a probability equal to their similarity. Texts that agree in all
   draws of a band meet in a bucket; at 0.8 that happens with probability 0.9999.
3. In each bucket every text is compared with two members: the one with the smallest id, and one
   that differs from bucket to bucket. The number of pairs is thus linear however large a bucket
   is. The exact similarity of each pair is computed from the texts, and linked texts are joined
   to groups by repeatedly pointing every text at the smallest one it is linked to.
4. Texts that share a template may meet without being near duplicates, and then two that are may
   both be compared with strangers only. So in buckets that still hold several groups every text is
   compared with all others that it isn't connected with yet. A task does this for a whole bucket and returns
   only who is connected; large buckets are dealt out in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.groups import components, connected, different_groups, in_blocks, whole_groups
from lakemarts.llm.text import as_bytes, mix, saved, shingle_hashes, slices, word_hashes, words
from lakemarts.sources.lake import read_table

SHINGLE = 5
SIMILARITY = 0.8
FEATURES = 1 << 18
BANDS, ROWS = 24, 5
# Weights, which are at least 1, are rounded to this many steps per doubling when shingles are drawn.
STEPS, LEVELS = 24, 128
SLOTS = 1 << 13
# The most texts that one block of a bucket holds.
BUCKET = 1024


def shingles(text: bytes) -> np.ndarray:
    return shingle_hashes(word_hashes(words(text)), SHINGLE)


def feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``feature, n``: in how many texts of the partition each hashed shingle occurs; -1 counts the texts."""
    n, texts = np.zeros(FEATURES, np.int64), 0
    for batch in slices(batches):
        for text in batch.column(0).to_pylist():
            n[np.unique(feature(shingles(text)))] += 1
            texts += 1
    at = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(n[at], texts))], ["feature", "n"])


def inverse_frequency(texts: DataFrame) -> np.ndarray:
    """The IDF of every hashed shingle over the column ``text``, from 1 (in all texts) to 2 (in none)."""
    counts = texts.select("text").mapInArrow(count_features, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    table = counts.toPandas().set_index("feature")["n"]
    n = np.zeros(FEATURES)
    total = table.pop(-1) if -1 in table.index else 0
    n[table.index.to_numpy(np.int64)] = table.to_numpy()
    return np.log((total + 2) / (n + 1)) / np.log(total + 2) + 1


def tf_idf(h: np.ndarray, n: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weights of shingles that occur ``n`` times in a text."""
    return (1 + np.log(n)) * idf[feature(h)]


@lru_cache(maxsize=1)
def draw_table() -> np.ndarray:
    """For each weight level and slot the order of its draw, and in the low half what tells draws apart.

    A slot holds the random numbers of consistent weighted sampling: with weight w,
    t = floor(ln w / r + b), and the shingle with the smallest ln c - r (t - b) - r is drawn.
    """
    random = np.random.default_rng(20_240_229)
    r, c, b = random.gamma(2, 1, SLOTS), random.gamma(2, 1, SLOTS), random.random(SLOTS)
    weight = np.arange(LEVELS)[:, None] / STEPS * np.log(2)
    t = np.floor(weight / r + b)
    value = (np.log(c) - r * (t - b) - r).ravel()
    order = np.empty(value.size, np.uint64)
    order[np.argsort(value, kind="stable")] = np.arange(value.size, dtype=np.uint64)
    low = mix((t.ravel() + 1e6).astype(np.uint64)) & np.uint64(0xFFFFFFFF)
    return order << np.uint64(32) | low


def band_keys(per_text: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` keys per text; no text may be without shingles."""
    h = np.concatenate(per_text)
    starts = np.cumsum([0, *map(len, per_text[:-1])])
    # How often each shingle occurs in its text; the first of equal ones stands for all.
    owner = np.repeat(np.arange(len(per_text)), [len(x) for x in per_text])
    order = np.lexsort((h, owner))
    first = np.append(True, (np.diff(h[order]) != 0) | (np.diff(owner[order]) != 0))
    at = np.flatnonzero(first)
    h, owner, n = h[order][at], owner[order][at], np.diff(np.append(at, len(h)))
    starts = np.searchsorted(owner, np.arange(len(per_text)))
    level = np.clip(np.rint(np.log2(tf_idf(h, n, idf)) * STEPS), 0, LEVELS - 1).astype(np.int64) * SLOTS
    table, low = draw_table(), h & np.uint64(0xFFFFFFFF)
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    odd = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((len(per_text), BANDS), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(BANDS * ROWS):
            slot = ((h * odd[k]) >> shift).astype(np.int64)
            slot += level
            drawn = np.minimum.reduceat(table[slot] ^ low, starts) & np.uint64(0xFFFFFFFF)
            keys[:, k // ROWS] = mix(keys[:, k // ROWS] * np.uint64(31) + drawn + np.uint64(k))
    return keys.view(np.int64)


def sign(idf) -> callable:
    """Adds the digest of a text's words and its band keys; a text without words has neither."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = [words(t) for t in batch.column(1).to_pylist()]
            content = [hashlib.sha256(b" ".join(t)).digest()[:16] if t else None for t in tokens]
            full = [i for i, t in enumerate(tokens) if t]
            keys: list = [None] * len(tokens)
            if full:
                found = band_keys([shingle_hashes(word_hashes(tokens[i]), SHINGLE) for i in full], idf.value)
                for i, k in zip(full, found):
                    keys[i] = k
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(content, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["id", "content", "keys"]
            )

    return run


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Jaccard similarity of two texts given as sorted shingles and their weights, with or without these."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return max(float(shared / (a[1].sum() + b[1].sum() - shared)), len(i) / (len(a[0]) + len(b[0]) - len(i)))


def weighted(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h, n = np.unique(shingles(text), return_counts=True)
    return h, tf_idf(h, n, idf)


def verify(idf, least: float) -> callable:
    """Keeps the pairs whose texts are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, vector = None, None
        for batch in slices(batches):
            keep = []
            for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if other != last:
                    last, vector = other, weighted(other, idf.value)
                keep.append(similarity(weighted(one, idf.value), vector) >= least)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def search_buckets(idf, least: float) -> callable:
    """``a, b``: texts connected within a bucket (rows ``band, key, i, j, id, text``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 4):
            ids = table.column("id").combine_chunks()
            for start, stop in zip(starts, starts[1:]):
                texts = [weighted(t, idf.value) for t in table.column("text").slice(start, stop - start).to_pylist()]
                member, first = connected(len(texts), alike(texts, least))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(start + member)), ids.take(pa.array(start + first))], ["a", "b"])

    return run


def alike(texts: list[tuple[np.ndarray, np.ndarray]], least: float) -> callable:
    """For one of the ``texts``, which of the others have a :func:`similarity` of ``least`` or more."""
    sizes = np.array([len(h) for h, _ in texts])
    starts = np.cumsum(sizes) - sizes
    shingle = np.unique(np.concatenate([h for h, _ in texts]), return_inverse=True)[1]
    weight = np.concatenate([w for _, w in texts])
    totals = np.add.reduceat(weight, starts)
    own = np.zeros(len(shingle))

    def near(i: int, free: np.ndarray) -> np.ndarray:
        mine = slice(starts[i], starts[i] + sizes[i])
        own[shingle[mine]] = weight[mine]
        at = np.flatnonzero(free)
        # Places of the shingles of all free texts, one text after the other.
        ends = np.cumsum(sizes[at])
        places = np.arange(ends[-1] if len(at) else 0) + np.repeat(starts[at] - ends + sizes[at], sizes[at])
        shared = np.minimum(own[shingle[places]], weight[places])
        own[shingle[mine]] = 0
        if not len(at):
            return at
        common = np.add.reduceat(shared, ends - sizes[at])
        both = np.add.reduceat(shared > 0, ends - sizes[at], dtype=np.int64)
        return at[np.maximum(common / (totals[i] + totals[at] - common), both / (sizes[i] + sizes[at] - both)) >= least]

    return near


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = SIMILARITY
) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, group_id, group_size, kept``.

    ``group_id`` is the smallest id of the group and ``kept`` marks its row. Texts without words,
    NULL included, are in no group but their own. Rows with a NULL id are left alone as well.
    """
    rows = documents.select(F.col(doc_id).alias("id"), as_bytes(text).alias("text"))
    idf = documents.sparkSession.sparkContext.broadcast(inverse_frequency(rows))
    id_type = rows.schema["id"].dataType.simpleString()
    signed = saved(rows.mapInArrow(sign(idf), f"id {id_type}, content binary, keys array<long>"), "signatures")

    usable = signed.where(F.col("content").isNotNull() & F.col("id").isNotNull())
    same = usable.groupBy("content").agg(F.min("id").alias("first"))
    distinct = usable.join(same, (usable["content"] == same["content"]) & (usable["id"] == same["first"]))
    members = distinct.select("id", F.posexplode("keys").alias("band", "key"))
    turn = F.struct(F.xxhash64("id", "band").alias("h"), "id")
    leaders = members.groupBy("band", "key").agg(F.min("id").alias("first"), F.min(turn)["id"].alias("other"), F.max("id").alias("last"))
    leaders = leaders.where("first != last").select("band", "key", F.array("first", "other").alias("leaders"))
    pairs = saved(
        members.join(leaders, ["band", "key"])
        .select(F.col("id"), F.explode("leaders").alias("leader"))
        .where("id != leader")
        .select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b"))
        .distinct(),
        "pairs",
    )
    nodes = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    # The ids grow with the documents, so they are not broadcast at any size.
    texts = saved(rows.join(nodes.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "texts")
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def similar(candidates: DataFrame) -> DataFrame:
        compared = candidates.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
        return compared.mapInArrow(verify(idf, least), f"a {id_type}, b {id_type}")

    linked = saved(components(similar(pairs)), "groups")
    placed = members.join(linked, "id", "left").select("id", "band", "key", F.coalesce("root", "id").alias("root"))
    # Of two texts in a bucket both are leaders; only larger buckets can hold a pair not compared.
    buckets = different_groups(placed, ["band", "key"], F.min("root").alias("r"), F.max("root").alias("s")).where("r < s and members > 2")
    unsettled = placed.select("id", "band", "key").join(buckets.select("band", "key", "members"), ["band", "key"])
    dealt = in_blocks(unsettled.join(texts, "id"), ["band", "key"], F.ceil(F.col("members") / BUCKET))
    further = dealt.select("band", "key", "i", "j", "id", "text").mapInArrow(search_buckets(idf, least), f"a {id_type}, b {id_type}")
    roots = saved(components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(further)), "groups")

    grouped = signed.join(same, "content", "left").join(roots.withColumnRenamed("id", "first"), "first", "left")
    found = grouped.select("id", F.coalesce("root", "first", "id").alias("group_id"))
    sizes = found.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "group_id", "left").select(
        F.col("id").alias("doc_id"),
        "group_id",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(F.col("group_id")).alias("kept"),
    )


def document_groups(spark: SparkSession, lake: str) -> DataFrame:
    """Near duplicates among the documents of the lake."""
    return near_duplicates(read_table(spark, lake, "documents"))
