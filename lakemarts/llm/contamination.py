"""Benchmark passages in documents.

A window is :data:`WINDOW` consecutive words of a benchmark item, or the whole item if it is
shorter. A document contains a window exactly, so it also contains the window's rarest word:
only that word is looked for. The words are ordered by how many documents have them, counted
over all documents. Where a document has the rarest word of a window, its position in the item
says where the window would have to lie, and the words around it are compared.

The items are held in memory in blocks of at most :data:`BLOCK_WORDS` words (or one item), and
the documents stream past each block. Nothing is shuffled but the word counts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.text import as_bytes, slices, term_counts, words
from lakemarts.sources.lake import read_table

WINDOW = 10
BLOCK_WORDS = 500_000


class ItemIndex:
    """Benchmark items by the rarest word of each of their windows."""

    def __init__(self, items: list[tuple[str, list[bytes]]], frequency: dict[bytes, int], window: int = WINDOW):
        self.items, self.window = items, window
        self.places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, tokens) in enumerate(items):
            rarity = [(frequency.get(t, 0), t) for t in tokens]
            size = min(window, len(tokens))
            rarest = {min(range(at, at + size), key=rarity.__getitem__) for at in range(len(tokens) - size + 1) if size}
            for at in sorted(rarest):
                self.places[tokens[at]].append((i, at))

    def find(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of ``tokens`` covered by windows, as (start, stop), and the ids of their items."""
        stretches, found = [], set()
        for here, token in enumerate(tokens):
            for i, at in self.places.get(token, ()):
                name, item = self.items[i]
                size = min(self.window, len(item))
                # Windows with this word reach at most ``size - 1`` words to either side.
                left = right = 0
                while left < min(size - 1, here, at) and tokens[here - left - 1] == item[at - left - 1]:
                    left += 1
                most = min(size - 1, len(tokens) - here - 1, len(item) - at - 1)
                while right < most and tokens[here + right + 1] == item[at + right + 1]:
                    right += 1
                if left + right + 1 >= size:
                    stretches.append((here - left, here + right + 1))
                    found.add(name)
        return stretches, found


def covered(stretches: Iterable[tuple[int, int]]) -> int:
    """How many words lie in at least one stretch."""
    total = end = 0
    for start, stop in sorted(stretches):
        total += max(0, stop - max(start, end))
        end = max(end, stop)
    return total


def _search(index: Callable[[], ItemIndex]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what one block of items finds to the ``starts``, ``stops`` and ``items`` of each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = index()
        for batch in slices(batches):
            doc, text, starts, stops, items, size = batch.columns
            rows = [starts.to_pylist(), stops.to_pylist(), items.to_pylist()]
            sizes = []
            for i, value in enumerate(text.to_pylist()):
                tokens = words(value)
                sizes.append(len(tokens))
                stretches, found = block.find(tokens)
                if found:
                    rows[0][i] = rows[0][i] + [a for a, _ in stretches]
                    rows[1][i] = rows[1][i] + [b for _, b in stretches]
                    rows[2][i] = sorted(found.union(rows[2][i]))
            lists = [pa.array(r, c.type) for r, c in zip(rows, (starts, stops, items))]
            yield pa.RecordBatch.from_arrays([doc, text, *lists, pa.array(sizes, pa.int64())], batch.schema.names)

    return run


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, starts, stops, items, size = [batch.column(i) for i in (0, 2, 3, 4, 5)]
        hit = [covered(zip(a, b)) for a, b in zip(starts.to_pylist(), stops.to_pylist())]
        names = items.to_pylist()
        digests = [hashlib.sha256(",".join(n).encode()).hexdigest() for n in names]
        yield pa.RecordBatch.from_arrays(
            [doc, size, pa.array(hit, pa.int64()), pa.array([len(n) for n in names], pa.int64()), pa.array(digests),
             pa.array([h > 0 for h in hit]), items],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"],
        )


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """One row per row of ``documents``: its words, those covered by benchmark windows, and the items.

    ``n_words``, ``n_hit`` (words inside any occurring window), ``n_items``, ``items_sha256``
    (of the item ids as sorted text, comma-joined), ``contaminated`` and ``items``. NULL texts
    have no words, an item without words occurs nowhere, and items with the same id are one.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), as_bytes(item_text).alias("text"))
    rows = documents.select(F.col(doc_id).alias("doc_id"), as_bytes(text).alias("_text"))
    context = documents.sparkSession.sparkContext
    empty = "array()"
    found = rows.select(
        "doc_id",
        "_text",
        F.expr(empty).cast("array<int>").alias("starts"),
        F.expr(empty).cast("array<int>").alias("stops"),
        F.expr(empty).cast("array<string>").alias("items"),
        F.lit(0).cast("long").alias("size"),
    )
    schema = found.schema

    for block in _blocks(items, block_words):
        vocabulary = frozenset(t for _, tokens in block for t in tokens)
        counts = term_counts(rows.select(F.lit(0).alias("_all"), "_text"), "_all", _restricted(vocabulary))
        frequency = {bytes(r["term"]): r["n"] for r in counts.where(F.col("term").isNotNull()).collect()}
        shared = context.broadcast((block, frequency))
        found = found.mapInArrow(_search(_build(shared, window)), schema)
    result = (
        f"doc_id {schema['doc_id'].dataType.simpleString()}, n_words long, n_hit long, n_items long, "
        "items_sha256 string, contaminated boolean, items array<string>"
    )
    return found.mapInArrow(_digest, result)


def _restricted(vocabulary: frozenset[bytes]) -> Callable[[bytes], set[bytes]]:
    return lambda text: set(vocabulary.intersection(words(text)))


def _build(shared, window: int) -> Callable[[], ItemIndex]:
    return lambda: ItemIndex(*shared.value, window)


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with their words, in blocks; one empty block if there are none, so that words are counted."""
    block: list[tuple[str, list[bytes]]] = []
    size, any_block = 0, False
    for row in items.toLocalIterator():
        tokens = words(bytes(row["text"]))
        if block and size + len(tokens) > block_words:
            yield block
            block, size, any_block = [], 0, True
        block.append((row["id"], tokens))
        size += len(tokens)
    if block or not any_block:
        yield block


def document_contamination(spark: SparkSession, lake: str) -> DataFrame:
    """Benchmark passages in each document of the lake."""
    return contamination(read_table(spark, lake, "documents"), read_table(spark, lake, "benchmark"))
