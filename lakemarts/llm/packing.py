"""Packing tokenised documents into sequences of bounded length, in order.

The documents of a partition form one stream of token ids, each document followed by an end
id. The stream is cut into sequences of at most ``length`` tokens. A cut costs nothing at the
end of a document, a little at the end of a sentence and more inside one; every token a
sequence falls short of ``length`` costs one. Dynamic programming finds the cheapest cuts:

    cost(j) = penalty(j) + min over i of cost(i) + length - (at(j) - at(i))

Adding ``at`` to both sides leaves a minimum over a sliding window of earlier cuts, which a
monotone queue gives in constant time per cut. A partition is streamed in chunks of whole
documents, so memory does not grow with it, and nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.text import slices
from lakemarts.sources.lake import read_table

SEQUENCE_TOKENS = 1024
END_ID = 0
SENTENCE_PENALTY = 1
WORD_PENALTY = 12
# Within a sentence the stream may be cut at every so many tokens.
STRIDE = 24
CHUNK_TOKENS = 1 << 20

RANKS, MODEL = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# White space far shorter than what the pattern fails on.
LONG_SPACE = re.compile(r"(?<!\s)\s{50000}")

PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class Vocabulary(NamedTuple):
    """The same vocabulary as a tiktoken rank file and as a model file of the tokenizers library."""

    ranks: bytes
    model: bytes


class Tokenizer:
    """Token ids of texts, and which ids end a sentence.

    The rank file gives them about five times faster, but its pattern can't be matched on very long
    white space. Such texts are left to the model file, which gives the same ids.
    """

    def __init__(self, vocabulary: Vocabulary):
        ranks, self.model = vocabulary
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
        self.ends = np.zeros(len(table) + 1, bool)
        for token, rank in table.items():
            self.ends[rank] = token.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n"))

    def ids(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def patient(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_buffer(self.model)


@lru_cache(maxsize=1)
def tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    """The tokenizer of a vocabulary, built once per process."""
    return Tokenizer(vocabulary)


def cut_places(sentence_end: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stream may be cut, ascending from 0, and the penalty of each."""
    n = len(sentence_end)
    penalty = np.full(n + 1, np.inf)
    penalty[np.flatnonzero(sentence_end) + 1] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    penalty[0] = 0
    at = np.flatnonzero(np.isfinite(penalty))
    gaps = np.diff(at)
    for i in np.flatnonzero(gaps > 2 * STRIDE):
        penalty[at[i] + STRIDE : at[i + 1] - STRIDE // 2 : STRIDE] = WORD_PENALTY
    at = np.flatnonzero(np.isfinite(penalty))
    return at, penalty[at]


def best_cuts(at: np.ndarray, penalty: np.ndarray, length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The cheapest choice of places, first and last included, at most ``length`` apart."""
    places, before = at.tolist(), [0]
    queue = deque([(0.0, 0, 0)])
    for j, (place, cost) in enumerate(zip(places[1:], penalty.tolist()[1:]), 1):
        while queue[0][1] < place - length:
            queue.popleft()
        least, _, i = queue[0]
        before.append(i)
        value = cost + length + least
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = before[j]
    return np.array([0, *reversed(cuts)], np.int64)


def pack(documents: list[np.ndarray], ends: np.ndarray, length: int = SEQUENCE_TOKENS) -> dict[str, np.ndarray | list]:
    """Pieces of ``documents`` (token ids, end id included) as columns; ``document`` is the list index."""
    stream = np.concatenate(documents).astype("<u4")
    doc_stops = np.cumsum([len(d) for d in documents])
    doc_starts = np.concatenate(([0], doc_stops[:-1]))
    cuts = best_cuts(*cut_places(ends[stream], doc_stops), length)
    starts = np.union1d(doc_starts, cuts[:-1])
    stops = np.append(starts[1:], len(stream))
    document = np.searchsorted(doc_starts, starts, "right") - 1
    sequence = np.searchsorted(cuts, starts, "right") - 1
    return {
        "document": document,
        "start": starts - doc_starts[document],
        "length": stops - starts,
        "ids_crc32": [zlib.crc32(stream[a:b].tobytes()) for a, b in zip(starts.tolist(), stops.tolist())],
        "doc_tokens": (doc_stops - doc_starts)[document],
        "sequence": sequence,
        "offset": starts - cuts[sequence],
        "stream": stream,
    }


def packed(
    documents: DataFrame,
    vocabulary: Vocabulary,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens`` (the document's
    ids with its end id), ``sequence_id``, ``offset`` (place in the sequence, gapless from 0)
    and, with ``with_ids``, ``ids``. A NULL
    or empty text is its end id alone; repeated rows are packed each time.
    """
    if not vocabulary.ranks:
        raise ValueError("the rank file is empty")
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {PIECES}" + ", ids array<int>" * with_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary)
        next_id = TaskContext.get().partitionId() << 33
        held: list[np.ndarray] = []
        ids: list = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_id, held, ids, size
            columns = pack(held, encoder.ends, length)
            key = pa.array(ids, type=id_type).take(pa.array(columns["document"]))
            names = ["start", "length", "ids_crc32", "doc_tokens", "sequence", "offset"]
            arrays = [key, *[pa.array(columns[n] + next_id if n == "sequence" else columns[n], pa.int64()) for n in names]]
            if with_ids:
                # The pieces lie in the stream one after the other.
                stops = np.append(0, np.cumsum(columns["length"])).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(stops, columns["stream"].view(np.int32)))
            next_id += int(columns["sequence"][-1]) + 1
            held, ids, size = [], [], 0
            return pa.RecordBatch.from_arrays(arrays, [f.split()[0] for f in schema.split(", ")])

        for batch in slices(batches):
            id_type = batch.column(0).type
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = encoder.ids(value)
                held.append(np.append(tokens, END_ID))
                ids.append(key)
                size += len(tokens) + 1
                if size >= CHUNK_TOKENS:
                    yield flush()
        if held:
            yield flush()

    return rows.mapInArrow(run, schema)


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary's files in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Vocabulary(*[Path(folder, name).read_bytes() for name in (RANKS, MODEL)])


def packed_documents(spark: SparkSession, lake: str) -> DataFrame:
    """The documents of the lake packed into sequences, without the ids themselves."""
    return packed(read_table(spark, lake, "documents"), read_vocabulary(), with_ids=False)
