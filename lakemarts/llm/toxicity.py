"""Toxicity of texts by their nearest labelled examples.

The examples are labelled documents. A term is a word or the beginning of one, since insults
are inflected and compounded, and how densely it occurs: ``scum*`` is in a text that has
``scum`` twice per :data:`DENSITY` words. Only terms that tell toxic examples from others say
anything, so those that occur in clearly more of the toxic ones make up the vocabulary;
everything else in a long text would drown them. Texts and examples are TF-IDF vectors over
it, with document frequencies counted over all documents. A text's score is the vote of the
examples with the highest cosine, each weighted by it, together with the toxic share among
examples without any such term, which counts as one vote and is all that a text without such
terms has.

The examples lie in an inverted index in blocks, each with the greatest weight of every term
in it. The products of these with a text's weights bound the cosine of all examples in a
block, so blocks that cannot hold one of the nearest are skipped and the result is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.languages import held_out
from lakemarts.llm.text import as_bytes, slices, term_counts, words
from lakemarts.sources.lake import read_table

# At most so many labelled documents are examples, those with the smallest hash of their id.
EXAMPLES = 20_000
VOCABULARY = 1_000
# A term must be this significant (twice the log-likelihood ratio) and in this share of the toxic examples.
SIGNIFICANCE = 30.0
LEAST_SHARE = 0.02
BEGINNINGS = (4, 6)
DENSITY = 300
MOST_DENSE = 4
NEIGHBOURS = 15
BLOCK = 64


def terms_of(text: bytes, vocabulary: frozenset[bytes] | None = None) -> set[bytes]:
    """The terms of a text, or those in ``vocabulary``, which must hold the plain form of every dense one."""
    tokens = words(text)
    stems: Counter = Counter()
    for word, n in Counter(tokens).items():
        for stem in {word, *[word[:k] for k in BEGINNINGS]}:
            if vocabulary is None or stem in vocabulary:
                stems[stem] += n
    per = max(1.0, len(tokens) / DENSITY)
    found = {stem + b"*" * i for stem, n in stems.items() for i in range(max(1, min(MOST_DENSE, int(n / per))))}
    return found if vocabulary is None else found & vocabulary


def unit_vector(found: Iterable[bytes], terms: Mapping[bytes, int], idf: np.ndarray) -> np.ndarray:
    """The TF-IDF vector of a text's terms, of length 1; how often a term occurs is in the terms themselves."""
    v = np.zeros(len(idf), np.float32)
    at = [terms[t] for t in found]
    v[at] = idf[at]
    return v / max(float(np.linalg.norm(v)), 1e-9)


@dataclass
class ExampleIndex:
    """Unit vectors of the examples that have a term, in blocks, with each block's greatest weights."""

    terms: dict[bytes, int]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    prior: float
    known: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.vocabulary = frozenset(self.terms)
        starts = np.arange(0, len(self.ids), BLOCK)
        self.greatest = np.maximum.reduceat(self.vectors, starts, axis=0) if len(starts) else self.vectors

    def nearest(self, v: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples with a cosine above 0; ties go to the first."""
        at, used = np.zeros(0, np.int64), np.flatnonzero(v)
        cosine, bounds = np.zeros(0, np.float32), self.greatest[:, used] @ v[used]
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(at) == k and bounds[block] < cosine[-1] - 1e-6:
                break
            rows = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.ids)))
            at, cosine = np.append(at, rows), np.append(cosine, self.vectors[rows][:, used] @ v[used])
            order = np.lexsort((at, -cosine.round(6)))[:k]
            at, cosine = at[order], cosine[order]
        return at[cosine > 0], cosine[cosine > 0]

    def score(self, text: bytes) -> tuple[float, list[int]]:
        """The toxic share of the vote, and the ids of the nearest toxic examples."""
        found = frozenset(terms_of(text, self.vocabulary))
        if not found:
            return self.prior, []
        if found not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            at, cosine = self.nearest(unit_vector(found, self.terms, self.idf))
            votes = float(cosine @ self.labels[at]) + self.prior
            self.known[found] = votes / (float(cosine.sum()) + 1), self.ids[at][self.labels[at] == 1][:5].tolist()
        return self.known[found]


def telling_terms(counts: DataFrame) -> list[bytes]:
    """Terms that are in clearly more of the toxic texts (group 1) than of the others, the most telling first."""
    sizes = {r["group"]: r["n"] for r in counts.where(F.col("term").isNull()).collect()}
    if len(sizes) < 2:
        return []
    toxic, other = float(sizes[1]), float(sizes[0])
    by_term = counts.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.sum(F.when(F.col("group") == 1, F.col("n")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("group") == 0, F.col("n")).otherwise(0)).alias("b"),
    )
    part = lambda n, size: F.when(n > 0, n * F.log(n * (toxic + other) / (size * (F.col("a") + F.col("b"))))).otherwise(0.0)
    told = by_term.withColumn("g2", 2 * (part(F.col("a"), toxic) + part(F.col("b"), other)))
    chosen = told.where(
        (F.col("g2") >= SIGNIFICANCE) & (F.col("a") / toxic >= LEAST_SHARE) & (F.col("a") / toxic > 3 * F.col("b") / other)
    )
    terms = [bytes(r["term"]) for r in chosen.orderBy(F.desc("g2"), "term").limit(VOCABULARY).collect()]
    return list(dict.fromkeys(t for dense in terms for t in (dense.rstrip(b"*"), dense)))


def learn(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", examples: int = EXAMPLES
) -> ExampleIndex:
    """The index of at most ``examples`` labelled documents; of equal texts one is an example."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(examples)
    )
    texts = documents.select(F.col(doc_id).alias("_doc"), as_bytes(text).alias("_text"))
    # At most ``examples`` pairs of numbers.
    labelled = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).dropDuplicates(["_text"])
    terms = telling_terms(term_counts(labelled, "_label", terms_of))
    vocabulary = frozenset(terms)
    everywhere = term_counts(texts.withColumn("_all", F.lit(0)), "_all", lambda t: terms_of(t, vocabulary))
    frequency = {r["term"] and bytes(r["term"]): r["n"] for r in everywhere.collect()}
    total = frequency.get(None, 0)
    idf = np.array([np.log((total + 1) / (frequency.get(t, 0) + 1)) + 1 for t in terms])

    def vocabulary_only(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept = [sorted(terms_of(x, vocabulary)) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(kept, pa.list_(pa.binary()))], ["id", "label", "terms"])

    rows = (
        labelled.select(F.col("_id").cast("long"), "_label", "_text")
        .mapInArrow(vocabulary_only, "id long, label int, terms array<binary>")
        .collect()
    )
    with_terms = sorted((r for r in rows if r["terms"]), key=lambda r: (r["terms"], r["id"]))
    without = [r["label"] for r in rows if not r["terms"]]
    places = {t: i for i, t in enumerate(terms)}
    vectors = [unit_vector(map(bytes, r["terms"]), places, idf) for r in with_terms]
    return ExampleIndex(
        places,
        idf,
        np.array([r["id"] for r in with_terms], np.int64),
        np.array([r["label"] for r in with_terms], np.float32),
        np.stack(vectors) if vectors else np.zeros((0, len(terms)), np.float32),
        (sum(without) + 0.5) / (len(without) + 1) if rows else 0.0,
    )


def toxicity(documents: DataFrame, index: ExampleIndex, keep: list[Column], text: str = "text") -> DataFrame:
    """``keep`` of each row with ``score`` (0 to 1), ``predicted`` (1 from 0.5) and ``evidence``.

    ``evidence`` lists the nearest toxic examples. A NULL text is empty and has the score of a
    text without telling terms.
    """
    rows = documents.select(*keep, as_bytes(text).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_text").schema.fields)
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shared.value.score(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
            scores = [min(1.0, s) for s, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array(scores, pa.float64()),
                    pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                    pa.array([e for _, e in found], pa.list_(pa.int64())),
                ],
                [*batch.schema.names[:-1], "score", "predicted", "evidence"],
            )

    return rows.mapInArrow(run, f"{fields}, score double, predicted int, evidence array<long>")


def document_toxicity(spark: SparkSession, lake: str) -> DataFrame:
    """The toxicity of each document of the lake, learned from the labels of documents not held out."""
    documents = read_table(spark, lake, "documents")
    labels = read_table(spark, lake, "labels").where(~held_out())
    return toxicity(documents, learn(documents, labels), [F.col("doc_id"), held_out().alias("held_out")])
