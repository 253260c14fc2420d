"""The languages of a text, as a mixture.

Each language is a distribution over hashed byte trigrams of lower-cased letters, counted over
all training texts. A text is a mixture of languages: expectation-maximisation estimates the
share of each. A language stays in the mixture only if the text is likelier with it by more
than a penalty that grows with the text's length (half the logarithm of its trigrams, as in the
Bayesian information criterion), so a few chance trigrams add no language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.text import slices
from lakemarts.sources.lake import read_table

FEATURES = 1 << 15
SMOOTHING = 0.5
ROUNDS = 12
UNDETERMINED = "und"
# ASCII letters and the bytes of all other characters stay; the rest separates words.
LETTER_BYTES = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """The hashed trigrams of a text, with a space between words and at both ends."""
    data = b" " + b" ".join(text.lower().encode().translate(LETTER_BYTES).split()) + b" "
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    return (((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order and the probability of each trigram in each of them."""

    names: tuple[str, ...]
    likelihood: np.ndarray  # FEATURES x languages


def learn(training: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the trigrams of all ``training`` texts by language; rows without a language are left out.

    The driver receives one count per language and trigram hash, however many texts there are.
    """
    rows = training.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text")
    )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for name, value in zip(*[c.to_pylist() for c in batch.columns]):
                if name not in totals:
                    totals[name] = np.zeros(FEATURES, np.int64)
                totals[name] += np.bincount(trigrams(value), minlength=FEATURES)
        for name, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(n[at])], ["language", "feature", "n"])

    counted = rows.mapInArrow(count, "language string, feature long, n long").groupBy("language", "feature").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    names = tuple(sorted(table["language"].unique()))
    counts = np.full((FEATURES, len(names)), SMOOTHING)
    languages = np.array([names.index(x) for x in table["language"]], np.int64)
    counts[table["feature"].to_numpy(np.int64), languages] += table["n"]
    return LanguageModel(names, counts / counts.sum(axis=0))


def _fit(counts: np.ndarray, likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages by expectation-maximisation, and the log-likelihood."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(ROUNDS if len(share) > 1 else 1):
        weighted = counts / (likelihood @ share)
        share = share * (weighted @ likelihood) / counts.sum()
    return share, float(counts @ np.log(likelihood @ share))


def mixture(text: str, model: LanguageModel) -> dict[str, float]:
    """The languages of a text with their shares, largest first; none if it has no letter."""
    if not model.names or not any(map(str.isalpha, text)):
        return {}
    grams, counts = np.unique(trigrams(text), return_counts=True)
    chosen = np.arange(len(model.names))
    likelihood, counts = model.likelihood[grams], counts.astype(float)
    penalty = 0.5 * np.log(counts.sum()) + 1
    share, fit = _fit(counts, likelihood)
    while len(chosen) > 1:
        rest = np.delete(np.arange(len(chosen)), share.argmin())
        fewer, without = _fit(counts, likelihood[:, rest])
        if fit - without > penalty:
            break
        chosen, likelihood, share, fit = chosen[rest], likelihood[:, rest], fewer, without
    order = np.argsort(-share, kind="stable")
    return {model.names[chosen[i]]: float(share[i]) for i in order}


def identified(documents: DataFrame, model: LanguageModel, keep: list[Column], text: str = "text") -> DataFrame:
    """``keep`` of each row with ``lang_pred``, ``score`` (its share) and ``languages`` (all shares).

    A text that is NULL or has no letter is ``und`` with score 0. Only the text is looked at.
    """
    rows = documents.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    kept = rows.drop("_text")
    model_on_executors = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [mixture(t, model_on_executors.value) for t in batch.column(batch.num_columns - 1).to_pylist()]
            first = [next(iter(m.items()), (UNDETERMINED, 0.0)) for m in found]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([name for name, _ in first], pa.string()),
                    pa.array([min(1.0, share) for _, share in first], pa.float64()),
                    pa.array([list(m.items()) for m in found], pa.map_(pa.string(), pa.float64())),
                ],
                [*batch.schema.names[:-1], "lang_pred", "score", "languages"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return rows.mapInArrow(run, f"{fields}, lang_pred string, score double, languages map<string,double>")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, lake: str) -> DataFrame:
    """The main language of each document of the lake, learned from the documents not held out."""
    documents = read_table(spark, lake, "documents")
    model = learn(documents.where(~held_out()))
    return identified(documents, model, [F.col("doc_id"), held_out().alias("held_out")])
