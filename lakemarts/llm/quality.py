"""Document quality: evidence in the text combined with what the document's site is like.

A logistic classifier on simple properties of the text gives each document's odds of being
good. Those odds leave out where the document comes from. A site's share of good documents,
and within it the share of each of its sections, say more, but only when there are enough
documents. So the shares are shrunk: a section's towards its site's, a site's towards the
corpus's, each as a posterior mean whose prior counts as a number of documents. A
document's odds are then moved by the ratio of its section's odds to the corpus's.

How many documents a prior counts as is learned from the corpus: the spread of documents within
a group, divided by the spread between groups that chance does not explain. Where sites are much
alike, a site needs many documents to stand out; where they differ, a few are enough.

Shares and spreads come from sums over all documents, grouped per section and combined upwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.text import as_bytes, saved, slices, words
from lakemarts.sources.lake import read_table

# The classifier is fitted on at most so many labelled documents, those with the smallest hash of their id.
TRAINING_ROWS = 20_000
# Bounds of what a prior may count as, in documents. The upper one stands for groups that do not differ.
LEAST_PRIOR, MOST_PRIOR = 1.0, 1e6
REJECT_BELOW = 0.5
UPPER = bytes(range(0x41, 0x5B))
SYMBOLS = b"#$%&*+<=>@[]^_{|}~\\/"
MARKS = b"!?;:"
DIGITS = b"0123456789"
PROPERTIES = 9


def properties(text: bytes) -> list[float]:
    """Numbers that tell prose from junk, none of which needs to know the language."""
    size = len(text) + 1
    tokens = words(text)
    n = len(tokens) + 1

    def share(of: bytes) -> float:
        return (len(text) - len(text.translate(None, of))) / size

    lines = text.split(b"\n")
    repeats = sum(a == b for a, b in zip(tokens, tokens[1:]))
    return [
        min(np.log(n), 5.0),
        share(UPPER),
        share(SYMBOLS),
        share(MARKS),
        share(DIGITS),
        len(set(tokens)) / n**0.9,
        repeats / n,
        sum(map(len, tokens)) / n / 10,
        1 - len(set(lines)) / len(lines),
    ]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the intercept last."""
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([(x - center) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (p - y) / len(y) + ridge * w
        curve = (z * (p * (1 - p))[:, None]).T @ z / len(y) + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    weights = w[:-1] / scale
    return np.append(weights, w[-1] - weights @ center)


def with_properties(documents: DataFrame, keep: list[Column], text: str, weights: np.ndarray | None = None) -> DataFrame:
    """``keep`` with ``properties``, or with ``log_odds`` once there are weights."""
    rows = documents.select(*keep, as_bytes(text).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_text").schema.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([properties(t) for t in batch.column(batch.num_columns - 1).to_pylist()])
            if weights is None:
                result = pa.array(list(found), pa.list_(pa.float64()))
            else:
                result = pa.array(np.clip(found @ weights[:-1] + weights[-1], -20, 20), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], result], [*batch.schema.names[:-1], "result"])

    kind, name = ("array<double>", "properties") if weights is None else ("double", "log_odds")
    return rows.mapInArrow(run, f"{fields}, result {kind}").withColumnRenamed("result", name)


def learn(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> np.ndarray:
    """Classifier weights from at most ``training_rows`` labelled documents.

    If these do not hold both labels, every text gets the same odds, even ones without any label.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("good"))
        .orderBy(F.xxhash64("_id"), "_id", "good")
        .limit(training_rows)
    )
    # At most training_rows pairs of numbers.
    texts = documents.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_content"))
    labelled = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
    rows = with_properties(labelled, [F.col("good")], "_content").toPandas()
    if rows["good"].nunique() < 2:
        good = rows["good"].sum()
        return np.append(np.zeros(PROPERTIES), np.log((good + 0.5) / (len(rows) - good + 0.5)))
    return fit_logistic(np.array(rows["properties"].tolist()), rows["good"].to_numpy())


def prior_weight(groups: DataFrame, parent: str | None = None) -> float:
    """The documents that a prior counts as, from ``n``, ``good`` and ``squares`` (sums of shares and their squares) of each group.

    Without ``parent`` the groups are compared with the mean of all, else with that of the groups
    with the same parent. It is the variance within groups over the variance between them, both
    estimated without bias from the sums of squares. If nothing can be estimated, groups count as alike.
    """
    above = groups.groupBy(*[parent] if parent else []).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum(F.col("squares") - F.col("good") ** 2 / F.col("n")).alias("within"),
        (F.sum(F.col("good") ** 2 / F.col("n")) - F.sum("good") ** 2 / F.sum("n")).alias("between"),
        (F.sum("n") - F.sum(F.col("n") ** 2) / F.sum("n")).alias("size"),
    )
    t = above.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in above.columns if c != parent], F.count("*").alias("parents")).first()
    if t["n"] <= t["groups"] or t["size"] <= 0:
        return MOST_PRIOR
    within = max(t["within"], 0.0) / (t["n"] - t["groups"])
    between = (t["between"] - (t["groups"] - t["parents"]) * within) / t["size"]
    return min(max(within / between, LEAST_PRIOR), MOST_PRIOR) if between > 0 else MOST_PRIOR


def site_shares(scored: DataFrame) -> DataFrame:
    """``host, path, shift``: how far the log-odds of a section's documents are moved."""
    log_odds = lambda p: F.log(p / (1 - p))
    shrunk = lambda weight, prior: (F.col("good") + F.lit(weight) * prior) / (F.col("n") + weight)
    share = 1 / (1 + F.exp(-F.col("log_odds")))
    sums = lambda *columns: [F.sum(c).alias(c) for c in columns]
    sections = saved(
        scored.groupBy("host", "path").agg(F.sum(share).alias("good"), F.sum(share**2).alias("squares"), F.count("*").alias("n")), "sections"
    )
    hosts = sections.groupBy("host").agg(*sums("good", "squares", "n"))
    corpus = hosts.agg(*sums("good", "n")).first()
    # Kept off 0 and 1, where log-odds are infinite.
    overall = F.lit(((corpus["good"] or 0.0) + 0.5) / ((corpus["n"] or 0) + 1))
    hosts = hosts.select(F.col("host").alias("_host"), shrunk(prior_weight(hosts), overall).alias("host_share"))
    joined = sections.join(hosts, sections["host"].eqNullSafe(hosts["_host"]))
    section_share = shrunk(prior_weight(sections, "host"), F.col("host_share"))
    return joined.select("host", "path", (log_odds(section_share) - log_odds(overall)).alias("shift"))


def quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    reject_below: float = REJECT_BELOW,
) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, text_score, score, kept``.

    ``text_score`` is the probability of a good document by its text alone, ``score`` with its
    site's record, and ``kept`` whether ``score`` reaches ``reject_below``. NULL texts are
    empty; NULL hosts and paths are a site of their own.
    """
    weights = learn(documents, labels, doc_id, text)
    keep = [F.col(doc_id).alias("doc_id"), host.cast("string").alias("host"), path.cast("string").alias("path")]
    scored = saved(with_properties(documents, keep, text, weights), "quality")
    shares = saved(site_shares(scored), "sites").withColumnsRenamed({"host": "_host", "path": "_path"})
    same = scored["host"].eqNullSafe(shares["_host"]) & scored["path"].eqNullSafe(shares["_path"])
    probability = lambda x: 1 / (1 + F.exp(-x))
    return scored.join(shares, same).select(
        "doc_id",
        probability(F.col("log_odds")).alias("text_score"),
        probability(F.col("log_odds") + F.col("shift")).alias("score"),
        (probability(F.col("log_odds") + F.col("shift")) >= reject_below).alias("kept"),
    )


def document_quality(spark: SparkSession, lake: str) -> DataFrame:
    """The quality of each document of the lake; a source is a site and its languages are the sections."""
    documents = read_table(spark, lake, "documents")
    return quality(documents, read_table(spark, lake, "labels"), F.col("source"), F.col("lang"))
