"""Exact duplicates: one document stays of all whose texts are the same.

Texts are the same when they are identical after each run of white space (space, tab, line
feed, vertical tab, form feed, carriage return) is replaced by one space. NULL is the empty
text.

Copies are combined in three steps, each grouping on the digest *and* the whole text, so
texts are never merged because of their digest alone:

1. every task combines its own rows, so a text leaves a task once however often it occurs;
2. these local results meet under the digest and one of ``salts`` salts taken from the
   task, so the copies of one text are spread over many reducers;
3. the winners of the salts, at most ``salts`` rows for a text, are combined.

Documents then look up their text's result by digest, length and a second hash, without
moving any text; Spark splits a digest that holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.sources.lake import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 64


def normalised(text: str) -> Column:
    """The text that is compared."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), WHITE_SPACE, " ")


def _keyed(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    rows = documents.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("content"))
    return rows.withColumn("digest", F.unhex(F.sha2("content", 256)))


def exact_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS
) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest document id among the ``group_size`` rows with the same text,
    and ``kept`` says whether this row has it. Rows that repeat an id and its text are equal
    here too; a NULL id is kept only if its text has no other id. Other columns are ignored.
    """
    local = _keyed(documents, doc_id, text).withColumn("salt", F.spark_partition_id() % salts)
    salted = local.groupBy("digest", "content", "salt").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = salted.groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    identity = [F.col("digest"), F.length("content").alias("size"), F.xxhash64("content").alias("second")]
    rows = _keyed(documents, doc_id, text).select("doc_id", *identity)
    found = rows.join(groups.select(*identity, "keep_id", "group_size"), ["digest", "size", "second"])
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, lake: str) -> DataFrame:
    """Exact duplicates among the documents of the lake."""
    return exact_duplicates(read_table(spark, lake, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH keyed AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept,
       sha256(content) AS text_sha256
FROM keyed
WINDOW same_text AS (PARTITION BY content)
"""
