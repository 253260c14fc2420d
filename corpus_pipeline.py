"""From raw documents to packed training sequences.

Each stage is a function ``(spark, documents, lake)``; its result is written as Parquet and read
back as the documents of the next. All stages but the last return rows of ``documents`` with its
columns unchanged. A stage finds the ids it rejects and removes them, so rows with a NULL id,
about which no decision can be recorded, stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.contamination import contamination
from lakemarts.llm.exact_duplicates import exact_duplicates
from lakemarts.llm.near_duplicates import near_duplicates
from lakemarts.llm.packing import packed, read_vocabulary
from lakemarts.llm.quality import quality
from lakemarts.llm.text import saved
from lakemarts.sources.lake import read_table


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """``documents`` without the ids in ``rejected``, which grow with the documents and are never broadcast."""
    ids = rejected.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    return documents.join(ids.hint("merge"), "doc_id", "left_anti").select(*documents.columns)


def good_documents(spark: SparkSession, documents: DataFrame, lake: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    judged = quality(documents, read_table(spark, lake, "labels"), F.col("source"), F.col("lang"))
    return _without(documents, judged.where(~F.col("kept")))


def distinct_documents(spark: SparkSession, documents: DataFrame, lake: str) -> DataFrame:
    """One document of each text. Rows that repeat both id and text are one document."""
    copies = exact_duplicates(documents).where(~F.col("kept"))
    return _without(documents, copies).dropDuplicates(["doc_id", "text"])


def dissimilar_documents(spark: SparkSession, documents: DataFrame, lake: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(documents, near_duplicates(documents).where(~F.col("kept")))


def uncontaminated_documents(spark: SparkSession, documents: DataFrame, lake: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = contamination(documents, read_table(spark, lake, "benchmark"))
    return _without(documents, found.where("contaminated"))


def training_sequences(spark: SparkSession, documents: DataFrame, lake: str) -> DataFrame:
    """The documents' token ids, packed into sequences."""
    return packed(documents, read_vocabulary())


STAGES = [
    ("quality", good_documents),
    ("exact_duplicates", distinct_documents),
    ("near_duplicates", dissimilar_documents),
    ("decontamination", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, lake: str) -> DataFrame:
    """All stages over the documents of the lake."""
    documents = read_table(spark, lake, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, lake), name)
    return documents
