"""Every corpus operator on missing, empty, very long and repeated texts, and on empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakemarts.llm.contamination import contamination
from lakemarts.llm.exact_duplicates import exact_duplicates
from lakemarts.llm.languages import identified, learn
from lakemarts.llm.licenses import licenses
from lakemarts.llm.near_duplicates import near_duplicates
from lakemarts.llm.packing import packed, read_vocabulary
from lakemarts.llm.quality import quality
from lakemarts.llm.repeated_passages import repeated_passages
from lakemarts.llm.secrets import secret_spans
from lakemarts.llm import toxicity

# Columns that the operators' own intermediate results could clash with.
SCHEMA = (
    "doc_id long, text string, lang string, source string, id long, hash long, content string, "
    "good double, label int, terms string, kept boolean, result double, row long, value string"
)
EXTRA = (7, 7, "x", 0.5, 1, "t", False, 0.1, 3, "v")
# Made up for the test.
LONG = "one very long text " * 20_000
TEXTS = [(1, None), (2, ""), (3, " \n\t"), (4, "!!! ???"), (5, LONG), (6, "ein Wort"), (6, "ein Wort"), (None, "no id"), (None, None), (7, "é")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "en" if i else None, None if i == 2 else "s", *EXTRA) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(5, 1, 0), (6, 0, 1), (7, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, None), (2, ""), (3, "ein Wort"), (None, "one very long")], "item_id long, text string")


OPERATORS = {
    "exact_duplicates": lambda d, l, b: exact_duplicates(d),
    "near_duplicates": lambda d, l, b: near_duplicates(d),
    "contamination": lambda d, l, b: contamination(d, b),
    "quality": lambda d, l, b: quality(d, l, F.col("source"), F.col("lang")),
    "licenses": lambda d, l, b: licenses(d, F.concat_ws("/", "source", "doc_id")),
    "languages": lambda d, l, b: identified(d, learn(d), [F.col("doc_id")]),
    "secrets": lambda d, l, b: secret_spans(d),
    "toxicity": lambda d, l, b: toxicity.toxicity(d, toxicity.learn(d, l), [F.col("doc_id")]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_has_a_result(documents, labels, benchmark, name):
    rows = OPERATORS[name](documents, labels, benchmark).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, _ in TEXTS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(nothing, labels, benchmark, name):
    assert OPERATORS[name](nothing, labels.limit(0), benchmark.limit(0)).collect() == []


def test_defined_results_of_odd_texts(documents, benchmark):
    copies = {(r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(documents).collect()}
    assert {(1, 1, 3), (2, 1, 3), (None, 1, 3), (3, 3, 1), (6, 6, 2)} <= copies
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(documents, benchmark).where("doc_id is not null").collect()}
    assert found == {1: (0, 0, []), 2: (0, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (80_000, 60_000, [""]), 6: (2, 2, ["3"]), 7: (1, 0, [])}


def test_packing_and_passages_of_odd_texts(spark, documents, nothing):
    ranks = read_vocabulary(os.environ["TOKENIZER_DIR"])
    pieces = packed(documents, ranks).collect()
    assert sum(p.length for p in pieces if p.doc_id == 1) == 1
    assert all(len(p.ids) == p.length <= 1024 for p in pieces)
    assert packed(nothing, ranks).collect() == []
    assert repeated_passages(documents).collect() == []
    assert repeated_passages(nothing).collect() == []


def test_pipeline_stages_take_odd_rows_and_empty_tables(spark, sf001, documents, nothing):
    """Rows with a NULL id stay; repeated rows and equal texts leave one document; columns are unchanged."""
    from corpus_pipeline import STAGES

    for name, stage in STAGES[:-1]:
        kept = stage(spark, documents, sf001)
        ids = [r.doc_id for r in kept.collect()]
        assert kept.columns == documents.columns
        assert ids.count(None) == 2
        if name == "exact_duplicates":
            assert ids.count(6) == 1 and 1 in ids and 2 not in ids
        assert stage(spark, nothing, sf001).collect() == []
    assert {p.doc_id for p in STAGES[-1][1](spark, documents, sf001).collect()} == {i for i, _ in TEXTS}
    assert STAGES[-1][1](spark, nothing, sf001).collect() == []
