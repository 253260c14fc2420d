"""Similarity join, manifest and hard negatives against brute force over invented rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemarts.llm import hard_negatives as mining
from lakemarts.llm import set_similarity as joining
from lakemarts.llm.hard_negatives import hard_negatives
from lakemarts.llm.manifest import manifest
from lakemarts.llm.set_similarity import similar_sets, shingle_set


def families(seed: int, count: int) -> dict[int, str]:
    """Made-up texts, some of which are earlier ones with a few words changed, so that chains of links arise."""
    rng = random.Random(seed)
    texts: list[list[str]] = []
    for _ in range(count):
        if texts and rng.random() < 0.7:
            words = list(rng.choice(texts))
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
        else:
            words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([1, 3, 4, 9, 60, 60, 60, 300]))]
        texts.append(words)
    return {i: " ".join(words) for i, words in enumerate(texts)}


def components_by_brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            one, other = sorted((root[a], root[b]))
            root = {i: one if r == other else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize("block", [1 << 21, 5])
def test_components_of_linked_sets_match_brute_force(spark, monkeypatch, block):
    """With small blocks every cell and family is dealt out to several tasks."""
    monkeypatch.setattr(joining, "CELL", min(4096, block))
    monkeypatch.setattr(joining, "FAMILY", 20 * block)
    texts: dict = families(1, 300) | {1000: None, 1001: "", 1002: " \n", 1003: "one", 1004: "ONE", 1005: "Ä", 1006: "ä"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets(rows).collect()}
    expected = components_by_brute_force(texts)
    assert found == expected
    assert sum(c != i for i, (_, c) in expected.items()) > 50


def test_count_tree_rules_out_no_linked_set():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**64, 400, np.uint64)) for _ in range(40)]
    sets += [np.unique(np.append(s[:-20], rng.integers(0, 2**64, 20, np.uint64))) for s in sets]
    tree = joining.CountTree(np.array([joining.point(s, 0) for s in sets]), np.array([len(s) for s in sets]), 85)
    for i, s in enumerate(sets):
        linked = {j for j, t in enumerate(sets) if 100 * len(np.intersect1d(s, t)) >= 85 * len(np.union1d(s, t))}
        assert linked <= set(tree.near(i, np.ones(len(sets), bool))) and len(linked) > 1


def test_odd_rows_of_the_similarity_join(spark):
    schema = "doc_id long, text string, id string, hash int, content int, root long, n string"
    rows = [(3, "a b c d e", "x", 1, 1, 9, "y"), (3, "a b c d e", "x", 1, 1, 9, "y"), (None, "a b c d e", *[None] * 5), (None, None, *[None] * 5), (5, "word " * 300_000, *[None] * 5)]
    found = sorted(similar_sets(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert sorted(map(tuple, found), key=str) == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (None, 0, None), (5, 1, 5)], key=str)
    assert similar_sets(spark.createDataFrame([], schema)).collect() == []
    assert len(shingle_set(b"one two three")) == 1


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_brute_force(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and for each leaf the digests left and right of it on every level."""
    ways: list = [[] for _ in leaves]
    at, nodes = list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, k in enumerate(at):
            start = k // 16 * 16
            ways[i].append(("".join(nodes[start:k]), "".join(nodes[k + 1 : start + 16])))
            at[i] = k // 16
        nodes = [digest(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], ways


def test_manifest_matches_brute_force_and_shows_changed_rows(spark):
    """Sources of 1, 16, 17 and 300 rows, one of them NULL."""
    sizes = {None: 17, "": 1, "b": 300, "é": 16}
    rows = [(i * 7 % 1009, s, None if i % 5 == 0 else f"text {i}") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    # Every ninth text was changed on its way; made up for the test.
    received = table.withColumn("again", F.when(F.col("doc_id") % 9 == 0, F.concat(F.lit("!"), F.coalesce("text", F.lit("")))).otherwise(F.col("text")))
    found = {r.doc_id: r for r in manifest(received, fields=["doc_id", "text"], received={"text": "again"}).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for source in sizes:
        own = sorted((i, digest(field(i), field(t))) for i, s, t in rows if s == source)
        trees[source] = own, *tree_by_brute_force([d for _, d in own])
    root, tops = tree_by_brute_force([top for _, top, _ in trees.values()])
    for (own, subroot, ways), above in zip(trees.values(), tops):
        for (i, leaf), way in zip(own, ways):
            r = found.pop(i)
            assert (r.leaf, r.subroot, r.root) == (leaf, subroot, root)
            assert r.proof == digest(*itertools.chain(*way, *above))
            assert r.verified == (i % 9 != 0) == (r.folded_root == root)
    assert not found


def test_odd_rows_of_the_manifest(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, digest int, tree int, lo int, n int, way int"
    rows = [(None, None, None, None, None, 1, 1, 1, 1, 1), (4, "a", "en", 3, "abc", 1, 1, 1, 1, 1), (4, "a", "en", 3, "abc", 2, 2, 2, 2, 2), (5, "a", None, 9**6, "long " * 400_000, *[None] * 5)]
    found = manifest(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert len({r.leaf for r in found}) == 3
    assert manifest(spark.createDataFrame([], schema)).collect() == []
    alone = manifest(spark.createDataFrame(rows[1:2], schema)).first()
    assert alone.leaf == alone.subroot == alone.root == alone.folded_root and alone.proof == digest()


def negatives_by_brute_force(rows: list) -> set:
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, own, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, label) for i, label, v in rows)
        for p, positive, _ in [x for x in scored if x[2] == own and x[1] != anchor][:5]:
            fitting = [(n, i) for n, i, label in scored if label != own and 80 * -p <= 100 * -n <= 100 * -p]
            found |= {(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(fitting[:5])}
    return found


@pytest.mark.parametrize("anchors", [2048, 7])
def test_hard_negatives_match_brute_force(spark, monkeypatch, anchors):
    """Vectors lie close together and some are equal, so that scores tie; with small blocks there are several."""
    monkeypatch.setattr(mining, "ANCHORS", anchors)
    rng = random.Random(4)
    rows: list = [(i, rng.randrange(3), [rng.choice([0.1, 0.2, 0.5, -0.1]) + i % 3 for _ in range(5)]) for i in range(400)]
    rows += [(1000, None, [1.0] * 5), (1010, 1, None), (1020, 1, [1.0, None]), (1030, 1, [math.nan]), (1040, 2, [math.inf]), (None, 1, [1.0]), (1050, 1, []), (1060, 0, [3.5])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("x")).withColumn("score", F.lit(1))
    found = [tuple(r) for r in hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == negatives_by_brute_force(rows)


def test_no_vectors_give_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<double>")
    assert hard_negatives(none, F.col("vec_id") % 10 == 0).collect() == []
