"""The corpus operators on small invented texts, against brute force and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemarts.llm import toxicity
from lakemarts.llm.contamination import ItemIndex, covered
from lakemarts.llm.exact_duplicates import DOCUMENT_COPIES_SQL, document_copies
from lakemarts.llm.languages import identified, learn
from lakemarts.llm.licenses import Notices, licenses
from lakemarts.llm.near_duplicates import near_duplicates, similarity, weighted, FEATURES
from lakemarts.llm.notices import BSD_CONDITIONS, BSD_DISCLAIMER, MIT_TEXT, TEMPLATES
from lakemarts.llm.packing import best_cuts, packed, read_vocabulary, tokenizer
from lakemarts.llm.quality import LEAST_PRIOR, MOST_PRIOR, prior_weight, quality, site_shares
from lakemarts.llm.repeated_passages import repeated_passages
from lakemarts.llm.secrets import secret_spans
from lakemarts.llm.text import words
from table_compare import assert_matches_sql, duck_for


def prose(seed: int, words: int = 200, letters: str = "abcdefghij") -> list[str]:
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words)]


def table(spark, texts: dict[int, str]):
    return spark.createDataFrame([(i, t, "en", "s") for i, t in texts.items()], "doc_id long, text string, lang string, source string").repartition(4)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_copies_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert assert_matches_sql(document_copies(spark, folder), duck_for(folder), DOCUMENT_COPIES_SQL) > 0


def test_near_duplicates_are_grouped_and_others_left_alone(spark):
    texts = {}
    for base in range(0, 40, 4):
        words = prose(base)
        texts[base] = " ".join(words)
        texts[base + 1] = " ".join(words[:100] + ["changed"] + words[101:])
        texts[base + 2] = " ".join(words).upper() + "!"
        texts[base + 3] = " ".join(words[:60] + prose(base + 1000, 140))
    groups = {r.doc_id: (r.group_id, r.group_size, r.kept) for r in near_duplicates(table(spark, texts)).collect()}
    for base in range(0, 40, 4):
        assert [groups[base + i] for i in range(4)] == [(base, 3, True), (base, 3, False), (base, 3, False), (base + 3, 1, True)]


def test_large_group_of_near_copies_stays_together(spark):
    """What the copies share is common, what each changed is rare; the weights alone would part them."""
    base, texts = prose(5), {}
    for i in range(60):
        words = list(base)
        for at in (20 + i, 110 + i):
            words[at] = f"changed{i}at{at}"
        texts[i] = " ".join(words)
    texts |= {100 + i: " ".join(prose(2000 + i)) for i in range(100)}
    groups = {r.doc_id: r.group_id for r in near_duplicates(table(spark, texts)).collect()}
    assert groups == {i: 0 if i < 60 else i for i in texts}


def test_pairs_within_a_large_template_family_are_found(spark):
    """All texts share a template but are too different; only planted pairs share enough of the rest."""
    template, texts = prose(6, 174), {}
    for i in range(0, 400, 2):
        common = prose(5000 + i, 8) if i % 10 == 0 else []
        for j in (i, i + 1):
            texts[j] = " ".join(template + common + prose(7000 + j, 26 - len(common)))
    shingled = {i: weighted(t.encode(), np.ones(FEATURES))[0] for i, t in texts.items()}
    jaccard = lambda a, b: len(np.intersect1d(shingled[a], shingled[b])) / len(np.union1d(shingled[a], shingled[b]))
    assert jaccard(0, 1) >= 0.8 > 0.78 > jaccard(0, 2)
    groups = {r.doc_id: r.group_id for r in near_duplicates(table(spark, texts)).collect()}
    assert groups == {i: i - 1 if i % 10 == 1 else i for i in texts}


def test_a_line_repeated_many_times_does_not_make_texts_similar(spark):
    texts = {i: " ".join(prose(3000 + i, 60)) + "\nread on here." * 300 for i in range(20)}
    assert all(r.group_id == r.doc_id for r in near_duplicates(table(spark, texts)).collect())


def test_weighted_similarity_of_equal_weights_is_jaccard():
    a, b = prose(1), prose(1)[:150] + prose(2, 50)
    sets = [{tuple(x[i : i + 5]) for i in range(len(x) - 4)} for x in (a, b)]
    found = [weighted(" ".join(x).encode(), np.ones(FEATURES)) for x in (a, b)]
    assert similarity(*found) == pytest.approx(len(sets[0] & sets[1]) / len(sets[0] | sets[1]))


def test_passages_shared_by_documents_are_found_exactly(spark):
    passage = prose(7, 60)
    texts = {i: " ".join(prose(100 + i, 80) + passage + prose(200 + i, 80)) for i in range(30)}
    texts |= {i: " ".join(prose(300 + i) + passage[:40]) for i in range(30, 40)}
    found = repeated_passages(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.start_word, r.stop_word) for r in found) == [(i, 80, 140) for i in range(30)]
    assert all(r.other_id != r.doc_id and r.other_id < 30 for r in found)


def test_passages_ending_in_a_common_line_are_found(spark):
    """Texts with the same closing line and more of what follows it lie between the two that share the passage."""
    line, texts, expected = prose(8, 20), {}, []
    for i in range(0, 40, 2):
        passage = prose(8000 + i, 30) + line
        for j in (i, i + 1):
            texts[j] = " ".join(prose(8100 + j, 60) + passage + prose(8200 + j, 60))
            expected.append((j, 60, 110))
    texts |= {i: " ".join(prose(20_000 + i, 60) + line + prose(30_000 + i, 60)) for i in range(100, 400)}
    found = repeated_passages(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.start_word, r.stop_word) for r in found) == expected
    assert all(r.other_id == r.doc_id ^ 1 for r in found)


def test_passages_are_found_at_every_place_of_a_document(spark):
    """A line of the passage occurs earlier in each text, and the first text has the passage twice."""
    passage = prose(9, 50)
    texts = {i: " ".join(passage[:25] + prose(9100 + i, 60) + passage[25:] + prose(9200 + i, 60) + passage) for i in range(2)}
    texts[0] += " " + " ".join(prose(9300, 60) + passage)
    found = repeated_passages(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.start_word, r.stop_word) for r in found) == [(0, 170, 220), (0, 280, 330), (1, 170, 220)]


def test_shared_words_are_those_of_all_shared_windows(spark):
    """Against a search through every window of 50 words, on texts made of pieces that many of them use."""
    rng = random.Random(11)
    pieces = [prose(9400 + i, rng.choice([5, 12, 30, 49, 50, 70])) for i in range(12)]
    texts = {}
    for i in range(60):
        chosen = [rng.choice(pieces) if rng.random() < 0.7 else prose(rng.randrange(10**6), 20) for _ in range(rng.randrange(8))]
        texts[i] = [w for piece in chosen for w in piece]
    holders: dict[tuple[str, ...], set[int]] = {}
    for i, tokens in texts.items():
        for at in range(len(tokens) - 49):
            holders.setdefault(tuple(tokens[at : at + 50]), set()).add(i)
    expected = {
        (i, at + n) for i, tokens in texts.items() for at in range(len(tokens) - 49) if len(holders[tuple(tokens[at : at + 50])]) > 1 for n in range(50)
    }
    found = repeated_passages(table(spark, {i: " ".join(t) for i, t in texts.items()})).collect()
    assert len(expected) > 500
    assert {(r.doc_id, at) for r in found for at in range(r.start_word, r.stop_word)} == expected


def test_windows_of_items_are_found_as_by_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        # Few different words, so windows repeat and overlap.
        item, text = ([bytes([97 + rng.randrange(2)]) for _ in range(n)] for n in (rng.randrange(1, 9), 30))
        size = min(4, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
        hit = {j for i in range(len(text) - size + 1) if tuple(text[i : i + size]) in windows for j in range(i, i + size)}
        stretches, found = ItemIndex([("x", item)], {b"a": 3}, window=4).find(text)
        assert covered(stretches) == len(hit)
        assert found == ({"x"} if hit else set())


def test_secret_spans_count_code_points_and_owners(spark):
    # Made-up credentials.
    copied, own = "0123456789abcdef01234567", "fedcba9876543210fedcba98"
    rows = [(i, f"é {copied}", f"s{i}") for i in range(3)] + [(3, f'𝄞 API_KEY: "{own}" token=ab', "s3")]
    found = {r.doc_id: r for r in secret_spans(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (found[0].spans, found[0].n_live, found[0].n_examples) == ("hex:2:26", 0, 1)
    assert (found[3].spans, found[3].n_live) == ("assign:2:36,hex:12:36", 2)


def spans_by_search(text: str) -> list[str]:
    """The spans of the base kinds, found with Python's regular expressions."""
    kinds = [
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", r"(AKIA[A-Z0-9]+)", 20),
        ("hex", r"([0-9a-f]+)", 24),
    ]
    found = [(m.start(), i, m.end(), k) for i, (k, p, n) in enumerate(kinds) for m in re.finditer(p, text, re.ASCII) if len(m[1]) >= n]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]


def test_secret_spans_equal_a_plain_search(spark):
    # Made-up credentials between other pieces of text.
    pieces = ["password", "API_key", "Token", " ", ":", "=", '"', "'", "AKIA", "ABCDEFGH01234567", "0123456789abcdef", "89ab", "é", "𝄞", "\n", "x-", "ſecret"]
    rng = random.Random(5)
    texts = {i: "".join(rng.choices(pieces, k=rng.randrange(60))) for i in range(400)}
    for row in secret_spans(table(spark, texts)).collect():
        expected = spans_by_search(texts[row.doc_id])
        assert [s for s in row.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")] == expected
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(expected) == row.n_live + row.n_examples


def test_a_long_list_of_checksums_is_read_in_proportion_to_its_length(spark):
    # Made-up checksums; with work that grows with their square this would take many minutes.
    text = "\n".join(f"{i:032x}  file{i}" for i in range(100_000))
    row = secret_spans(table(spark, {1: text})).first()
    assert (row.n_hex, row.spans) == (100_000, ",".join(spans_by_search(text)))


def test_cuts_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(100):
        at = np.array([0, *sorted(rng.sample(range(1, 40), 12)), 40])
        if np.diff(at).max() > 10:
            continue
        penalty = np.array([0.0, *[rng.choice([0, 1, 5]) for _ in at[1:]]])
        best = [0.0]
        for j in range(1, len(at)):
            best.append(min(best[i] + 10 - (at[j] - at[i]) + penalty[j] for i in range(j) if at[j] - at[i] <= 10))
        cuts = best_cuts(at, penalty, 10)
        cost = sum(10 - d for d in np.diff(cuts)) + sum(penalty[np.searchsorted(at, c)] for c in cuts[1:])
        assert np.diff(cuts).max() <= 10 and cost == best[-1]


def test_packed_pieces_give_back_the_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 10 = 0")
    ranks = read_vocabulary(os.environ["TOKENIZER_DIR"])
    pieces = sorted(packed(documents, ranks).collect(), key=lambda r: (r.doc_id, r.start))
    ids: dict[int, list[int]] = {}
    for p in pieces:
        assert p.start == len(ids.setdefault(p.doc_id, []))
        ids[p.doc_id] += p.ids
    decode = tokenizer(ranks).encoding.decode
    assert {i: decode(x[:-1]) for i, x in ids.items()} == {r.doc_id: r.text for r in documents.collect()}
    by_sequence = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    for (a, start, length), (b, following, _) in zip(by_sequence, by_sequence[1:]):
        assert following == (start + length if a == b else 0)


def test_languages_and_mixtures_are_recognised(spark):
    # Two made-up languages with different letters.
    text = lambda seed, of: " ".join(prose(seed, 60, of))
    rows = [(i, text(i, "abcde"), "aa") for i in range(20)] + [(i, text(i, "vwxyz"), "vv") for i in range(20, 40)]
    model = learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = text(90, "abcde") + " " + text(91, "vwxyz")[:120]
    new = spark.createDataFrame([(1, text(77, "abcde")), (2, text(78, "vwxyz").upper()), (3, mixed), (4, "12 !")], "doc_id long, text string")
    found = {r.doc_id: r for r in identified(new, model, [F.col("doc_id")]).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "vv", "aa", "und"]
    assert [len(found[i].languages) for i in (1, 2, 3, 4)] == [1, 1, 2, 0]


def test_texts_with_very_long_white_space_are_packed(spark):
    """Both ways to the ids agree, and the one for long white space takes over where the other fails."""
    vocabulary = read_vocabulary(os.environ["TOKENIZER_DIR"])
    encoder = tokenizer(vocabulary)
    for text in ("It's  2 o'clock.\n\n\tYes  ", " " * 3000 + "x", "é ½\u3000\u3000 <|endoftext|>", ""):
        assert encoder.ids(text).tolist() == encoder.patient.encode(text, add_special_tokens=False).ids
    texts = {1: " " * 2_000_000 + "a", 2: "\n" * 1_000_000, 3: "short"}
    found = packed(table(spark, texts), vocabulary, with_ids=False).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    expected = {i: len(encoder.patient.encode(t, add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    assert {r.doc_id: r.n for r in found} == expected


def test_number_signs_are_no_letters(spark):
    learned = learn(table(spark, {1: "the quick brown fox"}))
    found = identified(table(spark, {1: "½ ²", 2: "① ②", 3: "12_!", 4: "ª"}), learned, [F.col("doc_id")]).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "und", 4: "en"}


def test_held_out_toxicity_and_quality(spark):
    """Toxic and other documents are measured apart, as few documents are toxic."""
    lake = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{lake}/{t}.parquet") for t in ("documents", "labels"))
    held = toxicity.held_out()
    tested = documents.join(labels.where(held).select("doc_id"), "doc_id", "left_semi")
    judged = toxicity.toxicity(tested, toxicity.learn(documents, labels.where(~held)), [F.col("doc_id")]).join(labels, "doc_id").collect()
    toxic, other = ([r.predicted for r in judged if r.toxic == x] for x in (1, 0))
    assert len(toxic) > 50 and np.mean(toxic) > 0.85
    assert len(other) > 500 and np.mean(other) < 0.01
    scored = quality(documents, labels.where(~held), F.col("source"), F.col("lang")).join(labels.where(held), "doc_id").collect()
    bad, good = ([r.kept for r in scored if r.quality == x] for x in (0, 1))
    assert len(bad) > 50 and np.mean(bad) < 0.05
    assert len(good) > 500 and np.mean(good) > 0.99


def test_prior_counts_as_many_documents_as_the_sites_spread_tells(spark):
    rng = np.random.default_rng(1)

    def groups(shares: np.ndarray, n: int):
        good = rng.binomial(n, shares)
        return spark.createDataFrame([(i % 7, n, float(g), float(g)) for i, g in enumerate(good)], "site int, n long, good double, squares double")

    # Shares drawn from a beta distribution whose parameters add up to 20.
    assert 15 < prior_weight(groups(rng.beta(8, 12, 2_000), 50)) < 27
    assert 15 < prior_weight(groups(rng.beta(8, 12, 2_000), 50), "site") < 27
    assert prior_weight(groups(np.full(2_000, 0.4), 50)) > 1_000
    assert prior_weight(groups(np.tile([0.0, 1.0], 50), 50)) == LEAST_PRIOR
    assert prior_weight(groups(np.array([0.5]), 50)) == prior_weight(groups(np.array([]), 1)) == MOST_PRIOR


def test_sparse_sections_stay_near_their_site(spark):
    # Two sites that differ, each with three large sections and a section of one document.
    rows = [(h, p, 3.0 if (i % 10 < 8) == (h == "good") else -3.0) for h in ("good", "bad") for p in "abc" for i in range(200)]
    rows += [("good", "new", -3.0), ("bad", "new", 3.0), (None, None, 0.0)]
    shift = {(r.host, r.path): r.shift for r in site_shares(spark.createDataFrame(rows, "host string, path string, log_odds double")).collect()}
    assert len(shift) == 9
    assert shift["good", "new"] > 0.5 and shift["bad", "new"] < -0.5
    assert abs(shift[None, None]) < 0.5


def test_nearest_examples_equal_a_full_search():
    rng = np.random.default_rng(4)
    vectors = (rng.random((500, 12)) * (rng.random((500, 12)) < 0.3)).astype(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    terms = {bytes([97 + i]): i for i in range(12)}
    index = toxicity.ExampleIndex(terms, np.ones(12), np.arange(500), np.zeros(500, np.float32), vectors, 0.0)
    for v in vectors[:50]:
        nearest = np.sort(vectors @ v)[-toxicity.NEIGHBOURS :]
        assert np.sort(index.nearest(v)[1]) == pytest.approx(nearest[nearest > 0], abs=1e-5)


def test_licences_come_from_headers_or_the_nearest_directory(spark):
    body = "\n".join(" ".join(prose(i, 12)) for i in range(5))
    files = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c/code", body),
        (3, "a/b/LICENSE", "Licensed under the Apache License, Version 2.0"),
        (4, "a/x/code", body),
        (5, "a/b/other", f"{body}\n# Licensed under CC BY-NC 4.0."),
        (6, "z/code", body),
    ]
    found = licenses(spark.createDataFrame(files, "doc_id long, path string, text string"), F.col("path")).collect()
    assert {r.doc_id: (r.license, r.found_in) for r in found} == {
        1: ("MIT", "header"),
        2: ("Apache-2.0", "a/b"),
        3: ("Apache-2.0", "header"),
        4: ("MIT", "a"),
        5: ("CC-BY-NC-4.0", "header"),
        6: (None, None),
    }


def wrapped(text: str, width: int, mark: str = "") -> str:
    return "\n".join(mark + line for line in textwrap.wrap(" ".join(text.split()), width))


def test_licence_files_and_wrapped_headers_are_recognised(spark):
    # Made-up files around licence notices.
    code = "\n".join(" ".join(prose(i, 12)) for i in range(60))
    gpl = next(t.text for t in TEMPLATES if t.license == "GPL-3.0" and "redistribute" in t.text)
    files = {
        "mit/LICENSE": "MIT License\n\nCopyright (c) 2020 Some Body\n\n" + wrapped(MIT_TEXT, 75),
        "mit/src/code": code,
        "bsd/LICENSE": "Copyright 2019 Some Body. All rights reserved.\n\n" + wrapped(BSD_CONDITIONS + BSD_DISCLAIMER, 60),
        "bsd/code": code,
        "gpl/COPYING": f"GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n{code}",
        "gpl/code": code,
        "own/header": f"#!/bin/sh\n{wrapped(gpl, 50, '# ')}\n{code}",
        "own/embedded": f"{wrapped(MIT_TEXT, 60, ' * ')}\n{code}\n{code}",
        "own/spdx": f"// SPDX-License-Identifier: MIT\n{code}",
        "own/later": f"// SPDX-License-Identifier: LGPL-3.0-or-later\n{code}",
        "own/unknown": f"// SPDX-License-Identifier: AFL-3.0\n{code}",
        "own/mention": f"{code}\nThe GNU General Public License, version 3, is longer than the MIT License.\n{code}",
    }
    rows = spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(files.items())], "doc_id long, path string, text string")
    assert {r.path: (r.license, r.found_in) for r in licenses(rows, F.col("path")).collect()} == {
        "mit/LICENSE": ("MIT", "header"),
        "mit/src/code": ("MIT", "mit"),
        "bsd/LICENSE": ("BSD-2-Clause", "header"),
        "bsd/code": ("BSD-2-Clause", "bsd"),
        "gpl/COPYING": ("GPL-2.0", "header"),
        "gpl/code": ("GPL-2.0", "gpl"),
        "own/header": ("GPL-3.0", "header"),
        "own/embedded": ("MIT", "header"),
        "own/spdx": ("MIT", "header"),
        "own/later": ("LGPL-3.0", "header"),
        "own/unknown": (None, None),
        "own/mention": (None, None),
    }


def test_notices_are_found_as_by_comparing_every_run_of_lines():
    rng = random.Random(2)
    notices = Notices([t for t in TEMPLATES if len(t.text) < 300 and not t.title], {}, 50, 0.8)
    notices = Notices(notices.templates, {t: rng.randrange(40) for v in notices.vectors for t in v}, 50, 0.8)
    vocabulary = sorted(notices.idf)
    hits = 0
    for _ in range(150):
        tokens = words(rng.choice(notices.templates).text.encode())
        tokens = [rng.choice(vocabulary) if rng.random() < 0.1 else t for t in tokens]
        lines = [b" ".join(rng.choices(vocabulary, k=6)), *[b" ".join(tokens[i : i + 7]) for i in range(0, len(tokens), 7)], b"", b"other words"]
        expected = 0.0
        for template, vector, size, needed in zip(notices.templates, notices.vectors, notices.sizes, notices.needed):
            for a in range(len(lines)):
                runs = [words(b"\n".join(lines[a:b])) for b in range(a + 1, len(lines) + 1) if words(lines[a])]
                longer = next((r for r in runs if len(r) >= size), runs[-1] if runs else [])
                shorter = max((r for r in runs if len(r) < size), key=len, default=longer)
                for run in (longer, shorter):
                    other = notices.vector(run)
                    if needed.issubset(run):
                        expected = max(expected, sum(x * other.get(t, 0.0) for t, x in vector.items()))
        _, cosine, _ = notices.find(b"\n".join(lines))
        assert cosine == pytest.approx(expected if expected >= 0.8 else 0.0, abs=1e-8)
        hits += cosine > 0
    assert 30 < hits < 150


def test_pipeline_stages_keep_the_columns(spark, sf001):
    from corpus_pipeline import STAGES

    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 300")
    columns, before = documents.columns, documents.count()
    for name, stage in STAGES[:-1]:
        documents = stage(spark, documents, sf001).checkpoint()
        assert documents.columns == columns
        assert 0 < documents.count() < before or name == "near_duplicates"
        before = documents.count()
    assert STAGES[-1][1](spark, documents, sf001).count() >= before
