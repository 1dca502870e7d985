"""Licence notices, token alignment and source divergence against plain Python versions.

All texts are made up for the tests.
"""

import collections
import hashlib
import json
import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eddy.llm import divergence, licences

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    stock = ["the", "of", "Wort", "größe", "été", "niño", "data", "of", "a", "x1", "--", "42", "naïve", "林檎", "🙂", "it's", "I'll", "<s>", "<|endoftext|>", "<0x41>"]
    rows = []
    for k in range(240):
        words = rng.choices(stock, k=rng.randint(1, 60))
        if k % 9 == 0:
            words[rng.randrange(len(words))] = rng.choice(["MIT License", "gnu General Public LICENSE, version 3", "CC-BY", "cc by\n cc by-nc", "Apache License 2.0"])
        rows.append((k, rng.choice([" ", " ", "  ", "\n", " \n\t"]).join(words), rng.choice(["en", "de", "de", None]), rng.choice(["a", "b", "c", "é", None])))
    mit = next(t.text for t in licences.NOTICES if t.label == "mit")
    rows += [
        (300, None, "en", "a"), (301, "", None, None), (302, " ", "en", "rare"), (303, "\n\nof  \n", "fr", "a"), (304, "license mit", "fr", "b"),
        (305, "mit", "en", "a"), (306, "mit license", "en", "a"), (307, "x▁y and of", "en", "a"), (308, "of a\x00b \r\n the\x1c of", "de", "b"),
        (309, "Intro. " + mit.replace("without restriction", "with no limit") + " end", "en", "a"),
        (310, mit.replace("free of charge", "free of any charge") + "\n" + mit, "en", "b"),
        (311, "permission is hereby granted to go", "en", "b"), (None, "of the data", "en", "a"), (312, "of the data " * 6000, "en", "c"), (313, "12 34 %%", "es", "d"),
    ]
    return rows + [rows[0], rows[-3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.select("*", *[F.lit(k).alias(c) for k, c in enumerate(["file", "row", "term", "n", "place", "block", "template", "pair", "total"])]).repartition(3)


def in_order(rows):
    return sorted(rows, key=repr)


def test_licence_names_match_a_search_word_by_word(docs, rows):
    want = []
    for doc_id, text, _, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, t.label) for t in licences.NAMES for k in range(len(words)) if words[k : k + len(t.text.split())] == t.text.split()]
        starts = [k for k, _ in places]
        want.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    got = licences.licence_labels(docs).collect()
    assert in_order(tuple(r)[:6] for r in got) == in_order(want)
    by_id = {r.doc_id: r for r in got}
    assert by_id[309].labels == "mit" and 0.8 <= by_id[309].score < 1 and by_id[309].n_base == 0
    assert by_id[310].labels == "mit" and by_id[310].score == 1
    assert by_id[311].labels == by_id[300].labels == "" and by_id[311].score == 0
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} for r in got)
    assert licences.licence_labels(docs.where("false")).count() == 0


def test_each_copy_of_a_notice_has_its_span(docs):
    _, found = licences.licence_spans(docs.where("doc_id = 310"), [t for t in licences.NOTICES if not t.phrase])
    spans = sorted((r.start, r.stop, r.score) for r in found.collect())
    size = len(licences.words_of(next(t.text for t in licences.NOTICES if t.label == "mit")))
    assert spans == [(0, size + 1, size / (size + 1)), (size + 1, 2 * size + 1, 1.0)]


def test_common_words_match_a_table():
    rng = random.Random(1)
    for _ in range(200):
        one, two = ([bytes([rng.randrange(4)]) for _ in range(rng.randrange(12))] for _ in range(2))
        best = np.zeros((len(one) + 1, len(two) + 1), int)
        for i, a in enumerate(one):
            for j, b in enumerate(two):
                best[i + 1, j + 1] = best[i, j] + 1 if a == b else max(best[i, j + 1], best[i + 1, j])
        assert licences.common_words(one, two) == best[-1, -1]


def plain_divergence(rows, least):
    uses, documents = collections.Counter(), collections.Counter()
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses.update((lang or "", source or "", w) for w in words)
        documents.update((lang or "", w) for w in set(words))
    found = []
    groups = {(r[2] or "", r[3] or "") for r in rows}
    for lang in {x for x, _ in groups}:
        kept = [w for x, w in documents if x == lang and documents[x, w] >= least]
        sources = [s for x, s in groups if x == lang]
        counts = {s: {w: uses[lang, s, w] for w in kept} for s in sources}
        counts[None] = {w: sum(counts[s][w] for s in sources) for w in kept}
        p = {s: {w: 1 + 10**9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept)) for w in kept} for s, c in counts.items()}
        for s in sources:
            def price(w, t):
                return (p[s][w] - p[t][w]) ** 2 // (p[s][w] + p[t][w])
            pairs = [(t, sum(price(w, t) for w in kept)) for t in sources if t != s]
            terms = [(w, price(w, None)) for w in kept if counts[s][w] and p[s][w] > p[None][w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                found += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return found


@pytest.mark.parametrize("terms, sources", [(1 << 12, 32), (4, 2)])
def test_divergence_matches_sums_over_all_terms(docs, rows, monkeypatch, terms, sources):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", terms)
    monkeypatch.setattr(divergence, "BUCKET_SOURCES", sources)
    got = divergence.source_divergence(docs, 10)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert in_order(map(tuple, got.collect())) == in_order(plain_divergence(rows, 10))
    assert divergence.source_divergence(docs.where("false")).count() == 0


def test_shares_are_exact_beyond_64_bits():
    counts = np.array([0, 10**12, -1])
    assert divergence.shares(counts, 3 * 10**12, 7).tolist() == [1, 1 + 10**9 * (10**12 + 2) // (3 * 10**12 + 14), 0]


def test_equal_subtrees_are_one_node():
    leaves = np.zeros((3, 64), np.int64)
    leaves[2, 5] = 1
    trees = divergence.Trees(leaves)
    assert trees.roots[0] == trees.roots[1] != trees.roots[2]
    assert all(x.shape[1] == 2 for x in trees.children)
    assert json.dumps(trees.counts.tolist()) == "[0, 1]"
