"""Ranked search against scores worked out text by text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from finledger.llm import lexical_search
from finledger.llm.lexical_search import search
from tests.llm.corpora import table


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, k=10):
    counts = {i: Counter(terms(text)) for i, text in docs if terms(text)}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts.items():
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) if t in c
            )
            scores += [(-score, doc_id)] if score else []
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["Alpha", "beta", "ÄRGER", "ärger", "x1", "don't", "naïve", "中文", "end.", "A-B", "the", "THE"]
    made = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(60)]
    return made + made[:25] + ["", None, "...", "the " * 3000]  # repeated texts tie


@pytest.mark.parametrize("pass_terms", [1, 9, 1 << 19])
def test_equals_plain_search(spark, texts, pass_terms, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    items = [(1, "alpha BETA beta"), (2, "Ärger, naïve x1?"), (3, None), (4, "unknown"), (5, "the end don t 中文"), (6, "A b")]
    found = search(table(spark, texts).repartition(3), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == plain_search(list(enumerate(texts)), items)


def test_small_tiles_keep_ties():
    """Scores of the same documents in tiles of any size leave the same best ones."""
    rng = np.random.default_rng(2)
    scores = rng.integers(0, 4, (3, 50))
    for size in (1, 7, 50):
        best = lexical_search.Best(3, 5)
        for start in range(0, 50, size):
            part = slice(start, start + size)
            best.add(scores[:, part], np.zeros(50, bool)[part], np.arange(100, 50, -1)[part])
        expected = [(i, s, d) for i in range(3) for s, d in sorted(zip(-scores[i], range(100, 50, -1)))[:5] if s]
        assert [(i, -s, d) for i, s, d in zip(best.rows[0], best.rows[1], best.rows[3])] == expected


def test_item_tiles_hold_every_term_once(monkeypatch):
    monkeypatch.setattr(lexical_search, "TILE_ITEMS", 2)
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 3)
    items = [np.array(x, np.int64) for x in ([5, 9, 12, 13, 40], [], [9], [0, 1, 2, 3], [7])]
    found = [
        (first + row, vocabulary[column])
        for first, _, cut in lexical_search.item_tiles(items)
        for vocabulary, rows, columns in cut
        for row, column in zip(rows, columns)
    ]
    assert sorted(found) == [(i, term) for i, terms_ in enumerate(items) for term in terms_]


def test_odd_documents_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "word")] * 2 + [(None, "word")], "item_id bigint, text string")
    docs = spark.createDataFrame([(None, "word"), (3, "word"), (3, "word"), (1, "other")], "doc_id bigint, text string")
    assert sorted(map(tuple, search(docs, items).select("rank", "doc_id").collect()), key=str) == sorted([(1, 3), (2, 3), (3, None)] * 2, key=str)
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
