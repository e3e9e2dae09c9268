"""Ranked search against a score of every pair."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tabstat.llm import lexical_search
from tabstat.llm.lexical_search import count_terms, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text) -> Counter:
    return Counter(TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))


def brute_force(docs, items, k) -> list:
    found = [(i, c) for i, t in docs if (c := terms(t))]
    n, total = len(found), sum(c.total() for _, c in found)
    df = Counter(w for _, c in found for w in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, c in found:
            m = 75 + 25 * c.total() * n // total
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w, q in terms(text).items() if c[w])
            if score > 0:
                scored.append((-score, doc is not None, doc or 0, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def made_up(rng, words: int) -> str:
    return " ".join(f"w{int(w)}" for w in rng.zipf(1.3, words) % 400)


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(5)
    docs = [(i, made_up(rng, int(rng.integers(1, 120)))) for i in range(600)]
    # NULL and empty texts, other scripts, ties, repeated rows, a missing id, one very long text.
    docs += [(1000 + i, "w5 w17 rare") for i in range(40)] + [docs[3], docs[3], (None, "rare w5"), (2000, None), (2001, ""), (2002, "?!"), (2003, "É日本 É_w5"), (2004, made_up(rng, 60_000))]
    items = [(i, made_up(rng, 30)) for i in range(12)] + [(20, "RARE rare W5."), (21, None), (22, "nowhere"), (23, "é É 日本"), (24, "w5")]
    frame = spark.createDataFrame([(i, t, "clash", 0) for i, t in docs], "doc_id long, text string, terms string, score int").repartition(4)
    return docs, items, frame, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("k,tile,seeds", [(20, 4_096, 2_000), (3, 16, 10), (1_000, 64, 1)])
def test_ranks_equal_brute_force(monkeypatch, tables, k, tile, seeds):
    monkeypatch.setattr(lexical_search, "TILE", tile)
    monkeypatch.setattr(lexical_search, "SEEDS", seeds)
    docs, items, frame, questions = tables
    assert sorted((tuple(r)[:1] + (r.rank, r.doc_id, r.score) for r in rank_documents(frame, questions, k).collect()), key=str) == brute_force(docs, items, k)


def test_items_in_blocks_and_empty_tables(monkeypatch, tables):
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", 300)
    docs, items, frame, questions = tables
    assert sorted((tuple(r) for r in rank_documents(frame, questions, 5).collect()), key=str) == brute_force(docs, items, 5)
    assert rank_documents(frame.limit(0), questions).count() == rank_documents(frame, questions.limit(0)).count() == 0


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(lexical_search, "_PIECE", 10)
    text = "One two, three-four FIVE sixsixsixsixsixsix " * 3
    assert count_terms(text) == Counter({w.encode(): n for w, n in terms(text).items()})
