"""Ranked search, compared with scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from syncwell.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int) -> str:
    """Invented words, few of them frequent and many rare."""
    return " ".join(f"w{int(i)}" for i in np.random.RandomState(seed).zipf(1.3, n) % 3000)


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, k):
    bags = [(key, Counter(terms(text))) for key, text in docs]
    total, n_docs = sum(b.total() for _, b in bags), sum(bool(b) for _, b in bags)
    df, out = Counter(t for _, b in bags for t in b), set()
    for item, text in items:
        scores = []
        for key, bag in bags:
            m = 75 + 25 * bag.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if bag[t])
            if score > 0:
                scores.append((-score, key))
        out |= {(item, i + 1, key, -s) for i, (s, key) in enumerate(sorted(scores)[:k])}
    return out


@pytest.fixture(scope="module")
def rows():
    # Invented texts: prose of many lengths, copies (equal scores), nulls, odd characters, a very long text.
    docs = [(i, prose(i % 250, 5 + i % 90)) for i in range(400)]
    docs += [(400, None), (401, ""), (402, " .,- "), (403, "É漢字🙂 W1\x00w1-W2"), (404, prose(7, 60_000)), (5, prose(5, 10)), (-3, "x_y w2")]
    items = [(i, prose(1000 + i, 3 + 4 * i)) for i in range(12)] + [(20, docs[9][1]), (21, "É漢字🙂"), (22, "unknown"), (23, None), (24, "w1 w1 W1")]
    return docs, items


@pytest.mark.parametrize("k, block, chunk", [(20, 1 << 22, 1 << 21), (3, 50, 2000)])
def test_ranks_equal_scoring_everything(spark, rows, monkeypatch, k, block, chunk):
    # Small limits give many blocks of queries and many batches of documents per task.
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search.chunks, "__defaults__", (chunk,))
    docs, items = rows
    found = lexical_search.find_best(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, item long, score string"),
        spark.createDataFrame(items, "item_id long, text string"), k)
    assert {tuple(r) for r in found.collect()} == ranked(docs, items, k)


def test_survivors_get_exact_scores():
    r = np.random.RandomState(3)
    for _ in range(300):
        n, k = r.randint(1, 60), r.randint(1, 8)
        lists = [(np.flatnonzero(r.rand(n) < share), int(w)) for share, w in zip(r.rand(8) ** 3, r.randint(1, 50, 8))]
        lists = [(t, w * r.randint(1, 9, len(t))) for t, w in lists if len(t)]
        full = np.zeros(n, dtype=int)
        for texts, gain in lists:
            full[texts] += gain
        texts, scores = lexical_search.best_scores(lists, n, k)
        assert (full[texts] == scores).all()
        bar = sorted(full)[-k] if n >= k else 0
        assert {i for i in range(n) if full[i] and full[i] >= bar} <= set(texts.tolist())


def test_empty_tables_and_repeated_keys(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b"), (2, "c"), (3, "d"), (4, "e")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (1, "c"), (None, "d")], "item_id long, text string")
    rows = [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.find_best(docs, items).collect()]
    assert set(rows) == {(1, 1, 2), (1, 2, None), (1, 3, 1), (None, 1, 3)}
    assert lexical_search.find_best(docs.limit(0), items).count() == lexical_search.find_best(docs, items.limit(0)).count() == 0
