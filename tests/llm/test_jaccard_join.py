"""The n-gram join, compared with testing all pairs."""

import re

import numpy as np
import pytest

from syncwell.llm import jaccard_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grams(text, size):
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())


def edited(words, r, changes):
    words = list(words)
    for at in r.randint(0, len(words), changes):
        words[at] = f"new{r.randint(10**6)}"
    return " ".join(words)


def invented_texts():
    """Null, blank, short and long texts, exact copies, and near copies on both sides of the limit."""
    r, out = np.random.RandomState(5), [None, "", " \n", "a b", "A  B", "a", "É漢字🙂 \x00", "same " * 500]
    for n in (9, 10, 11, 12, 40, 200, 201, 230, 900):
        words = [f"w{i}" for i in r.randint(0, 10**6, n)]
        out += [" ".join(words), " ".join(words).upper(), " ".join(words[1:]), " ".join(words[:-1]) + " end"]
        out += [edited(words, r, max(1, round(n * share))) for share in (0.005, 0.01, 0.015, 0.018, 0.02, 0.03, 0.05) for _ in range(3)]
    return out + [" ".join(f"w{i}" for i in r.randint(0, 10**6, 40_000))] * 2


def all_pairs(texts, size, percent):
    sets, group = [grams(t, size) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size, percent, block", [(3, 90, 1_000_000), (3, 90, 3000), (2, 80, 3000)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, size, percent, block):
    # A small limit cuts the groups into many blocks.
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", block)
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, node string, n int")
    rows = jaccard_join.join_similar(docs, shingle_words=size, min_percent=percent).collect()
    assert len(rows) == len(texts) and {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == all_pairs(texts, size, percent)


def test_similar_sets_always_share_a_signature():
    r = np.random.RandomState(1)
    for _ in range(3000):
        percent, common = int(r.choice([80, 90, 95])), int(np.exp(r.uniform(0, 7)))
        most = common * (100 - percent) // percent
        a, b = np.split(np.arange(most), [r.randint(most + 1)])
        values = r.randint(0, 2**63, common + most, dtype=np.uint64) * np.uint64(2)
        sets = [np.unique(np.append(values[:common], values[common + side])) for side in (a, b)]
        if not np.array_equal(*sets):
            assert set(jaccard_join.signatures(sets[0], percent)) & set(jaccard_join.signatures(sets[1], percent))


def test_odd_keys_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (7, "other words here"), (None, "alone"), (9, text + " end")],
                                 "doc_id long, text string")
    rows = [tuple(r) for r in jaccard_join.join_similar(docs).collect()]
    assert sorted(rows, key=str) == sorted([(None, 48, 7), (7, 48, 7), (7, 48, 7), (7, 1, 7), (None, 1, None), (9, 49, 7)], key=str)
    assert jaccard_join.join_similar(docs.limit(0)).count() == 0
