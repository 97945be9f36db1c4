"""Filter interactions, compared with applying the filters one after the other."""

import itertools
import re
from collections import Counter

import pytest

from syncwell.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i}" for i in range(250))
# Invented rows: key, text, part.  Nulls, copies across parts, a repeated row and a very long text.
ROWS = [(1, LONG, "a"), (2, LONG, "b"), (3, LONG, None), (3, LONG, None), (4, None, "a"), (5, "", "b"), (None, LONG, "a"),
        (None, "", None), (6, "same " * 300, "a"), (7, "CAPITALS " * 250, "a"), (8, LONG + " #", "b"), (9, "a & B", ""),
        (10, LONG * 200, "c"), (0, LONG + " $", "b"), (11, LONG + " $", "b"), (12, "É漢字 A" * 3, "c")]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (7, 0, 1), (11, 1, None), (None, 1, 1), (5, None, 1), (99, 1, 1)]


def failed(key, text):
    words = WORD.findall(text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
        "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in ROWS)}


def one_by_one():
    docs = [(p or "", failed(k, t or ""), any(x[0] == k and x[1] == 1 for x in LABELS if k is not None),
             any(x[0] == k and x[2] == 1 for x in LABELS if k is not None)) for k, t, p in ROWS]
    out, shapley = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [d for d in docs if d[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                now = [d for d in left if d[1][letter]]
                redundant = sum(d[1][letter] for d in gone)
                left, gone = [d for d in left if not d[1][letter]], gone + now
                alone = sum(d[0] == part and d[1][letter] and sum(d[1].values()) == 1 for d in docs)
                out[part, order, step] = (len(left), len(now), redundant, alone, sum(d[2] for d in now), sum(d[3] for d in now))
                shapley[part, letter] += len(now)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_equals_filtering_step_by_step(spark):
    # ``cell`` and ``digest`` are extra columns whose names the operator also uses inside.
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "doc_id long, text string, source string, cell int, digest string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == one_by_one() and len(rows) == 4 * 600
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert sum(r.removed for r in filter_audit.audit_filters(docs, labels.limit(0)).where("step = 1").collect()) > 0


def test_letters_are_checked(spark):
    cells = spark.createDataFrame([("", 1, 2, 0, 0)], "part string, cell int, n long, n_good long, n_toxic long")
    assert [tuple(r) for r in filter_audit.audit_orders(cells, "X").collect()] == [("", "X", 1, 0, 2, 0, 2, 0, 0, 2)]
    for letters in ("", "AA", "ABCDEFG"):
        with pytest.raises(ValueError):
            filter_audit.audit_orders(cells, letters)
