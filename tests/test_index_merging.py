"""Ordered index commands, compared with applying them one by one.  All documents are invented."""

import json
import random

from syncwell.operators import documents, merging

from . import model

VALUES = [1, 2.5, "x", "", None, True, [1, {"a": 2}], [], {}, {"a": 1}, {"a": {"b": None}}, {"a": {}, "c": "é\"\\"}, {"a": 5}]
COMMAND = "seq long, action string, index_name string, doc_id string, doc string"


def some_object(r, depth=3):
    out = {}
    for name in r.sample("abcd", r.randint(0, 3)):
        out[name] = some_object(r, depth - 1) if depth and r.random() < 0.5 else r.choice(VALUES)
    return out


def one_by_one(stored, commands):
    docs, unknown = dict(stored), set()
    for seq, action, index, doc_id, doc in sorted(commands, key=lambda c: c[0]):
        key = (index, doc_id)
        if action == "put":
            docs[key] = json.loads(doc)
        elif action == "delete":
            docs.pop(key, None)
        elif key in docs:
            docs[key] = model.merge(docs[key], json.loads(doc))
        else:
            unknown.add(seq)
    return docs, unknown


def test_random_commands_equal_one_by_one(spark):
    r = random.Random(7)
    stored = {("i", f"k{n}"): some_object(r) for n in range(60)}
    # One document gets most of the commands.
    commands = [(seq, r.choices(["put", "patch", "delete"], [2, 12, 1])[0], "i", "k0" if r.random() < 0.6 else f"k{r.randint(0, 90)}",
                 json.dumps(some_object(r))) for seq in range(0, 900_000, 1000)]
    docs = spark.createDataFrame([(*k, json.dumps(d)) for k, d in stored.items()], "index_name string, doc_id string, doc string")
    cmds = documents.classify_commands(spark.createDataFrame(commands, COMMAND))
    expected, unknown = one_by_one(stored, commands)
    rows = documents.apply_commands(docs, cmds).collect()
    assert {(x.index_name, x.doc_id): json.loads(x.doc) for x in rows} == expected and len(rows) == len(expected)
    assert {x.seq for x in documents.unknown_patches(docs, cmds).collect()} == unknown


def test_objects_of_plain_values_can_be_merged_in_parts(spark):
    r = random.Random(3)
    rows = [(n, k, json.dumps({a: v for a, v in some_object(r).items() if not isinstance(v, dict)})) for k in range(40) for n in range(6)]
    parts = [spark.createDataFrame([x for x in rows if keep(x[0])], "seq long, k long, doc string")
             for keep in (lambda n: True, lambda n: n < 4, lambda n: n >= 4)]
    once, early, late = (merging.merge_objects(p, ["k"]) for p in parts)
    twice = merging.merge_objects(early.selectExpr("1L as seq", "k", "doc").union(late.selectExpr("2L as seq", "k", "doc")), ["k"])
    assert {x.k: json.loads(x.doc) for x in twice.collect()} == {x.k: json.loads(x.doc) for x in once.collect()}


def test_empty_inputs(spark):
    docs = spark.createDataFrame([("i", "a", "{}")], "index_name string, doc_id string, doc string")
    none = documents.classify_commands(spark.createDataFrame([], COMMAND))
    patch = documents.classify_commands(spark.createDataFrame([(1, "patch", "i", "a", "{}"), (2, "patch", "i", None, "{}")], COMMAND))
    assert [x.doc for x in documents.apply_commands(docs, none).collect()] == ["{}"]
    assert [x.doc for x in documents.apply_commands(docs, patch).collect()] == ["{}"]
    assert documents.apply_commands(docs.limit(0), patch).count() == 0
