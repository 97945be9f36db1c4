"""Classifiers on held-out invented texts, restored words, components and chat lines."""

import json

import numpy as np

from syncwell.llm import chat_format, factorization, toxicity
from syncwell.llm.components import components

CLEAN = "the garden was quiet and green while rain fell on old stones near water".split()


def sentence(r, words, n=60):
    return " ".join(r.choice(words, n))


def test_quality_on_held_out_texts(spark):
    r = np.random.RandomState(0)
    rows = [(i, sentence(r, CLEAN) if i % 2 else sentence(r, ["$$", "BUY", "now!!", "<b>", "the"]), i % 2) for i in range(400)]
    docs = spark.createDataFrame([x[:2] for x in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(x[0], x[2]) for x in rows if x[0] < 300] + [(5, None)], "doc_id long, quality int")
    scores = {x.doc_id: x.score for x in factorization.score_quality(docs, factorization.fit_quality(docs, labels)).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == bool(y) for i, _, y in rows[300:]]) > 0.95


def test_interactions_equal_the_sum_over_pairs():
    m = factorization.Machine()
    i, x = np.array([1, 5, 9]), np.array([0.5, 1.0, 2.0])
    pairs = sum(m.factors[i[a]] @ m.factors[i[b]] * x[a] * x[b] for a in range(3) for b in range(a))
    assert np.isclose(m.score(i, x), 1 / (1 + np.exp(-pairs)))


def test_disguised_words_are_found(spark):
    # An invented insult marks the toxic texts.
    r = np.random.RandomState(1)
    rows = [(i, sentence(r, CLEAN) + f" u{i} " + ("grobnik" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    hidden = ["gr0bnik", "grrrobnik", "g.r.o.b.n.i.k", "g r o b n i k", "GROBN1K",
              "a g r o b n i k", "t h e o l d g r o b n i k f e l l o n s t o n e s", "grob" + "n" * 60 + "ik"]
    tests = [(1000 + i, f"the {w} fell") for i, w in enumerate(hidden)] + [(2000, None), (2001, ""), (2002, "7 stones !!")]
    docs = spark.createDataFrame([x[:2] for x in rows] + tests, "doc_id long, text string")
    labels = spark.createDataFrame([(x[0], x[2]) for x in rows], "doc_id long, toxic int")
    scores = {x.doc_id: x.score for x in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all(scores[1000 + i] >= 0.5 for i in range(len(hidden)))
    assert all(scores[i] < 0.5 for i in (2000, 2001, 2002)) and all((scores[i] >= 0.5) == bool(y) for i, _, y in rows)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_results_follow_their_calls(spark):
    # An invented transcript: answers before and without calls, repeated identifiers, faulty arguments.
    call = lambda i, a, n="add": [(i, n, a)]
    rows = [("c", 0, "user", "hi", None, None), ("c", 1, "tool", '{"b":1, "a":2}', None, "x"),
            ("c", 2, "assistant", None, call("x", '{"n": 2, "m": 1}'), None),
            ("c", 3, "assistant", None, call("y", '{"n": "two", "z": 0}'), None), ("c", 4, "tool", "plain", None, "q"),
            ("c", 5, "assistant", None, call("x", "[]"), None), ("c", 6, "assistant", None, call(None, "{}", "none"), None)]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, "
                                     "calls array<struct<id:string,name:string,arguments:string>>, result_of string")
    tools = spark.createDataFrame([("add", "n", "number", True), ("add", "m", "number", True)],
                                  "tool string, field string, type string, required boolean")
    out = chat_format.format_chats(messages, tools).orderBy("at", "step").collect()
    assert [(r.kind, r.call_id, r.problems) for r in out] == [
        ("message", None, []), ("call", "x", []), ("result", "x", []),
        ("call", "y", ["missing:m", "unexpected:z", "type:n", "no_result"]), ("result", "q", ["no_call"]),
        ("call", "x", ["not_an_object", "repeated_id"]), ("call", None, ["unknown_tool", "no_result"])]
    assert out[1].json == '{"arguments":{"m":1,"n":2},"id":"x","name":"add"}'
    assert out[2].json == '{"call_id":"x","content":{"a":2,"b":1},"role":"tool"}'
    assert all(json.loads(r.json) for r in out)
