"""What serving moves and writes follows the requests and records, not the pairs that they make."""

import json
import random
from pathlib import Path

from pyspark.sql import functions as F

from syncwell.operators import requests as Q

from . import inputs as I


def _popular(spark, requests, records):
    """Made-up records of one last name, and lookups that search for it; half of them also by an id."""
    rnd = random.Random(7)
    crm = I.crm(spark, [(f"12x{n}", "Contacts", n, False, {"id": f"12x{n}", "lastname": "Same", "note": f"{rnd.getrandbits(800):x}"})
                        for n in range(1, records + 1)])
    msgs = spark.createDataFrame(
        [("req.get", 0, n, I.ts(n), I.request_key("Contacts", search="Same" if n % 2 else "12x1", field="lastname",
                                                  session=f"{rnd.getrandbits(400):x}"), "") for n in range(requests)], I.MSG)
    return msgs, crm


def test_matches_of_lookups_are_not_shuffled(spark):
    msgs, crm = _popular(spark, 20, 30)
    valid = Q.validate_lookups(Q.route_requests(msgs), I.rules(spark))
    matches = Q.lookup_matches(valid, Q.live_records(crm), I.rules(spark))
    plan = matches._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Exchange" not in plan[:plan.index("Join")]
    assert matches.count() == matches.select("offset", "record_id").distinct().count() == 10 * 30 + 10


def test_a_record_that_matches_by_id_and_by_name_is_found_once(spark):
    crm = I.crm(spark, [("12x1", "Contacts", 1, False, {"id": "12x1", "code": "12x1"}),
                        ("12x2", "Contacts", 2, False, {"id": "12x2", "code": "12x1"})])
    msgs = spark.createDataFrame([("req.get", 0, 1, I.T0, I.request_key("Contacts", search="12x1", field="code"), "")], I.MSG)
    valid = Q.validate_lookups(Q.route_requests(msgs), I.rules(spark))
    found = Q.lookup_matches(valid, Q.live_records(crm), I.rules(spark), keep=("key",)).collect()
    assert sorted((r.record_id, json.loads(r.fields)["id"]) for r in found) == [("12x1", "12x1"), ("12x2", "12x2")]


def test_stored_intermediates_leave_out_the_request_texts(spark):
    msgs = spark.createDataFrame(
        [("req.save", 0, 1, I.ts(1), I.request_key("Contacts"), '{"n":1}'),
         ("req.update", 0, 2, I.ts(2), I.request_key("Contacts"), '{"id":"12x1","n":2}')], I.MSG)
    crm = I.crm(spark, [("12x1", "Contacts", 1, False, {"id": "12x1"})])
    out = Q.serve_batch(Q.route_requests(msgs), crm, I.rules(spark), I.catalog(spark))
    assert not {"value", "element", "element_map", "sessionID"} & set(out["created"].columns)
    assert not {"value", "element_map", "sessionID"} & set(out["revises"].columns)
    assert out["revises"].where("accepted").select(F.count("element")).first()[0] == 0
    assert sorted(r.kind for r in out["replies"].collect()) == ["create", "revise"]
