"""More queries against brute-force loops, exact round trips, or their accuracy bounds."""

import json
from collections import Counter, defaultdict

import pandas as pd
import pytest
from syncwell.plans import changes, documents, messages, monitoring, requests

from . import model
from .conftest import data_dir
from .test_models import _df, _obj
from .test_replicate_model import _brute_force_replicate, _canon

KEY_FIELDS = {"username", "module", "userID", "sessionID", "nameOrId", "nameOrIdFieldName", "date"}


def test_replica_as_of_matches_loop_over_earlier_messages(spark):
    folder = data_dir("sf0.01")
    cutoff = "2026-03-16 00:00:00"
    expected = _brute_force_replicate(folder, "19x1", cutoff=pd.Timestamp(cutoff, tz="UTC"))
    got = changes.replica_as_of(spark, folder, as_of=cutoff, owner="19x1").collect()
    orig = set(_df(folder, "replica_records")["id"])
    assert sorted((r.id, _canon(r.fields)) for r in got if r.id in orig) == \
        sorted((r["id"], _canon(r["fields"])) for r in expected if r["id"] is not None)
    assert sorted((r.module, _canon(r.fields)) for r in got if r.id not in orig) == \
        sorted((r["module"], _canon(r["fields"])) for r in expected if r["id"] is None)


def _accepted_changes(folder):
    maps = {r.module: (list(r.copy_fields), list(r.match_fields)[0]) for r in _df(folder, "field_mappings").itertuples()}
    msgs = _df(folder, "change_messages").drop_duplicates(["topic", "partition", "offset"])
    msgs = msgs.sort_values(["timestamp", "partition", "offset", "topic"])
    out = []
    for r in msgs.itertuples():
        action, _, module, sid = model.classify_change(r.key, r.value, maps)
        if action in ("upsert", "delete"):
            out.append((action, module, sid, r))
    return maps, out


def test_upsert_records_matches_loop(spark):
    folder = data_dir("sf0.01")
    maps, acc = _accepted_changes(folder)
    rows = [dict(r) for r in _df(folder, "replica_records")[["module", "id", "record_no", "fields"]].to_dict("records")]
    for r in rows:
        r["fields"] = json.loads(r["fields"])
    for action, module, sid, msg in acc:
        if action != "upsert":
            continue
        copy, match = maps[module]
        fields = model.mapped_fields(json.loads(msg.value), copy, match, sid, "19x1")
        cands = sorted((r for r in rows if r["module"] == module and r["id"] is not None
                        and model.text_of(r["fields"].get(match)) == sid), key=lambda r: r["record_no"])
        news = [r for r in rows if r["id"] is None and r["module"] == module and r["fields"].get(match) == sid]
        if cands:
            cands[0]["fields"].update(fields)
        elif news:
            news[0]["fields"].update(fields)
        else:
            rows.append({"module": module, "id": None, "record_no": None, "fields": fields})
    got = changes.upsert_records(spark, folder, owner="19x1").collect()
    orig = {r["id"] for r in rows if r["id"] is not None}
    assert sorted((r.id, _canon(r.fields)) for r in got if r.id in orig) == \
        sorted((r["id"], _canon(r["fields"])) for r in rows if r["id"] is not None)
    assert sorted((r.module, _canon(r.fields)) for r in got if r.id not in orig) == \
        sorted((r["module"], _canon(r["fields"])) for r in rows if r["id"] is None)


def _routed_requests(folder):
    msgs = _df(folder, "request_messages").drop_duplicates(["topic", "partition", "offset"])
    out = []
    for r in msgs.itertuples():
        k = _obj(r.key) if isinstance(r.key, str) else None
        if k is None or set(k) - KEY_FIELDS or any(v is not None and not isinstance(v, str) for v in k.values()):
            continue
        action = {"req.get": "lookup", "req.save": "create", "req.signed": "create", "req.update": "revise"}.get(r.topic, "ignore")
        v = _obj(r.value) if isinstance(r.value, str) else None
        if action in ("create", "revise") and v is None:
            continue
        out.append((action, k, v, r))
    return out


def test_prepare_writes_and_create_records_match_loop(spark):
    folder = data_dir("sf0.01")
    rules = {r.request_module: r for r in _df(folder, "routing_rules").itertuples()}
    exp_prep, exp_create = {}, {}
    for action, k, v, r in _routed_requests(folder):
        if action not in ("create", "revise"):
            continue
        rule = rules.get(k.get("module"))
        write = rule.write_module if rule is not None else k.get("module")
        element = {**v, "assigned_user_id": k.get("userID"), "element_type": write}
        method = (rule.create_method if rule is not None else "create") if action == "create" else "revise"
        feed = bool(rule.ticket_feed) if (rule is not None and action == "create") else False
        exp_prep[(r.topic, r.partition, r.offset)] = (method, write, json.dumps(element, sort_keys=True), feed)
        if action == "create":
            fields = dict(v) if "assigned_user_id" in v else {**v, "assigned_user_id": k.get("userID")}
            exp_create[(r.topic, r.partition, r.offset)] = (write, json.dumps(fields, sort_keys=True))
    got = {(r.topic, r.partition, r.offset): (r.method, r.element_type, json.dumps(json.loads(r.element), sort_keys=True), r.ticket_feed)
           for r in requests.prepare_writes(spark, folder).collect()}
    assert got == exp_prep
    created = requests.create_records(spark, folder).collect()
    assert {(r.topic, r.partition, r.offset): (r.module, json.dumps(json.loads(r.fields), sort_keys=True)) for r in created} == exp_create
    crm_ids = set(_df(folder, "crm_records")["id"])
    assert len({r.id for r in created}) == len(created) and not ({r.id for r in created} & crm_ids)


def test_encode_changes_round_trips(spark):
    folder = data_dir("sf0.01")
    rows = changes.encode_changes(spark, folder).collect()
    crm = {r.id: r for r in _df(folder, "crm_records").itertuples()}
    cat = {r.id_prefix: r.module for r in _df(folder, "module_catalog").itertuples()}
    assert len(rows) == sum(1 for i in crm if i.split("x", 1)[0] in cat)
    for r in rows:
        k = json.loads(r.key)
        assert list(k) == ["operation", "module"] and k["module"] == cat[r.id.split("x", 1)[0]]
        if k["operation"] == "delete":
            assert json.loads(r.value) == r.id and crm[r.id].deleted
        else:
            assert json.loads(r.value) == json.loads(crm[r.id].fields) and not crm[r.id].deleted
        assert 0 <= r.partition < 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_json_records_matches_loop(spark, scale):
    folder = data_dir(scale)
    text_fields = ["SquareId", "TimeInterval", "CountryCode", "SmsInActivity", "SmsOutActivity",
                   "CallInActivity", "CallOutActivity", "InternetTrafficActivity"]
    exp = {}
    for r in _df(folder, "activity_docs").itertuples():
        body = r.body[1:] if r.body.startswith("\ufeff") else r.body
        v = _obj(body)
        if v is None or set(v) - set(text_fields) - {"user"}:
            continue
        u = v.get("user")
        if u is not None and (not isinstance(u, dict) or set(u) - {"firstName", "lastName"}):
            continue
        if any(isinstance(v.get(f), (dict, list)) for f in text_fields):
            continue
        exp[r.path] = tuple([model.text_of(v.get(f)) for f in text_fields]
                            + [None if u is None else (u.get("firstName"), u.get("lastName"))])
    got = {r.path: tuple([getattr(r, f) for f in text_fields] + [None if r.user is None else tuple(r.user)])
           for r in messages.read_json_records(spark, folder).collect()}
    assert got == exp


def test_index_put_and_patch_match_loops(spark):
    folder = data_dir("sf0.01")
    stored = {(r.index_name, r.doc_id): json.loads(r.doc) for r in _df(folder, "index_documents").itertuples()}
    cmds = _df(folder, "index_commands").sort_values("seq")
    puts, patched, generated = dict(stored), dict(stored), 0
    for c in cmds.itertuples():
        doc = _obj(c.doc) if isinstance(c.doc, str) else None
        k = (c.index_name, c.doc_id)
        if c.action == "put" and doc is not None:
            if c.doc_id is None:
                generated += 1
            else:
                puts[k] = doc
        if c.action == "patch" and doc is not None and c.doc_id is not None and k in patched:
            patched[k] = model.merge(patched[k], doc)
    got_put = documents.index_put(spark, folder).collect()
    assert {(r.index_name, r.doc_id): json.loads(r.doc) for r in got_put if not r.doc_id.startswith("gen-")} == puts
    assert sum(r.doc_id.startswith("gen-") for r in got_put) == generated
    assert {(r.index_name, r.doc_id): json.loads(r.doc) for r in documents.index_patch(spark, folder).collect()} == patched


def _accepted_counts(folder):
    _, acc = _accepted_changes(folder)
    return acc


def test_approximate_analytics_hold_their_bounds(spark):
    folder = data_dir("sf0.1")
    acc = _accepted_counts(folder)
    exact = defaultdict(set)
    per_key = Counter()
    for action, module, sid, m in acc:
        exact[(m.timestamp.tz_convert("UTC").date(), module)].add(sid)
        per_key[(module, sid)] += 1
    for r in monitoring.approx_distinct_changed_records(spark, folder).collect():
        n = len(exact[(r.day, r.module)])
        assert abs(r.approx_records - n) <= 0.05 * n
    assert len(monitoring.approx_distinct_changed_records(spark, folder).collect()) == len(exact)
    total = sum(per_key.values())
    hh = {(r.module, r.source_id): r.approx_messages for r in monitoring.heavy_hitter_records(spark, folder).collect()}
    for k, c in per_key.items():
        if c >= 0.01 * total:
            assert k in hh
    for k, v in hh.items():
        assert per_key[k] >= (0.01 - 0.001) * total and abs(v - per_key[k]) <= 0.001 * total


def test_lag_quantiles_have_small_rank_error(spark):
    folder = data_dir("sf0.01")
    lags = defaultdict(list)
    for action, module, sid, m in _accepted_counts(folder):
        if action != "upsert":
            continue
        mt = json.loads(m.value).get("modifiedtime")
        if isinstance(mt, str) and len(mt) == 19:
            try:
                t = pd.Timestamp(mt, tz="UTC")
            except ValueError:
                continue
            lags[module].append((m.timestamp - t).total_seconds())
    for r in monitoring.replication_lag_quantiles(spark, folder).collect():
        xs = sorted(lags[r.module])
        assert r.messages == len(xs)
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            lo = sum(x < v - 1e-6 for x in xs) / len(xs)
            hi = sum(x <= v + 1e-6 for x in xs) / len(xs)
            assert lo - 0.01 <= q <= hi + 0.01
