"""Set-based queries against plain one-command-at-a-time loops over the same tables."""

import json

import duckdb
import pytest

from syncwell.plans import changes, documents, requests

from . import model
from .conftest import data_dir


def _df(folder, name):
    return duckdb.sql(f"select * from '{folder}/{name}.parquet'").df()


def _obj(text):
    try:
        v = model.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_apply_commands_matches_loop(spark, scale):
    folder = data_dir(scale)
    docs = {(r.index_name, r.doc_id): json.loads(r.doc) for r in _df(folder, "index_documents").itertuples()}
    generated = 0
    for c in _df(folder, "index_commands").sort_values("seq").itertuples():
        doc = _obj(c.doc) if isinstance(c.doc, str) else None
        k = (c.index_name, c.doc_id)
        if c.action == "put" and doc is not None:
            if c.doc_id is None:
                generated += 1
            else:
                docs[k] = doc
        elif c.action == "patch" and doc is not None and c.doc_id is not None and k in docs:
            docs[k] = model.merge(docs[k], doc)
        elif c.action == "delete" and c.doc_id is not None:
            docs.pop(k, None)
    got = documents.index_apply_commands(spark, folder).collect()
    kept = {(r.index_name, r.doc_id): json.loads(r.doc) for r in got if not r.doc_id.startswith("gen-")}
    assert kept == docs
    assert sum(r.doc_id.startswith("gen-") for r in got) == generated


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revise_records_matches_loop(spark, scale):
    folder = data_dir(scale)
    crm = _df(folder, "crm_records")
    live = set(crm[~crm["deleted"]]["id"])
    records = {r.id: json.loads(r.fields) for r in crm.itertuples()}
    msgs = _df(folder, "request_messages").drop_duplicates(["topic", "partition", "offset"])
    msgs = msgs.sort_values(["timestamp", "partition", "offset", "topic"])
    key_fields = {"username", "module", "userID", "sessionID", "nameOrId", "nameOrIdFieldName", "date"}
    for m in msgs.itertuples():
        if m.topic != "req.update":
            continue
        k = _obj(m.key) if isinstance(m.key, str) else None
        if k is None or set(k) - key_fields or any(v is not None and not isinstance(v, str) for v in k.values()):
            continue
        v = _obj(m.value) if isinstance(m.value, str) else None
        if v is None or not isinstance(v.get("id"), str) or v["id"] not in live:
            continue
        records[v["id"]].update({f: x for f, x in v.items() if f != "id"})
    got = {r.id: json.loads(r.fields) for r in requests.revise_records(spark, folder).collect()}
    assert got == records


def test_apply_changes_matches_loop(spark):
    folder = data_dir("sf0.01")
    maps = {r.module: (list(r.copy_fields), list(r.match_fields)[0]) for r in _df(folder, "field_mappings").itertuples()}
    catalog = {r.id_prefix: r.module for r in _df(folder, "module_catalog").itertuples()}
    events = []
    for r in _df(folder, "sync_responses").sort_values(["polled_at", "poll_id"]).itertuples():
        body = _obj(r.body) if isinstance(r.body, str) else None
        if body is None:
            continue
        ups = body.get("updated") if isinstance(body.get("updated"), list) else []
        dels = body.get("deleted") if isinstance(body.get("deleted"), list) else []
        for e in ups:
            if isinstance(e, dict) and isinstance(e.get("id"), str):
                events.append(("update", e["id"], json.dumps(e)))
        for e in dels:
            if isinstance(e, str):
                events.append(("delete", e, None))
    evs = []
    for op, sid, value in events:
        module = catalog.get(sid.split("x", 1)[0])
        if module in maps:
            evs.append({"module": module, "source_id": sid, "op": op, "value": value})
    replica = _df(folder, "replica_records")[["module", "id", "record_no", "fields"]].to_dict("records")
    expected = model.replay(replica, evs, maps, "19x1")
    orig = {r["id"] for r in replica}
    got = changes.apply_changes(spark, folder, owner="19x1").collect()

    def canon(rows, new):
        return sorted((r["module"] if new else r["id"], json.dumps(
            r["fields"] if isinstance(r["fields"], dict) else json.loads(r["fields"]), sort_keys=True)) for r in rows)

    g = [r.asDict() for r in got]
    assert canon([r for r in g if r["id"] in orig], False) == canon([r for r in expected if r["id"] is not None], False)
    assert canon([r for r in g if r["id"] not in orig], True) == canon([r for r in expected if r["id"] is None], True)
