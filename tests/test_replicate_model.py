"""The set-based replay equals a one-message-at-a-time loop over the same messages."""

import json

import duckdb
import pytest

from syncwell.plans import changes as P

from . import model
from .conftest import data_dir


def _canon(fields):
    return json.dumps(fields if isinstance(fields, dict) else json.loads(fields), sort_keys=True)


def _table(folder, name):
    return duckdb.sql(f"select * from '{folder}/{name}.parquet'").df()


def _brute_force_replicate(folder, owner, cutoff=None):
    msgs = _table(folder, "change_messages")
    if cutoff is not None:
        msgs = msgs[msgs["timestamp"] <= cutoff]
    msgs = msgs.drop_duplicates(["topic", "partition", "offset"])
    maps = _table(folder, "field_mappings")
    mappings = {r.module: (list(r.copy_fields), list(r.match_fields)[0]) for r in maps.itertuples()}
    events = []
    for r in msgs.itertuples():
        action, _, module, sid = model.classify_change(r.key, r.value, mappings)
        if action in ("upsert", "delete"):
            events.append({"ts": r.timestamp, "p": r.partition, "o": r.offset, "t": r.topic,
                           "module": module, "source_id": sid,
                           "op": "update" if action == "upsert" else "delete", "value": r.value})
    events.sort(key=lambda e: (e["ts"], e["p"], e["o"], e["t"]))
    replica = _table(folder, "replica_records")[["module", "id", "record_no", "fields"]].to_dict("records")
    return model.replay(replica, events, mappings, owner)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_replicate_changes_matches_one_by_one(spark, scale):
    folder = data_dir(scale)
    expected = _brute_force_replicate(folder, "19x1")
    got = P.replicate_changes(spark, folder, owner="19x1").collect()
    exp_old = sorted((r["id"], _canon(r["fields"])) for r in expected if r["id"] is not None)
    exp_new = sorted((r["module"], _canon(r["fields"])) for r in expected if r["id"] is None)
    orig_ids = set(_table(folder, "replica_records")["id"])
    got_old = sorted((r.id, _canon(r.fields)) for r in got if r.id in orig_ids)
    got_new = sorted((r.module, _canon(r.fields)) for r in got if r.id not in orig_ids)
    assert got_old == exp_old
    assert got_new == exp_new
    assert len({r.id for r in got}) == len(got)
