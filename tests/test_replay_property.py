"""Randomized: the set-based replay equals a one-message-at-a-time loop on small made-up logs."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from syncwell.operators import changes as CH
from syncwell.operators import replica as R

from . import inputs as I
from . import model

SOURCES = ["12x1", "12x2"]
event = st.tuples(st.sampled_from(SOURCES), st.sampled_from(["update", "delete"]),
                  st.sampled_from(["A", "B", None]))
existing = st.lists(st.tuples(st.sampled_from(SOURCES + [None]), st.sampled_from(["x", "y"])), max_size=4)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(event, min_size=1, max_size=8), rows=existing, copies=st.booleans())
def test_replay_equals_loop(spark, events, rows, copies):
    msgs = []
    for i, (sid, op, name) in enumerate(events):
        value = json.dumps({"id": sid, **({"firstname": name} if name else {})}) if op == "update" else json.dumps(sid)
        msgs.append((i + 1, I.key(op, "Contacts"), value))
        if copies and i == 0:
            msgs.append((i + 1, I.key(op, "Contacts"), value))
    replica_rows = [(f"12x{900 + n}", 900 + n, {"cf_1": sid, "legacy": extra} if sid else {"legacy": extra})
                    for n, (sid, extra) in enumerate(rows)]
    routed = CH.route_changes(I.messages(spark, msgs), I.mappings(spark))
    out = R.replay(I.replica(spark, replica_rows), R.key_summary(R.change_events(routed)),
                   I.mappings(spark), I.catalog(spark), "19x9").collect()

    maps = {"Contacts": (["firstname", "lastname", "email"], "cf_1")}
    seen, evs = set(), []
    for off, k, v in msgs:
        if off in seen:
            continue
        seen.add(off)
        op = json.loads(k)["operation"]
        evs.append({"module": "Contacts", "source_id": json.loads(v)["id"] if op == "update" else json.loads(v),
                    "op": op, "value": v})
    base = [{"module": "Contacts", "id": i, "record_no": n, "fields": json.dumps(f)} for i, n, f in replica_rows]
    expected = model.replay(base, evs, maps, "19x9")

    def canon(rows_):
        return sorted((r["id"] if r["id"] in {x[0] for x in replica_rows} else "",
                       json.dumps(r["fields"] if isinstance(r["fields"], dict) else json.loads(r["fields"]), sort_keys=True))
                      for r in rows_)

    got = [{"id": r.id, "fields": r.fields} for r in out]
    assert canon(got) == canon(expected)
