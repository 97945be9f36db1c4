"""Edge cases of capture, replication and request serving on small made-up inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from syncwell.functions.ids import id_prefix, record_number
from syncwell.operators import capture as C
from syncwell.operators import changes as CH
from syncwell.operators import replica as R
from syncwell.operators import requests as Q
from syncwell.sources import sinks

from . import inputs as I


def _replicate(spark, rows, replica_rows):
    routed = CH.route_changes(I.messages(spark, rows), I.mappings(spark))
    summary = R.key_summary(R.change_events(routed))
    out = R.replay(I.replica(spark, replica_rows), summary, I.mappings(spark), I.catalog(spark), "19x9")
    return {r.id: json.loads(r.fields) for r in out.collect()}, routed


def test_key_encodes_operation_first_without_spaces(spark):
    df = spark.createDataFrame([("577", "577")], "op string, m string")
    assert df.select(CH.encode_key(F.col("op"), F.col("m"))).first()[0] == '{"operation":"577","module":"577"}'


def test_key_decodes_back(spark):
    rows = [(1, '{"operation":"update","module":"Contacts"}', "{}"),
            (2, '{"module":"Contacts","operation":"delete"}', '"12x1"')]
    dec = {r.offset: (r.operation, r.module, r.reason) for r in CH.decode_messages(I.messages(spark, rows)).collect()}
    assert dec == {1: ("update", "Contacts", None), 2: ("delete", "Contacts", None)}


def test_decode_reasons(spark):
    rows = [(1, None, "x"), (2, '{"operation":"update"', "x"), (3, '"text"', "x"),
            (4, '{"operation":"update","module":"C","extra":1}', "x"), (5, '{"operation":1,"module":"C"}', "x"),
            (6, '{"operation":null}', "x")]
    dec = {r.offset: r.reason for r in CH.decode_messages(I.messages(spark, rows)).collect()}
    assert dec == {1: "null", 2: "invalid_json", 3: "not_object", 4: "unknown_field", 5: "wrong_type", 6: None}


def test_routing_skips_rejects_and_carries_on(spark):
    rows = [(1, I.key("create", "Contacts"), '{"id":"12x1"}'),
            (2, I.key("UPDATE", "Contacts"), '{"id":"12x1"}'),
            (3, '{"operation":"update","module":"Contacts"', '{"id":"12x1"}'),
            (4, '{"operation":"update","module":"Contacts","source":"crm"}', '{"id":"12x1"}'),
            (5, I.key("update", "HelpDesk"), '{"id":"17x1"}'),
            (6, I.key("delete", "Contacts"), '{"id":"12x1"}'),
            (7, I.key("update", "Contacts"), '"12x1"'),
            (8, I.key("update", "Contacts"), '{"id":"12x1","firstname":"Ann"}')]
    routed = CH.routed_positions(CH.route_changes(I.messages(spark, rows), I.mappings(spark)))
    got = {r.offset: (r.action, r.reason) for r in routed.collect()}
    assert got == {1: ("skip", None), 2: ("skip", None), 3: ("reject", "bad_key"), 4: ("reject", "bad_key"),
                   5: ("reject", "unmapped_module"), 6: ("reject", "bad_value"), 7: ("reject", "bad_value"),
                   8: ("upsert", None)}


def test_update_nulls_missing_fields_and_skips_unmapped_ones(spark):
    rows = [(1, I.key("update", "Contacts"), '{"id":"12x1","firstname":"Ann","notes":"not mapped"}')]
    out, _ = _replicate(spark, rows, [("12x900", 900, {"id": "12x900", "cf_1": "12x1", "lastname": "Old", "keep": "k"})])
    assert out["12x900"] == {"id": "12x900", "cf_1": "12x1", "firstname": "Ann", "lastname": None,
                             "email": None, "assigned_user_id": "19x9", "keep": "k"}


def test_delete_without_match_changes_nothing(spark):
    rows = [(1, I.key("delete", "Contacts"), '"12x404"')]
    out, _ = _replicate(spark, rows, [("12x900", 900, {"cf_1": "12x1"})])
    assert list(out) == ["12x900"]


def test_delete_with_two_matches_removes_the_lower_record_number(spark):
    rows = [(1, I.key("delete", "Contacts"), '"12x1"')]
    out, _ = _replicate(spark, rows, [("12x901", 901, {"cf_1": "12x1"}), ("12x900", 900, {"cf_1": "12x1"})])
    assert list(out) == ["12x901"]


def test_delete_then_update_inserts_a_fresh_row_without_old_fields(spark):
    rows = [(1, I.key("delete", "Contacts"), '"12x1"'),
            (2, I.key("update", "Contacts"), '{"id":"12x1","firstname":"New"}')]
    out, _ = _replicate(spark, rows, [("12x900", 900, {"cf_1": "12x1", "legacy": "gone"})])
    assert "12x900" not in out
    (new_id, fields), = out.items()
    assert fields == {"firstname": "New", "lastname": None, "email": None, "assigned_user_id": "19x9", "cf_1": "12x1"}
    assert new_id.startswith("12x")


def test_copies_of_a_delete_count_once(spark):
    dup = ("crm.changes", 0, 1, I.ts(1), I.key("delete", "Contacts"), '"12x1"')
    out, _ = _replicate(spark, [dup, dup], [("12x900", 900, {"cf_1": "12x1"}), ("12x901", 901, {"cf_1": "12x1"})])
    assert list(out) == ["12x901"]


def test_unknown_prefix_is_dropped_and_deleted_records_become_deletes(spark):
    recs = I.crm(spark, [("12x1", "Contacts", 1, False, {"id": "12x1"}), ("99x2", "cbCustom", 2, False, {"id": "99x2"}),
                         ("11x3", "Accounts", 3, True, {"id": "11x3"})])
    got = {r.id: (r.operation, r.key, r.value) for r in C.capture_changes(recs, I.catalog(spark), lo=0).collect()}
    assert got == {"12x1": ("update", '{"operation":"update","module":"Contacts"}', '{"id": "12x1"}'),
                   "11x3": ("delete", '{"operation":"delete","module":"Accounts"}', '"11x3"')}


def test_row_stamped_at_the_cursor_falls_in_the_earlier_window(spark):
    recs = I.crm(spark, [("12x1", "Contacts", 1, False, {})])
    at = int(I.T0.replace(tzinfo=dt.timezone.utc).timestamp())
    assert C.changes_since(recs, lo=at - 60, hi=at).count() == 1
    assert C.changes_since(recs, lo=at, hi=at + 60).count() == 0


def test_id_in_both_lists_ends_deleted(spark):
    body = json.dumps({"updated": [{"id": "12x1", "firstname": "A"}], "deleted": ["12x1"]})
    resp = spark.createDataFrame([(1, I.T0, "", body)], "poll_id long, polled_at timestamp, cursor string, body string")
    log = C.flatten_sync(resp).orderBy("poll_id", "phase", "pos").collect()
    assert [(r.operation, r.id) for r in log] == [("update", "12x1"), ("delete", "12x1")]


def test_malformed_ids_split_safely(spark):
    df = spark.createDataFrame([("12",), ("12x4x5",), ("12xab",)], "id string")
    got = [(r[0], r[1]) for r in df.select(id_prefix(F.col("id")), record_number(F.col("id"))).collect()]
    assert got == [("12", None), ("12", 4), ("12", None)]


def test_null_topic_key_value_take_defaults_and_empty_stays(spark):
    df = spark.createDataFrame([(None, None, None), ("", "", "")], "topic string, key string, value string")
    got = sinks.with_defaults(df, "t", "k", "v").collect()
    assert [tuple(r) for r in got] == [("t", "k", "v"), ("", "", "")]


def test_audit_line_masks_the_session_id(spark):
    k = I.request_key("Contacts", session="abc123")
    df = spark.createDataFrame([("req.get", 1, 7, I.T0, k, "value abc123")], I.MSG)
    line = sinks.audit_lines(df).first().line
    assert "abc123" not in line
    assert line.startswith("Topic - req.get, Key - ") and ", Partition - 1, Value: value " in line


def _serve(spark, reqs, crm_rows, **more):
    msgs = spark.createDataFrame(
        [(t, 0, o, I.ts(o), k, v) for t, o, k, v in reqs], I.MSG)
    routed = Q.route_requests(msgs)
    return Q.serve_batch(routed, I.crm(spark, crm_rows), I.rules(spark), I.catalog(spark), **more)


def test_revise_clears_a_null_field_and_keeps_an_absent_one(spark):
    recs = I.crm(spark, [("12x1", "Contacts", 1, False, {"id": "12x1", "a": "1", "b": "2"})])
    msgs = spark.createDataFrame([("req.update", 0, 1, I.T0, I.request_key("Contacts"), '{"id":"12x1","a":null}')], I.MSG)
    cmds = Q.revise_commands(Q.route_requests(msgs), recs.select("id"))
    out = json.loads(Q.revise_records(recs, cmds).first().fields)
    assert out == {"id": "12x1", "a": None, "b": "2"}


def test_create_keeps_a_sent_owner_but_prepare_writes_overwrites_it(spark):
    msgs = spark.createDataFrame(
        [("req.save", 0, 1, I.T0, I.request_key("Contacts", user="19x5"), '{"assigned_user_id":"19x7","n":1}')], I.MSG)
    routed = Q.route_requests(msgs)
    created = Q.create_records(routed, I.rules(spark), I.crm(spark, []), I.catalog(spark)).first()
    assert json.loads(created.fields) == {"assigned_user_id": "19x7", "n": 1}
    prepared = Q.prepare_writes(routed, I.rules(spark)).first()
    assert json.loads(prepared.element) == {"assigned_user_id": "19x5", "n": 1, "element_type": "Contacts"}


def test_lookups(spark):
    recs = [("12x1", "Contacts", 1, False, {"id": "12x1", "name": "12x1"}),
            ("12x2", "Contacts", 2, False, {"id": "12x2", "name": "O'Neil"}),
            ("12x3", "Contacts", 3, True, {"id": "12x3", "name": "gone"})]
    reqs = [("req.get", 1, I.request_key("Contacts", search="12x1", field="name"), ""),
            ("req.get", 2, I.request_key("Contacts", search="nobody", field="name"), ""),
            ("req.get", 3, I.request_key("Contacts", search="", field="name"), ""),
            ("req.get", 4, I.request_key("Contacts", search="O'Neil", field="name"), ""),
            ("req.get", 5, I.request_key("Contacts", search="gone", field="name"), ""),
            ("req.get", 6, I.request_key(None, search="x", field="name"), "")]
    out = _serve(spark, reqs, recs)
    replies = sorted((r.offset, json.loads(r.value)["id"]) for r in out["replies"].collect())
    assert replies == [(1, "12x1"), (4, "12x2")]
    errors = sorted((r.offset, r.value) for r in out["errors"].collect())
    assert errors == [(3, "Miss nameOrId field"), (6, "Miss module field")]


def test_ticket_create_then_revise_gives_two_replies_and_one_feed_message(spark):
    recs = [("43x1", "Ticket", 1, False, {"id": "43x1", "barcode": "B1"})]
    reqs = [("req.signed", 1, I.request_key("orderTickets"), '{"barcode":"B2","seat":"A1"}'),
            ("req.update", 2, I.request_key("orderTickets"), '{"id":"43x1","seat":"B7"}')]
    out = _serve(spark, reqs, recs)
    kinds = sorted(r.kind for r in out["replies"].collect())
    assert kinds == ["create", "revise"]
    feed = out["feed"].collect()
    assert len(feed) == 1 and feed[0].key == "B2" and feed[0].topic == "ticket_access_information"
    revised = [json.loads(r.value) for r in out["replies"].collect() if r.kind == "revise"][0]
    assert revised["seat"] == "B7" and revised["barcode"] == "B1" and revised["element_type"] == "Ticket"


def test_failed_revise_is_a_dead_letter_with_the_element_as_text(spark):
    reqs = [("req.update", 1, I.request_key("Contacts"), '{"id":"12x404","a":1}')]
    out = _serve(spark, reqs, [])
    (err,) = out["errors"].collect()
    v = json.loads(err.value)
    assert v["elementType"] == "Contacts" and json.loads(v["element"])["id"] == "12x404"


def test_each_revise_reply_shows_the_record_just_after_it(spark):
    recs = [("12x1", "Contacts", 1, False, {"id": "12x1", "a": "0", "b": "0"})]
    reqs = [("req.update", 1, I.request_key("Contacts"), '{"id":"12x1","a":"1"}'),
            ("req.update", 90, I.request_key("Contacts"), '{"id":"12x1","b":"2"}'),
            ("req.update", 200, I.request_key("Contacts"), '{"id":"12x1","a":null}')]
    out = _serve(spark, reqs, recs)
    got = {r.offset: json.loads(r.value) for r in out["replies"].collect()}
    assert (got[1]["a"], got[1]["b"]) == ("1", "0")
    assert (got[90]["a"], got[90]["b"]) == ("1", "2")
    assert (got[200]["a"], got[200]["b"]) == (None, "2")
