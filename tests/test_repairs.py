"""Replica repair, missed changes and record history against plain loops over the same tables."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from syncwell.operators import repair
from syncwell.plans import changes, monitoring
from syncwell.sources.tables import Tables

from . import inputs, model
from .conftest import data_dir

SCALES = ["sf0.001", "odd"]


def _rows(folder, name):
    found = duckdb.sql(f"select * from '{folder}/{name}.parquet'")
    plain = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v  # UTC, as Spark returns it
    return [dict(zip(found.columns, map(plain, r))) for r in found.fetchall()]


def _ordered_messages(folder):
    seen = {(m["topic"], m["partition"], m["offset"]): m for m in _rows(folder, "change_messages")}
    return sorted(seen.values(), key=lambda m: (m["timestamp"], m["partition"], m["offset"], m["topic"]))


@pytest.mark.parametrize("scale", SCALES)
def test_record_history_matches_loop(spark, scale):
    folder = data_dir(scale)
    copied = {m["module"]: m["copy_fields"] for m in _rows(folder, "field_mappings")}
    versions = {}
    for m in _ordered_messages(folder):
        action, _, module, source = model.classify_change(m["key"], m["value"], copied)
        if action not in ("upsert", "delete"):
            continue
        past = versions.setdefault((module, source), [])
        is_open = bool(past) and past[-1][1] is None
        state = {f: model.loads(m["value"]).get(f) for f in copied[module]} if action == "upsert" else None
        if is_open and past[-1][3] != state:
            past[-1][1:3] = m["timestamp"], "delete" if state is None else "update"
            is_open = False
        if state is not None and not is_open:
            past.append([m["timestamp"], None, None, state])
    want = {(*k, n): tuple(v) for k, past in versions.items() for n, v in enumerate(past, 1)}
    rows = changes.record_history(spark, folder).collect()
    got = {(r.module, r.source_id, r.version): (r.valid_from, r.valid_to, r.closed_by, json.loads(r.fields)) for r in rows}
    assert len(rows) == len(got) and got == want and len(want) > 10


@pytest.mark.parametrize("scale", SCALES)
def test_missed_changes_match_loop(spark, scale):
    folder = data_dir(scale)
    last = {}
    for m in _ordered_messages(folder):
        try:
            key, value = model.loads(m["key"]), model.loads(m["value"])
        except ValueError:
            continue
        if not isinstance(key, dict) or set(key) - model.KEY_FIELDS or not isinstance(key.get("module"), str | None):
            continue
        if key.get("operation") == "update" and isinstance(value, dict) and isinstance(value.get("id"), str):
            last[value["id"]] = ("update", key.get("module"), value)
        elif key.get("operation") == "delete" and isinstance(value, str):
            last[value] = ("delete", key.get("module"), value)
    t = Tables(spark, folder)
    want = {}
    for r in changes.capture_changes(spark, folder).collect():
        due = (r.operation, json.loads(r.key)["module"], json.loads(r.value))
        if last.get(r.id) != due:
            want[r.id] = "outdated" if r.id in last else "never_sent"
    rows = changes.recapture_missed_changes(spark, folder).collect()
    assert {r.id: r.reason for r in rows} == want and len(rows) == len(want) > 0
    # Once these messages are on the topic, nothing is missed any more.
    resent = spark.createDataFrame(
        [("crm.changes", 0, 10**9 + n, inputs.ts(10**6), r.key, r.value) for n, r in enumerate(rows)], inputs.MSG)
    due = changes.C.capture_changes(t.crm_records, t.module_catalog)
    assert repair.missed_changes(due, t.change_messages.select(resent.columns).union(resent)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_repaired_replica_agrees_with_the_records(spark, scale):
    t = Tables(spark, data_dir(scale))
    steps = changes.repair_replica(spark, data_dir(scale))
    assert steps.groupBy("module", "source_id", "step").count().where("count > 1").count() == 0
    messages = steps.select(
        F.lit("crm.changes").alias("topic"), F.lit(0).alias("partition"),
        (F.pmod(F.xxhash64("module", "source_id"), F.lit(2**40)) * 1000 + F.col("step")).alias("offset"),
        F.timestamp_seconds(F.lit(1_800_000_000)).alias("timestamp"), "key", "value")
    assert messages.count() > 0
    repaired, rejects = changes.replicate_with_quarantine(
        messages, t.field_mappings, t.replica_records, t.module_catalog, "19x1")
    status = changes.reconcile(t.crm_records, t.module_catalog, t.field_mappings, repaired)
    assert rejects.count() == 0
    assert [r.status for r in status.select("status").distinct().collect()] == ["same"]
    assert repair.repair_messages(status, t.crm_records).count() == 0


def test_every_recorded_operation_gets_one_answer(spark, sf001):
    answers = monitoring.invoke_operation(spark, sf001)
    asked = Tables(spark, sf001).operation_commands
    assert sorted(r[0] for r in answers.select("command_id").collect()) == sorted(
        r[0] for r in asked.select("command_id").collect())
    assert answers.where("not is_error").count() > 0
