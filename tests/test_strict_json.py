"""Text after a JSON value, like patterns, time parameters, masking and complete CRM tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from syncwell.functions import jsonval as J
from syncwell.operators.capture import filter_records
from syncwell.plans import changes, jobs
from syncwell.sources.sinks import audit_lines

# Made-up texts; the second half is deliberately malformed.
VALID = ['{"a":1}', '"12x7"', "null", " [1,2] ", "7"]
MALFORMED = ['{"a":1} junk', '"12x7" junk', '{"a":1}{"b":2}', "1,2", "1],[2", "", "{"]


def test_text_after_a_value_is_invalid(spark):
    rows = spark.createDataFrame([(t,) for t in VALID + MALFORMED], "t string")
    got = {r.t: r.k for r in rows.select("t", J.json_kind(F.col("t"), J.parse(F.col("t"))).alias("k")).collect()}
    assert [got[t] for t in VALID] == ["object", "string", "null", "array", "number"]
    assert {got[t] for t in MALFORMED} == {None}


def test_backslash_before_an_ordinary_character(spark):
    rows = spark.createDataFrame(
        [("1x1", "M", False, '{"f":"ab"}'), ("1x2", "M", False, '{"f":"a%"}')], "id string, module string, deleted boolean, fields string")
    ids = lambda p: [r.id for r in filter_records(rows, "M", [("f", "like", p)]).collect()]
    assert ids("a\\b") == ["1x1"] and ids("a\\%") == ["1x2"] and ids("a\\") == []


def test_as_of_takes_iso_text_and_datetimes_only(spark, sf001):
    texts = [changes.replica_as_of(spark, sf001, t).count() for t in
             ("2026-03-16T00:00:00", "2026-03-16 00:00:00", datetime(2026, 3, 16))]
    assert len(set(texts)) == 1
    with pytest.raises(ValueError):
        changes.replica_as_of(spark, sf001, "yesterday")


def test_session_ids_of_any_kind_are_masked(spark):
    # Made-up session identifiers.
    keys = ['{"sessionID":12345}', '{"sessionID":"ab\\u0063d9"}', '{"sessionID":"plain77"}']
    rows = spark.createDataFrame([("t", 0, i, k, "12345 abcd9 plain77") for i, k in enumerate(keys)],
                                 "topic string, partition int, offset long, key string, value string")
    lines = [r.line for r in audit_lines(rows).orderBy("offset").collect()]
    assert "12345" not in lines[0] and "abcd9" not in lines[1] and "u0063" not in lines[1] and "plain77" not in lines[2]


@pytest.mark.parametrize("job", ["revise", "update"])
def test_written_crm_tables_are_complete(spark, sf001, tmp_path, job):
    paths = getattr(jobs, job)(spark, sf001, str(tmp_path))
    before, after = spark.read.parquet(f"{sf001}/crm_records.parquet"), spark.read.parquet(paths["crm"])
    assert after.columns == before.columns and after.count() == before.count()
    changed = after.alias("a").join(before.alias("b"), "id").where("a.fields != b.fields")
    assert changed.count() > 0
    assert changed.where("a.modifiedtime < b.modifiedtime or a.modifiedtime is null").count() == 0


def test_serving_writes_created_and_revised_records(spark, sf001, tmp_path):
    paths = jobs.serve(spark, sf001, str(tmp_path), "b0")
    before, after = spark.read.parquet(f"{sf001}/crm_records.parquet"), spark.read.parquet(paths["crm"])
    new = after.join(before.select("id"), "id", "left_anti")
    assert after.columns == before.columns and new.count() > 0
    assert new.where("createdtime is null or modifiedtime is null").count() == 0
