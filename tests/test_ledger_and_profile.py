"""Answered commands are kept, fields are profiled, and deleted records leave the topics."""

import json
import os
from collections import defaultdict

import pytest

from syncwell.operators import capture
from syncwell.plans import jobs, messages, monitoring
from syncwell.sources.tables import Tables

from . import inputs


def test_profiles_equal_a_loop(spark, sf01):
    odd = inputs.crm(spark, [("12x1", "M", 1, False, {"a": "", "b": None, "c": 1, "d": [1], "e": "x"}), ("12x2", "M", 2, False, {"c": "1", "d": {}, "e": "x"}),
                             ("12x3", "M", 3, True, {"f": 1}), ("12x4", "M", 4, False, {"c": True, "e": " "})])
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", list: "array", dict: "object"}
    for records in (odd, Tables(spark, sf01).crm_records):
        count, filled = defaultdict(int), defaultdict(list)
        for r in records.where("not deleted").collect():
            count[r.module] += 1
            for name, value in json.loads(r.fields).items():
                filled[r.module, name] += [] if value in (None, "") else [value]
        expected = {(*k, count[k[0]], len(v), tuple(sorted({kinds[type(x)] for x in v})), len({json.dumps(x, sort_keys=True) for x in v}))
                    for k, v in filled.items()}
        assert {(*r[:4], tuple(r.types), r.distinct_values) for r in capture.profile_fields(records).collect()} == expected
    assert monitoring.profile_module_fields(spark, sf01).count() == len(expected)


def test_purged_topics_hold_no_data_of_deleted_records(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    deleted = {r.id for r in t.crm_records.where("deleted").collect()}

    def carried(value):
        try:
            doc = json.loads(value or "")
        except ValueError:
            return None
        return doc.get("id") if isinstance(doc, dict) else None

    every = {tuple(r) for table in (t.change_messages, t.request_messages)
             for r in table.select("topic", "partition", "offset", "timestamp", "key", "value").collect()}
    kept = {r for r in every if carried(r[5]) not in deleted}
    rows = messages.purge_deleted_records(spark, sf01).collect()
    assert {tuple(r) for r in rows} == kept and len(rows) == len(kept) < len(every)
    assert spark.read.parquet(jobs.purge(spark, sf01, str(tmp_path))).count() == len(kept)
