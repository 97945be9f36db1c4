"""Physical plan shape: no nested-loop joins, no row-at-a-time Python, filters reach the scan."""

import pytest

from syncwell.plans import changes, documents, messages, monitoring, requests

from .conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [requests.lookup_by_id_or_name, requests.lookup_at_time, requests.emit_replies,
                                changes.replicate_changes, changes.reconcile_replica, monitoring.field_churn])
def test_no_nested_loop_join(spark, fn):
    plan = _plan(fn(spark, data_dir("sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("fn", [changes.replicate_changes, changes.apply_changes, requests.serve_requests,
                                monitoring.change_volume_by_module_hour, messages.audit_messages,
                                monitoring.late_message_report])
def test_no_python_in_the_plan(spark, fn):
    plan = _plan(fn(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_documents_merge_without_python(spark):
    plan = _plan(documents.index_apply_commands(spark, data_dir("sf0.001")))
    assert "InPandas" not in plan and "Python" not in plan and "InArrow" not in plan


def test_cursor_window_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df = changes.changes_since(spark, data_dir("sf0.001"), lo=1772000000, hi=1773000000)
    plan = _plan(df)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(modifiedtime), GreaterThan(modifiedtime," in plan
    assert "LessThanOrEqual(modifiedtime," in plan


def test_filter_records_prunes_and_pushes_module(spark):
    plan = _plan(changes.filter_records(spark, data_dir("sf0.001")))
    assert "EqualTo(module,Contacts)" in plan
    assert "ReadSchema: struct<id:string,module:string,deleted:boolean,fields:string>" in plan
