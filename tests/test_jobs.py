"""Batch jobs write their outputs; the capture cursor advances only after the write."""

import pytest

from syncwell.plans import changes, jobs

from .compare import assert_same
from .conftest import data_dir


def test_capture_windows_neither_overlap_nor_gap(spark, tmp_path):
    folder = data_dir("sf0.001")
    out, cursor = str(tmp_path / "out"), str(tmp_path / "cursor")
    assert jobs.read_cursor(spark, cursor) is None
    p1, hi1 = jobs.capture(spark, folder, out, cursor, hi=1773500000)
    assert jobs.read_cursor(spark, cursor) == "1773500000"
    p2, hi2 = jobs.capture(spark, folder, out, cursor)
    a, b = spark.read.parquet(p1), spark.read.parquet(p2)
    assert a.join(b, "id").count() == 0
    whole = changes.capture_changes(spark, folder)
    rows = [r.asDict() for r in whole.collect()]
    assert_same(a.unionByName(b), rows, ["id", "topic", "operation", "key", "value"])


def test_failed_capture_leaves_the_cursor(spark, tmp_path):
    cursor = str(tmp_path / "cursor")
    jobs.capture(spark, data_dir("sf0.001"), str(tmp_path / "out"), cursor, hi=1773000000)
    with pytest.raises(Exception):
        jobs.capture(spark, str(tmp_path / "missing"), str(tmp_path / "out"), cursor)
    assert jobs.read_cursor(spark, cursor) == "1773000000"


def test_replicate_and_index_jobs_write(spark, tmp_path):
    folder = data_dir("sf0.001")
    paths = jobs.replicate(spark, folder, str(tmp_path / "r"))
    assert spark.read.parquet(paths["replica"]).count() == changes.replicate_changes(spark, folder).count()
    assert spark.read.parquet(paths["quarantine"]).where("reason is null").count() == 0
    idx = jobs.index(spark, folder, str(tmp_path / "i"))
    assert spark.read.parquet(idx["index"]).count() > 0
    with pytest.raises(Exception):
        jobs.index(spark, folder, str(tmp_path / "i"))
    assert spark.read.parquet(idx["index"]).count() > 0


def test_export_keeps_nulls(spark, tmp_path):
    path = jobs.export_sync(spark, data_dir("sf0.001"), str(tmp_path / "e"))
    back = spark.read.text(path + "/operation=updated").collect()
    assert back and all('"record"' in r.value for r in back)


def test_create_job_appends_complete_rows_with_stable_ids(spark, tmp_path):
    folder = data_dir("sf0.001")
    first = spark.read.parquet(jobs.create(spark, folder, str(tmp_path / "a")))
    again = spark.read.parquet(jobs.create(spark, folder, str(tmp_path / "b")))
    base = spark.read.parquet(f"{folder}/crm_records.parquet")
    added = first.join(base.select("id"), "id", "left_anti")
    assert added.count() > 0
    for c in ["id", "module", "record_no", "createdtime", "modifiedtime", "deleted", "fields"]:
        assert added.where(f"{c} is null").count() == 0
    assert sorted(r.id for r in first.collect()) == sorted(r.id for r in again.collect())
    assert first.select("id").distinct().count() == first.count()


def test_capture_after_a_crash_before_the_cursor_save_does_not_repeat(spark, tmp_path):
    folder = data_dir("sf0.001")
    out, cursor = str(tmp_path / "out"), str(tmp_path / "cursor")
    p1, hi = jobs.capture(spark, folder, out, cursor, hi=1773500000)
    other = str(tmp_path / "cursor2")
    p2, _ = jobs.capture(spark, folder, out, other, hi=1773500000)
    assert p1 == p2
