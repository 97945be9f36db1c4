"""Record numbers depend on the data alone, and request writes equal a loop over the requests."""

import json

from syncwell.functions.ids import sequence_numbers
from syncwell.plans import requests

from .conftest import data_dir


def test_ids_do_not_depend_on_the_cluster(spark):
    folder, seen = data_dir("sf0.01"), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("8", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = requests.create_records(spark, folder).collect()
            seen.append({(r.topic, r.partition, r.offset): r.id for r in rows})
            numbers = [r.seq_no for r in sequence_numbers(spark.range(500), ["id"]).collect()]
            assert sorted(numbers) == list(range(1, 501))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen[0] == seen[1] and len(set(seen[0].values())) == len(seen[0])


def test_applied_requests_equal_a_loop(spark):
    folder = data_dir("sf0.01")
    table = {r.id: r.asDict() | {"fields": json.loads(r.fields)} for r in spark.read.parquet(f"{folder}/crm_records.parquet").collect()}
    times = {(m.topic, m.partition, m.offset): m.timestamp
             for m in spark.read.parquet(f"{folder}/request_messages.parquet").select("topic", "partition", "offset", "timestamp").collect()}
    writes = [(times[w.topic, w.partition, w.offset], w.partition, w.offset, w.topic, w) for w in requests.prepare_writes(spark, folder).collect()]
    created = []
    for at, *_, w in sorted(writes, key=lambda x: x[:4]):
        sent = json.loads(w.element)
        if w.method != "revise":
            created.append((w.element_type, at, at, False, sent["assigned_user_id"], {k: v for k, v in sent.items() if k != "id"}))
            continue
        known = table.get(sent.get("id")) if isinstance(sent.get("id"), str) else None
        if known and not known["deleted"]:
            known["fields"].update(sent)
            known.update(assigned_user_id=sent["assigned_user_id"], modifiedtime=at)
    got = {r.id: r.asDict() | {"fields": json.loads(r.fields)} for r in requests.apply_requests(spark, folder).collect()}
    assert {k: got.pop(k) for k in table} == table
    new = [(r["module"], r["createdtime"], r["modifiedtime"], r["deleted"], r["assigned_user_id"],
            {k: v for k, v in r["fields"].items() if k != "id"}) for r in got.values()]
    assert sorted(map(_sorted, new), key=str) == sorted(map(_sorted, created), key=str)
    assert all(r["id"] == r["fields"]["id"] and r["id"].endswith(f"x{r['record_no']}") for r in got.values())


def _sorted(row):
    return (*row[:-1], json.dumps(row[-1], sort_keys=True))
