"""Batch jobs: the queries plus the writes they are run for.

Every job writes new folders under ``out`` and fails rather than replace a folder that exists, so
no earlier output is ever removed; rerun a failed job with a fresh ``out`` (or batch token).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import record_number
from ..functions.times import DEFAULT_START
from ..operators import capture as C
from ..operators import documents as D
from ..operators import requests as Q
from ..operators import services as S
from ..sources import inbox as I
from ..sources import sinks as K
from ..sources import topics as T
from ..sources.tables import POSITION, Tables
from ..streaming import runner as RN
from . import changes as PC
from . import messages as PM
from . import requests as PR

CURSOR_SCHEMA = "lastTimeStampToSync string"


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def read_cursor(spark: SparkSession, cursor_path: str) -> str | None:
    """The saved cursor (epoch seconds as text): the largest entry saved under ``cursor_path``, or
    None when none was saved."""
    try:
        rows = spark.read.schema(CURSOR_SCHEMA).json(cursor_path).select(
            F.max(F.col("lastTimeStampToSync").cast("bigint"))).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return None if rows[0][0] is None else str(rows[0][0])


def save_cursor(spark: SparkSession, cursor_path: str, hi: int) -> None:
    """Adds the entry ``hi=<hi>`` under ``cursor_path``; earlier entries are kept, and the
    largest one is the cursor."""
    spark.createDataFrame([(str(hi),)], CURSOR_SCHEMA).coalesce(1).write.mode("ignore").json(f"{cursor_path}/hi={hi}")


def capture(spark: SparkSession, folder: str, out: str, cursor_path: str, hi: int | None = None,
            topic: str = PC.CHANGE_TOPIC) -> tuple[str, int]:
    """One capture tick: messages for ``cursor < modifiedtime <= hi`` go to
    ``out/messages/window=<lo>-<hi>/attempt=<token>``, and only after that write commits is ``hi``
    saved as the new cursor.  A window that already has a committed attempt (a crash between the
    write and the cursor save) is not written again.  ``hi`` defaults to the largest modifiedtime present (whole seconds); a failed read or
    write leaves the cursor untouched.  Returns the output folder and the new cursor."""
    t = Tables(spark, folder)
    saved = read_cursor(spark, cursor_path)
    lo = DEFAULT_START if not saved else int(saved)
    if hi is None:
        top = t.crm_records.select(F.unix_seconds(F.max("modifiedtime"))).first()[0]
        hi = lo if top is None else max(lo, int(top))
    msgs = C.capture_changes(t.crm_records, t.module_catalog, lo, hi, topic)
    window = f"{out}/messages/window={lo}-{hi}"
    done = RN.completed_attempts(spark, window)
    if done:
        path = done[0]
    else:
        path = f"{window}/attempt={uuid.uuid4().hex}"
        msgs.select("id", "topic", "operation", "key", "value").write.mode("errorifexists").parquet(path)
    save_cursor(spark, cursor_path, hi)
    return path, hi


def replicate(spark: SparkSession, folder: str, out: str, owner: str = PC.DEFAULT_OWNER) -> dict[str, str]:
    """Writes the replica after the change topic and the quarantined messages."""
    t = Tables(spark, folder)
    replica, rejects = PC.replicate_with_quarantine(t.change_messages, t.field_mappings, t.replica_records,
                                                    t.module_catalog, owner)
    return {"replica": _write(replica.select(*PC.REPLICA_OUT), f"{out}/replica_records"),
            "quarantine": _write(rejects, f"{out}/change_quarantine")}


def apply_sync_log(spark: SparkSession, folder: str, out: str, owner: str = PC.DEFAULT_OWNER) -> str:
    return _write(PC.apply_changes(spark, folder, owner), f"{out}/replica_records")


def initial_load(spark: SparkSession, folder: str, out: str, owner: str = PC.DEFAULT_OWNER) -> str:
    return _write(PC.initial_load_replica(spark, folder, owner), f"{out}/replica_records")


def dedupe(spark: SparkSession, folder: str, out: str) -> str:
    t = Tables(spark, folder)
    return _write(T.dedupe_messages(T.union_topics([t.change_messages, t.request_messages])), f"{out}/messages")


def export_sync(spark: SparkSession, folder: str, out: str) -> str:
    """JSON lines per operation ('updated', 'deleted'), null fields kept."""
    path = f"{out}/sync_export"
    K.write_json_export(PC.export_json(spark, folder), path)
    return path


def publish_topics(spark: SparkSession, folder: str, out: str, batch: str, default_topic: str = "simple_topic",
                   default_key: str = "mykey", default_value: str = "default_value") -> str:
    t = Tables(spark, folder)
    rows = K.with_defaults(t.change_messages, default_topic, default_key, default_value)
    return K.write_topic_rows(rows, f"{out}/topics", batch)


def audit(spark: SparkSession, folder: str, out: str, batch: str) -> str:
    t = Tables(spark, folder)
    lines = K.audit_lines(T.union_topics([t.change_messages, t.request_messages]))
    return _write(lines, f"{out}/audit/batch={batch}")


def publish_activity(spark: SparkSession, folder: str, out: str, batch: str, topic: str = "simple_topic",
                     key: str = "mykey") -> dict[str, str]:
    good, bad = I.read_json_records(Tables(spark, folder).activity_docs)
    return {"messages": K.write_topic_rows(I.activity_messages(good, topic, key).drop("path"), f"{out}/topics", batch),
            "quarantine": _write(bad, f"{out}/activity_quarantine/batch={batch}")}


def serve(spark: SparkSession, folder: str, out: str, batch: str,
          methods: dict[str, S.Handler] | None = None) -> dict[str, str]:
    """Serves the request topics once: replies, dead letters and the ticket feed are appended as
    topic rows, and the CRM table with the created and revised records is written beside them.
    ``methods`` holds handlers of create methods."""
    t = Tables(spark, folder)
    routed = Q.route_requests(t.request_messages).dropDuplicates(POSITION)
    res = Q.serve_batch(routed, t.crm_records, t.routing_rules, t.module_catalog, methods=methods)
    msgs = res["replies"].drop("kind").unionByName(res["errors"]).unionByName(res["feed"])
    crm = Q.with_revisions(t.crm_records.unionByName(Q.created_rows(res["created"])), res["revised"])
    return {"messages": K.write_topic_rows(msgs, f"{out}/topics", batch),
            "crm": _write(crm, f"{out}/crm_records")}


def create(spark: SparkSession, folder: str, out: str) -> str:
    """The CRM table with the rows of create requests appended (ids are retry-stable)."""
    t = Tables(spark, folder)
    routed = Q.route_requests(t.request_messages).dropDuplicates(POSITION)
    new = Q.create_records(routed, t.routing_rules, t.crm_records, t.module_catalog)
    rows = new.select("id", "module", record_number(F.col("id")).alias("record_no"),
                      F.col("timestamp").alias("createdtime"), F.col("timestamp").alias("modifiedtime"),
                      F.lit(False).alias("deleted"), F.col("owner").alias("assigned_user_id"), "fields")
    return _write(t.crm_records.unionByName(rows), f"{out}/crm_records")


def _revised_crm(t: Tables, changed: DataFrame, commands: DataFrame) -> DataFrame:
    return Q.with_revisions(t.crm_records, changed.select("id", "fields").join(Q.revision_times(commands), "id"))


def revise(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """The CRM table after the revise requests, which change the fields that they send."""
    t, changed = Tables(spark, folder), PR.revise_records(spark, folder)
    return {"crm": _write(_revised_crm(t, changed, PR.revise_commands(t)), f"{out}/crm_records"),
            "quarantine": _write(PR.revise_rejects(spark, folder), f"{out}/revise_quarantine")}


def update(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """The CRM table after the revise requests taken as updates, which replace all fields."""
    t, changed = Tables(spark, folder), PR.update_records(spark, folder)
    return {"crm": _write(_revised_crm(t, changed, PR.revise_commands(t)), f"{out}/crm_records"),
            "quarantine": _write(PR.revise_rejects(spark, folder), f"{out}/update_quarantine")}


def answered(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The replies in ``ledger``, one per answered command; None if there are none yet."""
    done = RN.completed_attempts(spark, ledger)
    return spark.read.parquet(*done) if done else None


def invoke(spark: SparkSession, folder: str, ledger: str, handlers: dict[str, S.Handler] | None = None,
           parts: int = 8) -> DataFrame | None:
    """Answers the operation commands that ``ledger`` does not hold yet, and returns all replies.

    Commands run in ``parts``.  The replies of a part are committed to the ledger before the next one
    starts, so a job that failed and is repeated calls no service again for a committed command.  Within
    the part that failed, calls can repeat; more parts make it smaller."""
    t = Tables(spark, folder)
    known = S.record_handlers(t.crm_records, t.module_catalog) | (handlers or {})
    for part in range(parts):
        todo, done = t.operation_commands.where(F.pmod(F.xxhash64("command_id"), F.lit(parts)) == part), answered(spark, ledger)
        if done is not None:
            todo = todo.join(done.select("command_id"), "command_id", "left_anti")
        if not todo.isEmpty():
            _write(S.invoke_operation(todo, known), f"{ledger}/attempt={uuid.uuid4().hex}")
    return answered(spark, ledger)


def purge(spark: SparkSession, folder: str, out: str) -> str:
    """The topics without the data of deleted records, with their positions and timestamps."""
    path = f"{out}/purged_topics"
    PM.purge_deleted_records(spark, folder).write.partitionBy("topic").mode("errorifexists").parquet(path)
    return path


def quarantine(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """The change messages that replication rejects, and the keys that do not decode, with the reasons."""
    keys = PC.decode_messages(spark, folder).where("reason is not null").select(*POSITION, "reason")
    return {"changes": _write(PC.change_quarantine(spark, folder), f"{out}/change_quarantine"),
            "keys": _write(keys, f"{out}/key_quarantine")}


def index(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Writes the index after all commands, the rejected commands and the generated ids."""
    t = Tables(spark, folder)
    cmds = D.classify_commands(t.index_commands)
    return {
        "index": _write(D.apply_commands(t.index_documents, cmds), f"{out}/index_documents"),
        "quarantine": _write(D.rejected(cmds).unionByName(D.unknown_patches(t.index_documents, cmds)),
                             f"{out}/index_quarantine"),
        "generated_ids": _write(D.generated_ids(t.index_commands), f"{out}/generated_ids"),
    }
