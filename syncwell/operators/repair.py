"""Repairs and history: messages that bring a drifted replica or a change topic up to date, and the
past states of replicated records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonval as J
from ..functions.lineage import materialize
from . import ordered as O
from .changes import decode_keys, encode_key, route_changes

RECORD = ["module", "source_id"]
ORDER = ["timestamp", "partition", "offset", "topic"]


def repair_messages(reconciled: DataFrame, records: DataFrame) -> DataFrame:
    """Change messages, numbered by ``step`` per (module, source_id), after which the replica agrees
    with the live ``records``.

    ``reconciled`` is the output of ``replica.reconcile``.  A delete removes one linked row, so an
    orphan needs one per row, and a duplicate one for each row but the last, which an update then
    corrects.  Missing and differing rows need an update only."""
    status, rows = F.col("status"), F.col("replica_rows").cast("int")
    last = F.when(status == "orphan", rows).when(status == "duplicate", rows).otherwise(1)
    live = records.where(~F.col("deleted")).select(F.col("id").alias("source_id"), "fields")
    steps = reconciled.where(status != "same").select(
        *RECORD, status, last.alias("last"), F.explode(F.sequence(F.lit(1), last)).alias("step"))
    operation = F.when((status == "orphan") | (F.col("step") < F.col("last")), "delete").otherwise("update")
    return steps.withColumn("operation", operation).join(live, "source_id", "left").select(
        *RECORD, "step", "operation", encode_key(F.col("operation"), F.col("module")).alias("key"),
        F.when(F.col("operation") == "delete", J.quoted(F.col("source_id"))).otherwise(F.col("fields")).alias("value"))


def _digest(value: Column) -> Column:
    """Digest of a JSON text that does not depend on member order or spacing."""
    return F.sha2(F.coalesce(F.to_json(J.parse(value)), value), 256)


def missed_changes(due: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows of ``due`` (``capture.capture_changes``) that the last message of their record does not
    carry: reason 'never_sent' without any message, else 'outdated'.

    Only a digest of every message's value is grouped, and copies of a message change nothing."""
    v, operation = F.col("_v"), F.col("operation")
    sent = decode_keys(messages).where(F.col("reason").isNull() & operation.isin("update", "delete")) \
        .withColumn("_v", J.parse(F.col("value")))
    record = F.when(operation == "update", J.string_member(v, "id")).when(
        J.json_kind(F.col("value"), v) == "string", v.cast("string"))
    last = (
        sent.select(record.alias("id"), encode_key(operation, F.col("module")).alias("sent_key"),
                    _digest(F.col("value")).alias("sent_value"), *ORDER)
        .where(F.col("id").isNotNull()).groupBy("id")
        .agg(F.max_by(F.struct("sent_key", "sent_value"), F.struct(*ORDER)).alias("last")))
    current = (F.col("last.sent_key") == F.col("key")) & (F.col("last.sent_value") == _digest(F.col("value")))
    return due.join(last, "id", "left").where(F.col("last").isNull() | ~current).select(
        "id", F.when(F.col("last").isNull(), "never_sent").otherwise("outdated").alias("reason"),
        "operation", "key", "value")


def record_history(messages: DataFrame, mappings: DataFrame) -> DataFrame:
    """One row per state that a replicated record had, with the time span in which it held.

    A state is the values of the module's copy fields.  An update with another state than the one
    before it opens a version; the next such update or a delete closes it.  A repeated copy of a
    message follows its original and so has no effect.  All windows run per hour of a record and are
    joined at the hours' edges, so that one busy record is spread over many tasks."""
    routed = route_changes(messages, mappings).where(F.col("action").isin("upsert", "delete"))
    fields, parsed = F.array_distinct("copy_fields"), F.col("_obj")
    state = F.map_from_arrays(fields, F.transform(fields, lambda f: F.try_element_at(parsed, f)))
    events = materialize(
        routed.withColumn("_obj", F.when(F.col("action") == "upsert", J.as_object(J.parse(F.col("value")))))
        .select(*RECORD, *ORDER, F.when(F.col("action") == "upsert", J.to_json_keep_nulls(state)).alias("fields")))
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))
    # Whether something changes: a null state is that of a record without an open version.
    steps = O.previous_row(events, RECORD, ORDER, hour, F.col("fields"), "before") \
        .where(~F.equal_null(F.col("fields"), F.col("before"))).drop("before")
    steps = materialize(steps.withColumn("at", F.struct(*ORDER, F.col("fields").isNull().alias("is_delete"))))
    spans = O.next_value(steps, RECORD, "at", hour, "closing").where(F.col("fields").isNotNull())
    return O.bucketed_rank(spans, RECORD, "at", hour, "version", "versions").select(
        *RECORD, "version", F.col("timestamp").alias("valid_from"), F.col("closing.timestamp").alias("valid_to"),
        F.when(F.col("closing.is_delete"), "delete").when(F.col("closing").isNotNull(), "update").alias("closed_by"),
        "fields")
