"""Queries over the change topic, the CRM records and the replica."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonval as J
from ..functions.ids import id_prefix, record_number
from ..functions.lineage import materialize
from ..functions.times import DEFAULT_START
from ..operators import capture as C
from ..operators import changes as CH
from ..operators import repair as RP
from ..operators import replica as R
from ..sources.tables import POSITION, Tables

# Owner stamped on replica rows: the id of the service user the replication runs as.
DEFAULT_OWNER = "19x1"
CHANGE_TOPIC = "crm.changes"
REPLICA_OUT = ["module", "id", "record_no", "source_id", "fields"]


def route_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    routed = CH.route_changes(t.change_messages, t.field_mappings)
    return CH.routed_positions(routed)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return CH.decode_messages(Tables(spark, folder).change_messages)


def map_fields(spark: SparkSession, folder: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    t = Tables(spark, folder)
    return CH.map_fields(CH.route_changes(t.change_messages, t.field_mappings), owner)


def replicate_with_quarantine(messages: DataFrame, mappings: DataFrame, replica: DataFrame,
                              catalog: DataFrame, owner: str) -> tuple[DataFrame, DataFrame]:
    """The replica after the change messages, and the rejected message positions with reasons."""
    routed = CH.route_changes(messages, mappings)
    summary = materialize(R.key_summary(R.change_events(routed)))
    new_replica = R.replay(replica, summary, mappings, catalog, owner)
    rejects = (
        routed.where(F.col("action") == "reject")
        .select(*POSITION, "reason").dropDuplicates(POSITION)
    )
    return new_replica, rejects


def change_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected change messages, one per position, with the reason: the quarantine output that
    replication writes beside the replica."""
    t = Tables(spark, folder)
    routed = CH.route_changes(t.change_messages, t.field_mappings)
    return (
        routed.where(F.col("action") == "reject")
        .select(*POSITION, "reason", "key", "value").dropDuplicates(POSITION)
    )


def replicate_changes(spark: SparkSession, folder: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    t = Tables(spark, folder)
    out, _ = replicate_with_quarantine(t.change_messages, t.field_mappings, t.replica_records,
                                       t.module_catalog, owner)
    return out.select(*REPLICA_OUT)


def replica_as_of(spark: SparkSession, folder: str, as_of: str | datetime = "2026-03-16 00:00:00",
                  owner: str = DEFAULT_OWNER) -> DataFrame:
    """``replicate_changes`` over the messages stamped at or before ``as_of``: a datetime or ISO text,
    in UTC unless it names another zone.  Any other value raises a ValueError."""
    t = Tables(spark, folder)
    moment = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(as_of)
    moment = moment.replace(tzinfo=moment.tzinfo or timezone.utc)
    cutoff = F.timestamp_micros(F.lit((moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)))
    msgs = t.change_messages.where(F.col("timestamp") <= cutoff)
    out, _ = replicate_with_quarantine(msgs, t.field_mappings, t.replica_records, t.module_catalog, owner)
    return out.select(*REPLICA_OUT)


def resolve_deletes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    routed = CH.route_changes(t.change_messages, t.field_mappings)
    return R.resolve_deletes(routed, t.replica_records, t.field_mappings)


def delete_records(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    routed = CH.route_changes(t.change_messages, t.field_mappings)
    targets = R.resolve_deletes(routed, t.replica_records, t.field_mappings)
    return R.delete_records(t.replica_records, targets)


def upsert_records(spark: SparkSession, folder: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    t = Tables(spark, folder)
    routed = CH.route_changes(t.change_messages, t.field_mappings)
    ups = routed.where(F.col("action") == "upsert")
    commands = CH.with_mapped_fields(ups, "value", owner).select(
        "module", "source_id", J.to_json_keep_nulls(F.col("mapped")).alias("fields"),
        CH.message_order().alias("ord"),
    )
    keyed = R.keyed_replica(t.replica_records, t.field_mappings)
    return R.upsert_records(keyed, commands, t.module_catalog).select(*REPLICA_OUT)


def latest_change_per_record(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    routed = CH.route_changes(t.change_messages, t.field_mappings)
    acc = (
        routed.where(F.col("action").isin("upsert", "delete"))
        .select(*POSITION, "timestamp", "module", "source_id", "action",
                F.when(F.col("action") == "upsert", F.col("value")).alias("val"))
        .dropDuplicates(POSITION)
    )
    last = F.max_by(F.struct("action", "timestamp", "partition", "offset", "val"),
                    CH.message_order())
    return acc.groupBy("module", "source_id").agg(
        last.alias("l"),
        F.count_if(F.col("action") == "upsert").alias("updates"),
        F.count_if(F.col("action") == "delete").alias("deletes"),
    ).select(
        "module", "source_id",
        F.when(F.col("l.action") == "upsert", "update").otherwise("delete").alias("last_operation"),
        F.col("l.timestamp").alias("last_timestamp"),
        F.col("l.partition").alias("last_partition"),
        F.col("l.offset").alias("last_offset"),
        F.col("l.val").alias("last_value"),
        "updates", "deletes",
    )


def sync_change_log(responses: DataFrame, catalog: DataFrame, mappings: DataFrame) -> DataFrame:
    """Replay events of the sync change log, ordered by (polled_at, poll_id, phase, pos)."""
    log = C.capture_from_sync(responses, catalog)
    mapped = mappings.select(F.col("module").alias("cat_module"))
    log = log.join(mapped, "cat_module", "inner")
    return log.select(
        F.col("cat_module").alias("module"), F.col("id").alias("source_id"),
        (F.col("phase") == 1).alias("is_delete"),
        F.when(F.col("phase") == 0, F.col("value")).alias("value"),
        F.struct("polled_at", "poll_id", "phase", "pos").alias("ord"),
    )


def apply_changes(spark: SparkSession, folder: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    t = Tables(spark, folder)
    events = sync_change_log(t.sync_responses, t.module_catalog, t.field_mappings)
    summary = materialize(R.key_summary(events))
    return R.replay(t.replica_records, summary, t.field_mappings, t.module_catalog, owner).select(*REPLICA_OUT)


def initial_load_replica(spark: SparkSession, folder: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Backfill: every live catalogued, mapped record captured from the default start, mapped
    into an empty replica (one row per source id)."""
    t = Tables(spark, folder)
    cat = t.module_catalog.select("id_prefix", F.col("module"))
    live = (
        t.crm_records.where(C.window_filter(DEFAULT_START) & ~F.col("deleted"))
        .select("id", "fields")
        .withColumn("id_prefix", id_prefix(F.col("id")))
        .join(cat, "id_prefix", "inner")
        .join(CH.mapping_table(t.field_mappings), "module", "inner")
    )
    mapped = CH.with_mapped_fields(live.withColumn("source_id", F.col("id")), "fields", owner)
    return mapped.select("module", "source_id", J.to_json_keep_nulls(F.col("mapped")).alias("fields"))


def reconcile(records: DataFrame, catalog: DataFrame, mappings: DataFrame, replica: DataFrame) -> DataFrame:
    """Status of every source id that is live in ``records`` or linked from ``replica``."""
    live = (
        records.where(~F.col("deleted"))
        .select("id", "fields")
        .withColumn("id_prefix", id_prefix(F.col("id")))
        .join(catalog.select("id_prefix", "module"), "id_prefix", "inner")
        .join(CH.mapping_table(mappings), "module", "inner")
        .select("module", F.col("id").alias("source_id"),
                J.as_object(J.parse(F.col("fields"))).alias("src_map"),
                "copy_fields", "match_field", F.lit(True).alias("is_live"))
    )
    return R.reconcile(live, R.keyed_replica(replica, mappings))


def reconcile_replica(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconcile(t.crm_records, t.module_catalog, t.field_mappings, t.replica_records)


def repair_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages that bring the replica back in line with the live CRM records."""
    return RP.repair_messages(reconcile_replica(spark, folder), Tables(spark, folder).crm_records)


def recapture_missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the CRM records whose current state never reached the change topic."""
    t = Tables(spark, folder)
    return RP.missed_changes(C.capture_changes(t.crm_records, t.module_catalog), t.change_messages)


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every replicated record on the change topic, with its time span."""
    t = Tables(spark, folder)
    return RP.record_history(t.change_messages, t.field_mappings)


def capture_changes(spark: SparkSession, folder: str, lo=None, hi=None, topic: str = CHANGE_TOPIC) -> DataFrame:
    t = Tables(spark, folder)
    return C.capture_changes(t.crm_records, t.module_catalog, lo, hi, topic).select(
        "id", "topic", "operation", "key", "value")


def changes_since(spark: SparkSession, folder: str, lo=None, hi=None) -> DataFrame:
    return C.changes_since(Tables(spark, folder).crm_records, lo, hi)


def capture_from_sync_responses(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.capture_from_sync(t.sync_responses, t.module_catalog).select(
        "poll_id", "phase", "pos", "id", "key", "value")


def flatten_sync(spark: SparkSession, folder: str) -> DataFrame:
    return C.flatten_sync(Tables(spark, folder).sync_responses)


def retrieve_records(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.retrieve_records(t.sync_responses, t.crm_records)


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    return C.export_rows(Tables(spark, folder).sync_responses)


def describe_modules(spark: SparkSession, folder: str) -> DataFrame:
    return C.describe_modules(Tables(spark, folder).crm_records)


# Example search used when no terms are given: contacts at one mail domain, or one last name.
DEFAULT_FILTER = [("email", "like", "%@corp.test"), ("lastname", "=", "Velo")]


def filter_records(spark: SparkSession, folder: str, module: str = "Contacts", terms=None,
                   connective: str = "or", ignore_case: bool = False) -> DataFrame:
    return C.filter_records(Tables(spark, folder).crm_records, module,
                            DEFAULT_FILTER if terms is None else terms, connective, ignore_case)


def tag_modules(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return CH.tag_modules(t.crm_records.select("id"), t.module_catalog).select("id", "id_prefix", "tagged_module")


def encode_changes(spark: SparkSession, folder: str, partitions: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return CH.encode_changes(t.crm_records, t.module_catalog, partitions)


def split_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    rec = Tables(spark, folder).crm_records.select("id")
    return rec.select("id", id_prefix(F.col("id")).alias("id_prefix"), record_number(F.col("id")).alias("record_number"))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    rec = Tables(spark, folder).crm_records
    value = J.to_json_keep_nulls(F.struct("id", "module", "record_no", "deleted", "assigned_user_id"))
    return rec.select(F.col("id").alias("key"), value.alias("value"))
