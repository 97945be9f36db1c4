"""Queries over the request topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import requests as Q
from ..sources.tables import POSITION, Tables

ROUTED_OUT = ["topic", "partition", "offset", "action", "reason", *Q.KEY_FIELDS]


def _routed(t: Tables, topics=None) -> DataFrame:
    """Routed requests, one row per message position."""
    return Q.route_requests(t.request_messages, topics).dropDuplicates(POSITION)


def route_requests(spark: SparkSession, folder: str, topics: dict | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return Q.route_requests(t.request_messages, topics).select(*ROUTED_OUT).dropDuplicates(POSITION)


def prepare_writes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.prepare_writes(_routed(t), t.routing_rules).select(
        *POSITION, "method", "element_type", "element", "ticket_feed")


def validate_lookups(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.validate_lookups(_routed(t), t.routing_rules).select(
        *POSITION, "error", "read_module", "search", "name_field", "at_time")


def _matches(t: Tables) -> DataFrame:
    valid = Q.validate_lookups(_routed(t), t.routing_rules)
    return Q.lookup_matches(valid, Q.live_records(t.crm_records), t.routing_rules)


def lookup_by_id_or_name(spark: SparkSession, folder: str) -> DataFrame:
    return _matches(Tables(spark, folder)).where(~F.col("dated")).select(*POSITION, "record_id")


def lookup_at_time(spark: SparkSession, folder: str) -> DataFrame:
    return _matches(Tables(spark, folder)).where(F.col("dated")).select(*POSITION, "record_id")


def lookup_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    valid = Q.validate_lookups(_routed(t), t.routing_rules)
    counts = Q.lookup_matches(valid, Q.live_records(t.crm_records), t.routing_rules) \
        .groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n"))
    return valid.join(counts, POSITION, "left").select(
        *POSITION, "error",
        F.when(F.col("error").isNull(), F.coalesce("n", F.lit(0))).alias("matches"))


def create_records(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.create_records(_routed(t), t.routing_rules, t.crm_records, t.module_catalog).select(
        *POSITION, "module", "id", "fields")


def revise_commands(t: Tables) -> DataFrame:
    """The revise requests of the request topics, each marked as accepted or not."""
    live_ids = t.crm_records.where(~F.col("deleted")).select("id")
    return Q.revise_commands(_routed(t), live_ids)


def update_records(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.update_records(t.crm_records, revise_commands(t))


def revise_records(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.revise_records(t.crm_records, revise_commands(t))


def revise_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Revise commands that name no live record, with the reason (quarantine)."""
    t = Tables(spark, folder)
    c = revise_commands(t).where(~F.col("accepted"))
    return c.select(*POSITION, F.when(F.col("target_id").isNull(), "no_id").otherwise("unknown_id").alias("reason"))


def _serve(spark: SparkSession, folder: str, **kw) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return Q.serve_batch(_routed(t), t.crm_records, t.routing_rules, t.module_catalog, **kw)


def emit_replies(spark: SparkSession, folder: str, notify_topic: str = Q.NOTIFY_TOPIC) -> DataFrame:
    return _serve(spark, folder, notify_topic=notify_topic)["replies"]


def emit_errors(spark: SparkSession, folder: str, error_topic: str = Q.ERROR_TOPIC) -> DataFrame:
    """Dead letters of invalid lookups and failed revises; of the CRM records only ids are read."""
    t = Tables(spark, folder)
    routed = _routed(t)
    prepared = Q.prepare_writes(routed, t.routing_rules)
    created, _ = Q.run_creates(prepared, t.crm_records, t.module_catalog)
    ids = t.crm_records.where(~F.col("deleted")).select("id").unionByName(created.select(F.col("new_id").alias("id")))
    return Q.dead_letters(Q.validate_lookups(routed, t.routing_rules),
                          Q.revise_commands(prepared, ids, payload="element_map"), error_topic=error_topic)


def emit_ticket_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Created tickets and subscriptions for the access feed; revises and lookups are not computed."""
    t = Tables(spark, folder)
    created, _ = Q.run_creates(Q.prepare_writes(_routed(t), t.routing_rules), t.crm_records, t.module_catalog)
    return Q.ticket_feed(created)


def serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """All output messages of one serving pass: replies, dead letters and the ticket feed."""
    s = _serve(spark, folder)
    return (
        s["replies"].unionByName(s["errors"].withColumn("kind", F.lit("error")))
        .unionByName(s["feed"].withColumn("kind", F.lit("feed")))
    )


def apply_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The CRM table, ready for the next capture, after all create and revise requests."""
    t = Tables(spark, folder)
    return Q.apply_writes(_routed(t), t.crm_records, t.routing_rules, t.module_catalog).select(
        "id", "module", "record_no", "createdtime", "modifiedtime", "deleted", "assigned_user_id", "fields")


def caller_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    r = Q.route_requests(t.request_messages).select(*POSITION, "action", "userID") \
        .dropDuplicates(POSITION).where(F.col("action") != "reject")
    return r.groupBy("userID").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("action") == "lookup").alias("lookups"),
        F.count_if(F.col("action") == "create").alias("creates"),
        F.count_if(F.col("action") == "revise").alias("revises"),
        F.count_if(F.col("action") == "ignore").alias("ignored"),
    )
