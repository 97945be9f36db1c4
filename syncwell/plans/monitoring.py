"""Monitoring queries over the topics, the replication flow and service replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import jsonval as J
from ..functions.lineage import materialize
from ..functions.times import day_utc, hour_utc, parse_utc_seconds, seconds_between
from ..functions.ids import id_prefix
from ..operators import capture as C
from ..operators import changes as CH
from ..operators import ordered as O
from ..operators import requests as Q
from ..operators import services as S
from ..sources import topics as T
from ..sources.tables import POSITION, Tables
from .changes import reconcile_replica

# Offsets per bucket when stitching long topic partitions (see operators.ordered).
OFFSET_BUCKET = 1 << 20


def _accepted(t: Tables) -> DataFrame:
    """Accepted change messages, one row per position, slim columns."""
    routed = CH.route_changes(t.change_messages, t.field_mappings)
    return (
        routed.where(F.col("action").isin("upsert", "delete"))
        .select(*POSITION, "timestamp", "action", "module", "source_id", "value")
        .dropDuplicates(POSITION)
    )


def change_volume_by_module_hour(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    dec = CH.with_record_id(CH.decode_keys(t.change_messages).where(F.col("reason").isNull())).select(
        *POSITION, hour_utc(F.col("timestamp")).alias("hour"), "module", "operation", "rid",
    ).dropDuplicates(POSITION)
    return dec.groupBy("hour", "module", "operation").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("rid").alias("distinct_records"))


def _counts(t: Tables) -> DataFrame:
    routed = CH.route_changes(t.change_messages, t.field_mappings)
    acc = routed.where(F.col("action").isin("upsert", "delete")) \
        .select(*POSITION, "module", "source_id").dropDuplicates(POSITION)
    return acc.groupBy("module", "source_id").agg(F.count(F.lit(1)).alias("messages"))


def hot_records_topk(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Top ``k`` records by accepted messages; the global order is a per-partition top-k merge
    (TakeOrderedAndProject), and ranks are numbered on the k rows only."""
    top = _counts(Tables(spark, folder)).orderBy(F.desc("messages"), "module", "source_id").limit(k)
    w = Window.orderBy(F.desc("messages"), "module", "source_id")
    return top.select(F.row_number().over(w).alias("rank"), "module", "source_id", "messages")


def approx_distinct_changed_records(spark: SparkSession, folder: str) -> DataFrame:
    acc = _accepted(Tables(spark, folder))
    return acc.groupBy(day_utc(F.col("timestamp")).alias("day"), "module").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("source_id", rsd=0.01).cast("double").alias("approx_records"),
    )


def replication_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    acc = _accepted(Tables(spark, folder)).where(F.col("action") == "upsert")
    modified = parse_utc_seconds(J.string_member(J.parse(F.col("value")), "modifiedtime"))
    lags = acc.select("module", seconds_between(F.col("timestamp"), modified).alias("lag")).where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return lags.groupBy("module").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "module", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def heavy_hitter_records(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    """Records holding at least ``phi`` of all accepted messages.  Counts are exact (a partial
    aggregate absorbs hot keys before the shuffle), so the approximate bounds hold trivially."""
    counts = _counts(Tables(spark, folder))
    total = counts.select(F.sum("messages")).scalar()
    return counts.where(F.col("messages") >= F.lit(phi) * total).select(
        "module", "source_id", F.col("messages").cast("double").alias("approx_messages"))


def _positions(t: Tables) -> DataFrame:
    """Distinct message positions of both topic tables with their timestamps, written once because
    the bucketed window and the per-bucket summary both read them."""
    both = T.union_topics([t.change_messages, t.request_messages]).select(*POSITION, "timestamp")
    return materialize(T.dedupe_messages(both))


def late_message_report(spark: SparkSession, folder: str, bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    pos = _positions(Tables(spark, folder))
    b = F.floor(F.col("offset") / F.lit(bucket_size))
    withmax = O.running_max_before(pos, ["topic", "partition"], "offset", b, "timestamp")
    return withmax.where(F.col("timestamp") < F.col("prior_max")).select(
        *POSITION, "timestamp", seconds_between(F.col("prior_max"), F.col("timestamp")).alias("lateness_seconds"))


def offset_gap_report(spark: SparkSession, folder: str, bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    pos = _positions(Tables(spark, folder)).select(*POSITION)
    b = F.floor(F.col("offset") / F.lit(bucket_size))
    nxt = O.next_value(pos, ["topic", "partition"], "offset", b, "before_offset")
    return nxt.where(F.col("before_offset") > F.col("offset") + 1).select(
        "topic", "partition", F.col("offset").alias("after_offset"), "before_offset",
        (F.col("before_offset") - F.col("offset") - 1).alias("missing"))


def field_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per module and copy field, updates compared with the same record's previous update and how
    many changed it.  The predecessor is found per (record, hour bucket) and stitched across
    buckets, so a hot record is spread over many tasks."""
    t = Tables(spark, folder)
    routed = CH.route_changes(t.change_messages, t.field_mappings)
    ups = routed.where(F.col("action") == "upsert").select(
        *POSITION, "timestamp", "module", "source_id", "copy_fields",
        J.as_object(J.parse(F.col("value"))).alias("vm"),
    ).dropDuplicates(POSITION)
    vals = materialize(ups.select(
        *POSITION, "timestamp", "module", "source_id", "copy_fields",
        F.transform("copy_fields", lambda f: J.variant_text(F.try_element_at(F.col("vm"), f))).alias("vals"),
    ))
    prev = O.previous_row(vals, ["module", "source_id"], ["timestamp", "partition", "offset", "topic"],
                          F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)), F.col("vals"), "prev")
    pairs = prev.where(F.col("prev").isNotNull()).select(
        "module", F.explode(F.arrays_zip(F.col("copy_fields").alias("field"), F.col("vals").alias("v"),
                                         F.col("prev").alias("p"))).alias("z"))
    counted = pairs.groupBy("module", F.col("z.field").alias("field")).agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(~F.equal_null(F.col("z.v"), F.col("z.p"))).alias("changed"))
    grid = t.field_mappings.select("module", F.explode("copy_fields").alias("field")).distinct()
    return grid.join(counted, ["module", "field"], "left").select(
        "module", "field", F.coalesce("compared", F.lit(0)).alias("compared"),
        F.coalesce("changed", F.lit(0)).alias("changed"))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ch = CH.route_changes(t.change_messages, t.field_mappings).where(F.col("action") == "reject") \
        .select(*POSITION, "reason").dropDuplicates(POSITION).withColumn("source", F.lit("change"))
    rq = Q.route_requests(t.request_messages).where(F.col("action") == "reject") \
        .select(*POSITION, "reason").dropDuplicates(POSITION).withColumn("source", F.lit("request"))
    return ch.unionByName(rq).groupBy("source", "topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


def split_responses(spark: SparkSession, folder: str) -> DataFrame:
    r = Tables(spark, folder).service_responses
    return S.split_responses(r).select("response_id", "method", "is_error", "result", "error")


def service_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = S.split_responses(Tables(spark, folder).service_responses).where("is_error")
    return r.groupBy("method", S.error_code(F.col("error")).alias("error_code")).agg(
        F.count(F.lit(1)).alias("responses"))


def invoke_operation(spark: SparkSession, folder: str, handlers: dict[str, S.Handler] | None = None) -> DataFrame:
    """Runs the operation commands: ``retrieve`` and ``describe`` are answered from the CRM record
    table, and ``handlers`` adds further operations or replaces these."""
    t = Tables(spark, folder)
    return S.invoke_operation(t.operation_commands, S.record_handlers(t.crm_records, t.module_catalog) | (handlers or {}))


def profile_module_fields(spark: SparkSession, folder: str) -> DataFrame:
    """How often each field of a module is filled, with which JSON types and how many different values."""
    return C.profile_fields(Tables(spark, folder).crm_records)


def sync_poll_report(spark: SparkSession, folder: str) -> DataFrame:
    """Health of each sync poll: whether its body was usable, and how many updated and deleted
    entries it carried and how many of those the catalog drops, for watching the capture feed."""
    t = Tables(spark, folder)
    polls = t.sync_responses.select(
        "poll_id", "polled_at",
        F.when(F.col("body").isNull(), "null_body")
        .when(J.parse(F.col("body")).isNull(), "invalid_json")
        .when(J.json_kind(F.col("body")) != "object", "not_object")
        .otherwise("ok").alias("status"))
    cat = t.module_catalog.select("id_prefix", F.lit(True).alias("known"))
    entries = C.sync_entries(t.sync_responses).withColumn("id_prefix", id_prefix(F.col("id"))) \
        .join(cat, "id_prefix", "left")
    counts = entries.groupBy("poll_id").agg(
        F.count_if(F.col("phase") == 0).alias("updates"),
        F.count_if(F.col("phase") == 1).alias("deletes"),
        F.count_if(F.col("known").isNull()).alias("dropped"))
    return polls.join(counts, "poll_id", "left").select(
        "poll_id", "polled_at", "status",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["updates", "deletes", "dropped"]])


def replica_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation statuses counted per module, for tracking replica drift over time."""
    rec = reconcile_replica(spark, folder)
    return rec.groupBy("module", "status").agg(F.count(F.lit(1)).alias("source_ids"))
