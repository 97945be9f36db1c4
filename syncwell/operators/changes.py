"""Change messages: decoding keys, classifying messages, and mapping update payloads.

A change message has key ``{"operation": "update"|"delete", "module": M}``; an update carries the
record as a JSON object, a delete the record id as a JSON string.  Every function here is a
per-row projection (no shuffle) unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonval as J
from ..functions import maps
from ..functions.decoding import decode
from ..functions.ids import id_prefix
from ..sources.tables import POSITION

KEY_SCHEMA = "operation string, module string"
OWNER_FIELD = "assigned_user_id"


def message_order() -> Column:
    """Total order of messages: (timestamp, partition, offset), then topic."""
    return F.struct("timestamp", "partition", "offset", "topic")


def encode_key(operation: Column, module: Column) -> Column:
    """Wire key ``{"operation":...,"module":...}``: operation first, no spaces, nulls kept."""
    return J.to_json_keep_nulls(F.struct(operation.alias("operation"), module.alias("module")))


def decode_keys(messages: DataFrame) -> DataFrame:
    """Adds ``operation``, ``module`` and ``reason`` decoded from the key against the fixed key
    schema.  ``reason`` is 'null', 'invalid_json', 'not_object', 'unknown_field', 'wrong_type' or
    null when the key fits; the decoded texts are null unless it fits."""
    return decode(messages, "key", KEY_SCHEMA, "_key").select("*", "_key.*").drop("_key")


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message position with the decoded key and the reason it does not fit.
    Decoding runs before the de-duplication, so only the slim decoded rows are shuffled."""
    return (
        decode_keys(messages)
        .select(*POSITION, "operation", "module", "reason")
        .dropDuplicates(POSITION)
    )


def with_record_id(df: DataFrame, value: str = "value", out: str = "rid") -> DataFrame:
    """Adds ``out``, the record id a change value carries: the ``id`` string of an object, or the
    value itself when it is a JSON string; null otherwise.  The value is parsed once."""
    parsed = df.withColumn("_rv", J.parse(F.col(value)))
    v = F.col("_rv")
    rid = F.coalesce(J.string_member(v, "id"), F.when(J.json_kind(F.col(value), v) == "string", v.cast("string")))
    return parsed.withColumn(out, rid).drop("_rv")


def mapping_table(mappings: DataFrame) -> DataFrame:
    """Field mapping per module: ``module, copy_fields, match_field`` (the first match field),
    broadcast when small."""
    return (
        mappings.select("module", "copy_fields", F.try_element_at("match_fields", F.lit(1)).alias("match_field"))
    )


def route_changes(messages: DataFrame, mappings: DataFrame) -> DataFrame:
    """Classifies every message row (copies included) as upsert, delete, skip or reject.

    Adds ``action``, ``reason``, ``module``, ``source_id``, ``copy_fields`` and ``match_field``
    and keeps the message columns.  Checks run in order: the key must be an object with only
    ``operation`` (a string) and ``module`` (a string or null) -> 'bad_key'; an operation other than
    exactly 'update' or 'delete' -> skip; a null or unmapped module -> 'unmapped_module'; an update
    needs an object value with a string id and a delete a JSON string value -> 'bad_value'.
    """
    parsed = decode(messages, "key", KEY_SCHEMA, "_key", "_misfit").withColumn("_v", J.parse(F.col("value")))
    v = F.col("_v")
    decoded = parsed.select(
        *messages.columns,
        F.col("_key.operation").isNull().alias("_bad_key"),
        F.col("_key.operation").alias("_op"),
        F.col("_key.module").alias("_module"),
        J.string_member(v, "id").alias("_update_id"),
        F.when(J.json_kind(F.col("value"), v) == "string", v.cast("string")).alias("_delete_id"),
    )

    joined = decoded.join(
        mapping_table(mappings).withColumnRenamed("module", "_module"), "_module", "left"
    )
    update_id = F.col("_update_id")
    delete_id = F.col("_delete_id")
    op = F.col("_op")
    reason = (
        F.when(F.col("_bad_key"), "bad_key")
        .when(~op.isin("update", "delete"), None)
        .when(F.col("copy_fields").isNull(), "unmapped_module")
        .when((op == "update") & update_id.isNull(), "bad_value")
        .when((op == "delete") & delete_id.isNull(), "bad_value")
    )
    action = (
        F.when(F.col("reason").isNotNull(), "reject")
        .when(~op.isin("update", "delete"), "skip")
        .when(op == "update", "upsert")
        .otherwise("delete")
    )
    return (
        joined.withColumn("reason", reason)
        .withColumn("action", action)
        .withColumn("module", F.when(~F.col("_bad_key"), F.col("_module")))
        .withColumn(
            "source_id",
            F.when(F.col("_bad_key"), None).when(op == "update", update_id).when(op == "delete", delete_id),
        )
        .drop("_bad_key", "_op", "_module", "_update_id", "_delete_id")
    )


def routed_positions(routed: DataFrame) -> DataFrame:
    """The classification of each message position, from rows classified before de-duplication."""
    return routed.select(*POSITION, "action", "reason", "module", "source_id").dropDuplicates(POSITION)


def with_mapped_fields(df: DataFrame, value: str, owner: str, out: str = "mapped") -> DataFrame:
    """Adds ``out``, the replica field set (``map<string,variant>``) of the update payload in
    column ``value``: each of ``copy_fields`` as text (absent or null gives null), then the owner,
    then ``match_field`` set to ``source_id``.  Later entries win."""
    parsed = df.withColumn("_vm", J.as_object(J.parse(F.col(value))))
    copied = maps.text_values(maps.pick(F.col("_vm"), F.col("copy_fields")))
    with_owner = maps.set_entry(copied, F.lit(OWNER_FIELD), F.lit(owner).cast("variant"))
    mapped = maps.set_entry(with_owner, F.col("match_field"), F.col("source_id").cast("variant"))
    return parsed.withColumn(out, mapped).drop("_vm")


def map_fields(routed: DataFrame, owner: str) -> DataFrame:
    """Replica field set of every accepted update, one row per message position."""
    ups = routed.where(F.col("action") == "upsert").dropDuplicates(POSITION)
    return with_mapped_fields(ups, "value", owner).select(
        *POSITION, "module", "source_id", J.to_json_keep_nulls(F.col("mapped")).alias("fields"))


def tag_modules(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records whose id prefix is catalogued, with the catalog module as ``tagged_module``."""
    cat = catalog.select(F.col("id_prefix"), F.col("module").alias("tagged_module"))
    return records.withColumn("id_prefix", id_prefix(F.col("id"))).join(cat, "id_prefix", "inner")


def encode_changes(records: DataFrame, catalog: DataFrame, partitions: int = 3) -> DataFrame:
    """Wire change event of every catalogued record: key, value (record JSON, or the quoted id for
    a deleted record) and a partition chosen from the record id alone, so one record's events stay
    in one partition and keep their order."""
    tagged = tag_modules(records, catalog)
    op = F.when(F.col("deleted"), "delete").otherwise("update")
    return tagged.select(
        "id",
        op.alias("operation"),
        encode_key(op, F.col("tagged_module")).alias("key"),
        F.when(F.col("deleted"), J.quoted(F.col("id"))).otherwise(F.col("fields")).alias("value"),
        F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("partition"),
    )
