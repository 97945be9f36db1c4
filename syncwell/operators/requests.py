"""Serving request topics: create, revise and lookup requests against the CRM record table.

A request message has a JSON key ``{username, module, userID, sessionID, nameOrId,
nameOrIdFieldName, date}`` that carries the caller's identity, and a JSON value (the record to
create or revise; unused for lookups).  The topic picks the action.  Within one batch, creates
apply first, then revises in message order, then lookups see the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonval as J
from ..functions import maps
from ..functions.decoding import decode
from ..functions.ids import record_number, sequence_numbers
from ..functions.lineage import materialize
from ..functions.times import parse_utc_seconds
from ..sources.tables import POSITION
from .changes import message_order
from .ordered import fill_forward
from .services import Handler, invoke_operation

KEY_FIELDS = ["username", "module", "userID", "sessionID", "nameOrId", "nameOrIdFieldName", "date"]
DEFAULT_TOPICS = {"get": "req.get", "save": "req.save", "signed": "req.signed", "update": "req.update"}
NOTIFY_TOPIC = "req.notify"
ERROR_TOPIC = "req.error"
FEED_TOPIC = "ticket_access_information"
MISS_MODULE = "Miss module field"
MISS_SEARCH = "Miss nameOrId field"


def route_requests(messages: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """Adds ``action`` (lookup, create, revise, ignore or reject), ``reason`` and the seven
    decoded key fields to every message row (copies included)."""
    t = {**DEFAULT_TOPICS, **(topics or {})}
    decoded = decode(messages, "key", ", ".join(f"{f} string" for f in KEY_FIELDS), "_key", "_misfit")
    bad_key = F.col("_misfit").isNotNull()
    by_topic = (
        F.when(F.col("topic") == t["get"], "lookup")
        .when(F.col("topic").isin(t["save"], t["signed"]), "create")
        .when(F.col("topic") == t["update"], "revise")
        .otherwise("ignore")
    )
    value_is_object = F.coalesce(J.json_kind(F.col("value")) == "object", F.lit(False))
    reason = (
        F.when(bad_key, "bad_key")
        .when(by_topic.isin("create", "revise") & ~value_is_object, "bad_value")
    )
    return decoded.select(
        *messages.columns,
        F.when(reason.isNotNull(), "reject").otherwise(by_topic).alias("action"),
        reason.alias("reason"),
        "_key.*",
    )


def rule_table(rules: DataFrame) -> DataFrame:
    return (rules.select(
        F.col("request_module").alias("module"), "create_method", "write_module", "read_module", "ticket_feed"))


def prepare_writes(routed: DataFrame, rules: DataFrame) -> DataFrame:
    """Write method, target module and stamped payload (``element``) of each create or revise.

    A create of a listed module takes its rule; other creates use 'create' on the module itself.
    A revise uses 'revise' on the same write module.  ``assigned_user_id`` (the caller's userID) and
    ``element_type`` (the write module) overwrite what was sent; other fields keep their JSON types.
    Adds ``method, element_type, element, element_map, ticket_feed``.
    """
    w = routed.where(F.col("action").isin("create", "revise")).join(rule_table(rules), "module", "left") \
        .withColumn("_sent", J.as_object(J.parse(F.col("value"))))
    is_create = F.col("action") == "create"
    write_module = F.coalesce(F.col("write_module"), F.col("module"))
    stamp = F.create_map(
        F.lit("assigned_user_id"), F.col("userID").cast("variant"),
        F.lit("element_type"), write_module.cast("variant"),
    )
    element = maps.overlay(F.col("_sent"), stamp)
    out = w.select(
        *[c for c in routed.columns],
        F.when(is_create, F.coalesce(F.col("create_method"), F.lit("create"))).otherwise("revise").alias("method"),
        write_module.alias("element_type"),
        element.alias("element_map"),
        F.when(is_create, F.coalesce(F.col("ticket_feed"), F.lit(False))).otherwise(False).alias("ticket_feed"),
    )
    return out.withColumn("element", J.to_json_keep_nulls(F.col("element_map")))


def validate_lookups(routed: DataFrame, rules: DataFrame) -> DataFrame:
    """Error text (or null), module read, search value, name field and date of each lookup."""
    look = routed.where(F.col("action") == "lookup")
    module = F.nullif(F.col("module"), F.lit(""))
    name_field = F.nullif(F.col("nameOrIdFieldName"), F.lit(""))
    search = F.nullif(F.col("nameOrId"), F.lit(""))
    err = F.when(module.isNull() | name_field.isNull(), MISS_MODULE).when(search.isNull(), MISS_SEARCH)
    reads = rule_table(rules).select(F.col("module").alias("_m"), F.col("read_module").alias("_read"))
    return look.join(reads, module == F.col("_m"), "left").select(
        *look.columns,
        err.alias("error"),
        F.when(module.isNotNull(), F.coalesce(F.col("_read"), module)).alias("read_module"),
        F.col("nameOrId").alias("search"),
        F.col("nameOrIdFieldName").alias("name_field"),
        F.nullif(F.col("date"), F.lit("")).alias("at_time"),
    )


def read_cover(rules: DataFrame) -> DataFrame:
    """Module read -> record modules it covers: a listed read module covers every write module
    filed under it (the read module itself is added by the caller)."""
    return (
        rules.groupBy("read_module").agg(F.collect_set("write_module").alias("covers"))
    )


def lookup_matches(valid: DataFrame, records: DataFrame, rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per valid lookup and record of ``records`` (``module, id, createdtime, fields``; live
    records, each id once) that it matches: request position, ``record_id``, ``dated``, the record's
    ``fields`` and the columns of ``valid`` named in ``keep``.

    A record matches by id or by the caller-named field, exact text; with ``at_time`` its
    createdtime (whole UTC seconds) must also equal the date read as 'yyyy-MM-dd HH:mm:ss' UTC.
    Two equi-joins replace the ``OR`` (which would plan as a nested-loop join); the second leaves out
    what the first finds.  A popular value gives requests times records matches, so requests and records
    carry their columns into the joins, and matches are never shuffled.  For the name match, only records of
    searched modules are parsed, and each record's fields are narrowed to the names requested for its module
    (a broadcast list, when the distinct (module, field) pairs are few enough) before they become
    (module, field, value) join keys; beyond that bound the pairs are filtered by a shuffled semi-join instead.
    """
    req = materialize(
        valid.where(F.col("error").isNull())
        .join(read_cover(rules), "read_module", "left")
        .select(
            *POSITION, *keep, "search", "name_field",
            F.unix_seconds(parse_utc_seconds(F.col("at_time"))).alias("at_sec"),
            F.col("at_time").isNotNull().alias("dated"),
            F.array_distinct(F.concat(F.array("read_module"),
                                      F.coalesce("covers", F.array().cast("array<string>")))).alias("rmods"),
        )
    )
    recs = records.select(
        F.col("module").alias("rmod"), F.col("id").alias("record_id"),
        F.unix_seconds(F.col("createdtime")).alias("c_sec"), "fields",
    )
    in_time = ~F.col("dated") | (F.col("at_sec") == F.col("c_sec"))
    out = [*POSITION, *keep, "record_id", "dated", "fields"]
    by_id = req.join(recs, (F.col("search") == F.col("record_id")) & F.array_contains("rmods", F.col("rmod")) & in_time) \
        .select(*out)
    named = req.withColumn("rmod", F.explode("rmods")).drop("rmods").withColumnRenamed("name_field", "field")
    requested = named.select("rmod", "field").distinct()
    narrowed = recs.join(requested.select("rmod").distinct(), "rmod", "left_semi") \
        .withColumn("_w", J.as_object(J.parse(F.col("fields"))))
    pairs = (
        narrowed.select("rmod", "record_id", "c_sec", "fields", F.explode(F.map_entries("_w")).alias("e"))
        .select("rmod", "record_id", "c_sec", "fields", F.col("e.key").alias("field"),
                J.variant_text(F.col("e.value")).alias("search"))
        .join(requested, ["rmod", "field"], "left_semi")
        .where(~F.col("search").eqNullSafe(F.col("record_id")))
    )
    return by_id.unionByName(named.join(pairs, ["rmod", "field", "search"]).where(in_time).select(*out))


def live_records(crm: DataFrame) -> DataFrame:
    """Non-deleted CRM records: ``module, id, createdtime, fields`` (JSON text, parsed later and
    only where needed)."""
    return crm.where(~F.col("deleted")).select("module", "id", "createdtime", "fields")


def number_base(crm: DataFrame) -> DataFrame:
    """One row ``base``: the number above which ``position_number`` counts.  A million numbers above
    the largest one in use stay free for ids that the CRM itself hands out meanwhile."""
    used = F.greatest(F.max("record_no"), F.max(record_number(F.col("id"))))
    return crm.select((F.coalesce(used, F.lit(0)) + 1_000_000).alias("base"))


def position_number(topics: dict[str, str] | None = None) -> Column:
    """A number from 1 that only one create request has, whatever batch it comes in.  It follows from
    the message's position in one of the two create topics, for up to 4,096 partitions each."""
    signed = {**DEFAULT_TOPICS, **(topics or {})}["signed"]
    return (F.col("offset") * 4096 + F.col("partition")) * 2 + (F.col("topic") == signed).cast("int") + 1


def fresh_record_ids(commands: DataFrame, crm: DataFrame, catalog: DataFrame, module_col: str,
                     numbers: Column | None = None) -> DataFrame:
    """Adds ``new_id`` = ``<module prefix>x<number>`` to every command.

    By default commands are numbered by message position above every number in use (deterministic,
    so a retried batch gets the same ids); ``numbers`` gives other numbers."""
    if numbers is None:
        base = crm.select(F.greatest(F.max("record_no"), F.max(record_number(F.col("id")))).alias("m")).scalar()
        numbered = sequence_numbers(commands, POSITION, name="_seq").withColumn(
            "_no", F.coalesce(base, F.lit(0)) + F.col("_seq")).drop("_seq")
    else:
        numbered = commands.withColumn("_no", numbers)
    prefixes = catalog.select(F.col("module").alias(module_col), "id_prefix")
    return (
        numbered.join(prefixes, module_col, "left")
        .withColumn("new_id", F.concat(F.coalesce("id_prefix", F.lit("0")), F.lit("x"), F.col("_no").cast("string")))
        .drop("_no", "id_prefix")
    )


def create_records(routed: DataFrame, rules: DataFrame, crm: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows added by create requests: module is the rule's write module (else the request module);
    fields are the sent object plus the caller as owner only when ``assigned_user_id`` is absent."""
    c = routed.where(F.col("action") == "create").dropDuplicates(POSITION)
    c = c.join(rule_table(rules).select("module", "write_module"), "module", "left") \
        .withColumn("target", F.coalesce("write_module", "module"))
    c = c.withColumn("_sent", J.as_object(J.parse(F.col("value"))))
    sent = F.col("_sent")
    fields = F.when(F.map_contains_key(sent, F.lit("assigned_user_id")), sent).otherwise(
        maps.set_entry(sent, F.lit("assigned_user_id"), F.col("userID").cast("variant")))
    c = c.withColumn("fmap", fields)
    ided = fresh_record_ids(c, crm, catalog, "target")
    return ided.select(*POSITION, F.col("target").alias("module"), F.col("new_id").alias("id"),
                       J.to_json_keep_nulls(F.col("fmap")).alias("fields"), "timestamp",
                       J.variant_text(F.try_element_at(F.col("fmap"), F.lit("assigned_user_id"))).alias("owner"))


def revise_commands(routed: DataFrame, known_ids: DataFrame, payload: str = "value") -> DataFrame:
    """Revise requests (one per position) with ``target_id`` (the string id they carry), ``ord``,
    ``patch`` (the payload as a map) and ``accepted`` (the id is a known live record)."""
    r = routed.where(F.col("action") == "revise").dropDuplicates(POSITION)
    p = J.as_object(J.parse(F.col(payload))) if payload == "value" else F.col(payload)
    r = r.withColumn("patch", p).withColumn(
        "target_id", J.variant_text(F.when(J.member_kind(F.try_element_at(F.col("patch"), F.lit("id"))) == "string",
                                           F.try_element_at(F.col("patch"), F.lit("id")))))
    known = known_ids.select(F.col("id").alias("target_id"), F.lit(True).alias("accepted")).distinct()
    return r.join(known, "target_id", "left").withColumn("accepted", F.coalesce("accepted", F.lit(False))) \
        .withColumn("ord", message_order())


def final_patches(commands: DataFrame) -> DataFrame:
    """Per record id, the last sent value of every field over accepted commands (``patch`` maps,
    ``ord``); an explicit null is kept as a value.  The id field never changes."""
    sends = commands.where("accepted").select(
        "target_id", "ord", F.explode(F.map_entries("patch")).alias("e")
    ).where(F.col("e.key") != "id")
    last = sends.groupBy("target_id", F.col("e.key").alias("field")).agg(
        F.max_by(F.struct(F.col("e.value").alias("v")), "ord").alias("s"))
    return last.groupBy("target_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", F.col("s.v")))).alias("patch"))


def field_registers(commands: DataFrame) -> DataFrame:
    """One register per record and field that accepted revises (``patch`` maps, ``ord``) sent: ``id,
    field, value`` (JSON text) and the ``ord`` of the last message that sent it."""
    sends = commands.where("accepted").select(
        F.col("target_id").alias("id"), "ord", F.explode(F.map_entries("patch")).alias("e")
    ).where(F.col("e.key") != "id")
    return merge_registers(sends.select("id", F.col("e.key").alias("field"), F.to_json("e.value").alias("value"), "ord"))


def merge_registers(registers: DataFrame, *more: Column) -> DataFrame:
    """Registers of any number of batches as one per record and field: the last message wins,
    whenever it arrived.  Merging is associative, so parts can be merged in advance."""
    return registers.groupBy("id", "field").agg(F.max_by("value", "ord").alias("value"), F.max("ord").alias("ord"), *more)


def with_registers(crm: DataFrame, registers: DataFrame) -> DataFrame:
    """The whole CRM table after the revises behind ``registers``: their fields, the owner they name
    and the time of the last message.  Records without a register are not parsed."""
    entry = F.struct("field", F.try_parse_json("value").alias("v"))
    patches = merge_registers(registers).groupBy("id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("_patch"), F.max("ord.timestamp").alias("_at"))
    joined = crm.join(patches, "id", "left").withColumn(
        "_old", F.when(F.col("_at").isNotNull(), J.as_object(J.parse(F.col("fields")))))
    owner = J.variant_text(F.try_element_at(F.col("_patch"), F.lit("assigned_user_id")))
    values = {"fields": J.to_json_keep_nulls(maps.overlay(F.col("_old"), F.col("_patch"))), "modifiedtime": F.col("_at"),
              "assigned_user_id": F.when(F.map_contains_key("_patch", F.lit("assigned_user_id")), owner)
              .otherwise(F.col("assigned_user_id"))}
    return joined.select(*[
        F.when(F.col("_at").isNotNull(), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in crm.columns])


def without_superseded(commands: DataFrame, registers: DataFrame) -> DataFrame:
    """Revise commands whose ``patch`` lacks the fields that a later message has set already."""
    known = registers.join(commands.select(F.col("target_id").alias("id")).distinct(), "id", "left_semi")
    newest = merge_registers(known).groupBy(F.col("id").alias("target_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "ord"))).alias("_set"))
    later = lambda field: F.coalesce(F.try_element_at(F.col("_set"), field) > F.col("ord"), F.lit(False))
    return commands.join(newest, "target_id", "left").withColumn(
        "patch", F.map_filter("patch", lambda k, v: ~later(k))).drop("_set")


def revise_records(crm: DataFrame, commands: DataFrame) -> DataFrame:
    """CRM records after the accepted revise commands: sent fields change (JSON null clears),
    fields never sent stay."""
    patches = final_patches(commands)
    rec = crm.select("id", "module", "fields")
    j = rec.join(patches.withColumnRenamed("target_id", "id"), "id", "left")
    merged = J.to_json_keep_nulls(maps.overlay(J.as_object(J.parse(F.col("fields"))), F.col("patch")))
    return j.select("id", "module", F.when(F.col("patch").isNull(), F.col("fields")).otherwise(merged).alias("fields"))


def update_records(crm: DataFrame, commands: DataFrame) -> DataFrame:
    """CRM records after update commands: the last accepted command per id replaces the fields."""
    last = commands.where("accepted").groupBy("target_id").agg(F.max_by("value", "ord").alias("new_fields"))
    j = crm.select("id", "module", "fields").join(last.withColumnRenamed("target_id", "id"), "id", "left")
    return j.select("id", "module", F.coalesce("new_fields", "fields").alias("fields"))


def states_after_each(base: DataFrame, commands: DataFrame) -> DataFrame:
    """The record just after each accepted revise, as ``fmap``.

    For every (record, field) the value after revise k is the last value sent for that field at or
    before k, else the stored value.  This is an as-of lookup per (record, field): one marker row
    per (revise, field of that record) and one row per sent value, filled forward in order (per
    hour bucket, stitched across buckets, so a hot record is spread over many tasks), then regrouped
    per revise.  Work is linear in the output size and no record's revises are collected into one
    row.
    """
    acc = commands.where("accepted").select(*POSITION, "target_id", "ord", "patch")
    sends = acc.select("target_id", "ord", F.explode(F.map_entries("patch")).alias("e")).where(F.col("e.key") != "id") \
        .select("target_id", "ord", F.col("e.key").alias("field"), F.struct(F.col("e.value").alias("v")).alias("sent"))
    touched = acc.select("target_id").distinct()
    stored = base.join(touched.withColumnRenamed("target_id", "id"), "id", "left_semi").select(
        F.col("id").alias("target_id"), F.explode(F.map_entries(J.as_object(J.parse(F.col("fields"))))).alias("e")
    ).select("target_id", F.col("e.key").alias("field"), F.col("e.value").alias("stored"))
    universe = sends.select("target_id", "field").unionByName(stored.select("target_id", "field")).distinct()
    markers = acc.select(*POSITION, "target_id", "ord").join(universe, "target_id")
    rows = markers.select(*POSITION, "target_id", "ord", "field", F.lit(1).alias("is_marker"),
                          F.lit(None).cast("struct<v:variant>").alias("sent")).unionByName(
        sends.select(*[F.lit(None).cast(t).alias(c) for c, t in
                       [("topic", "string"), ("partition", "int"), ("offset", "bigint")]],
                     "target_id", "ord", "field", F.lit(0).alias("is_marker"), "sent"))
    hour = F.floor(F.unix_micros(F.col("ord.timestamp")) / F.lit(3_600_000_000))
    filled = fill_forward(rows, ["target_id", "field"], ["ord", "is_marker"], hour, F.col("sent"), "asof") \
        .where(F.col("is_marker") == 1)
    with_stored = filled.join(stored, ["target_id", "field"], "left")
    present = F.col("asof").isNotNull() | F.col("stored").isNotNull()
    value = F.when(F.col("asof").isNotNull(), F.col("asof.v")).otherwise(F.col("stored"))
    return (
        with_stored.where(present)
        .groupBy(*POSITION, "target_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("field", value.alias("v")))).alias("fmap"))
        .withColumn("fmap", maps.set_entry(F.col("fmap"), F.lit("id"), F.col("target_id").cast("variant")))
    )


def run_creates(prepared: DataFrame, crm: DataFrame, catalog: DataFrame, numbers: Column | None = None,
                methods: dict[str, Handler] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """What the create requests among ``prepared`` writes add: the records, with ``new_id`` and their
    fields as ``fmap``, and the requests that a create method refused (None without ``methods``).

    ``methods`` maps create methods to handlers of ``services.invoke_operation``.  A handler gets the
    payload as ``params``; the fields of its result are laid over the payload, and an ``id`` among them is
    the record's.  Other methods create the record as it was sent.  Handlers are called once per call of
    this function, so a batch that is repeated calls them again."""
    creates, refused = prepared.where(F.col("action") == "create"), None
    generated = F.col("new_id")
    if methods:
        creates = materialize(creates.withColumn("command_id", position_number()))
        answers = materialize(invoke_operation(creates.where(F.col("method").isin(*methods)).select(
            "command_id", F.col("userID").alias("session_name"), F.col("method").alias("operation"),
            F.col("element").alias("params")), methods).select("command_id", "is_error", F.col("result").alias("_result")))
        answered = creates.join(answers, "command_id", "left").drop("command_id")
        refused = answered.where("is_error")
        fields = J.as_object(J.parse(F.col("_result")))
        creates = answered.where("is_error is not true").withColumn("element_map", F.when(
            fields.isNotNull(), maps.overlay(F.col("element_map"), fields)).otherwise(F.col("element_map")))
        generated = F.coalesce(J.string_member(J.parse(F.col("_result")), "id"), generated)
    created = fresh_record_ids(creates, crm, catalog, "element_type", numbers).withColumn("new_id", generated)
    return created.withColumn("fmap", maps.set_entry(F.col("element_map"), F.lit("id"), F.col("new_id").cast("variant"))), refused


def _message(df: DataFrame, topic: str, value: Column, kind: str | None = None, key: Column | None = None) -> DataFrame:
    """Rows for an output topic, with the position of the request that each answers."""
    cols = [F.lit(topic).alias("topic"), F.col("topic").alias("request_topic"), "partition", "offset"]
    if kind is not None:
        cols.append(F.lit(kind).alias("kind"))
    return df.select(*cols, (F.col("key") if key is None else key).alias("key"), value.alias("value"))


def ticket_feed(created: DataFrame, feed_topic: str = FEED_TOPIC) -> DataFrame:
    """Feed messages of the created records whose module has a ticket feed, keyed by barcode."""
    barcode = J.variant_text(F.try_element_at(F.col("fmap"), F.lit("barcode")))
    return _message(created.where("ticket_feed"), feed_topic, J.to_json_keep_nulls(F.col("fmap")), key=barcode)


def dead_letters(lookups: DataFrame, revises: DataFrame, refused: DataFrame | None = None,
                 error_topic: str = ERROR_TOPIC) -> DataFrame:
    """Error messages for invalid ``lookups`` (see ``validate_lookups``), revises of unknown records and
    refused creates."""
    failed = revises.where(~F.col("accepted")).select(*POSITION, "key", "element_type", "element")
    if refused is not None:
        failed = failed.unionByName(refused.select(failed.columns))
    return _message(lookups.where(F.col("error").isNotNull()), error_topic, F.col("error")).unionByName(
        _message(failed, error_topic, J.to_json_keep_nulls(
            F.struct(F.col("element_type").alias("elementType"), F.col("element").alias("element")))))


def serve_batch(routed: DataFrame, crm: DataFrame, rules: DataFrame, catalog: DataFrame,
                notify_topic: str = NOTIFY_TOPIC, error_topic: str = ERROR_TOPIC,
                feed_topic: str = FEED_TOPIC, numbers: Column | None = None,
                registers: DataFrame | None = None, methods: dict[str, Handler] | None = None) -> dict[str, DataFrame]:
    """Serves one batch of routed requests (one row per position) against the CRM table.

    Returns ``replies``, ``errors``, ``feed`` (message rows for the three output topics), ``created``
    (new CRM rows), ``records`` (the live CRM after creates and revises: ``module, id,
    createdtime, fields, revised``), ``revised`` (``id, fields`` of the records revises changed) and
    ``revises`` (the commands).  Record fields stay JSON text and are parsed only for the records a
    revise touches and the modules a lookup searches.

    ``numbers`` gives created records other numbers (see ``fresh_record_ids``), and ``methods`` holds
    handlers of create methods (see ``run_creates``).  ``registers`` holds what earlier batches set: a
    revise older than that leaves those fields alone.
    """
    prepared = prepare_writes(routed, rules)
    created, refused = run_creates(prepared, crm, catalog, numbers, methods)
    created = materialize(created.select(*POSITION, "timestamp", "key", "element_type", "ticket_feed", "new_id", "fmap"))
    live = live_records(crm)
    created_recs = created.select(F.col("element_type").alias("module"), F.col("new_id").alias("id"),
                                  F.lit(None).cast("timestamp").alias("createdtime"),
                                  J.to_json_keep_nulls(F.col("fmap")).alias("fields"))
    base = live.unionByName(created_recs)
    revs = revise_commands(prepared, base.select("id"), payload="element_map")
    revs = revs.select(*POSITION, "key", "element_type", F.when(~F.col("accepted"), F.col("element")).alias("element"),
                       "target_id", "accepted", "ord", "patch")
    revs = materialize(revs if registers is None else without_superseded(revs, registers))

    create_replies = _message(created, notify_topic, J.to_json_keep_nulls(F.col("fmap")), "create")
    states = states_after_each(base, revs)
    revise_replies = _message(revs.where("accepted").join(states.drop("target_id"), POSITION),
                              notify_topic, J.to_json_keep_nulls(F.col("fmap")), "revise")

    patches = final_patches(revs)
    joined = base.join(patches.withColumnRenamed("target_id", "id"), "id", "left") \
        .withColumn("_old", F.when(F.col("patch").isNotNull(), J.as_object(J.parse(F.col("fields")))))
    records = joined.select(
        "module", "id", "createdtime",
        F.when(F.col("patch").isNull(), F.col("fields"))
        .otherwise(J.to_json_keep_nulls(maps.overlay(F.col("_old"), F.col("patch")))).alias("fields"),
        F.col("patch").isNotNull().alias("revised"),
    )
    valid = validate_lookups(routed, rules)
    found = lookup_matches(valid, records, rules, keep=("key",))
    replies = create_replies.unionByName(revise_replies).unionByName(
        _message(found, notify_topic, F.col("fields"), "lookup"))
    return {"replies": replies, "errors": dead_letters(valid, revs, refused, error_topic),
            "feed": ticket_feed(created, feed_topic), "created": created, "records": records, "revises": revs,
            "revised": records.where("revised").select("id", "fields").join(revision_times(revs), "id")}


def revision_times(commands: DataFrame) -> DataFrame:
    """``id`` and ``revised_at`` (time of the last accepted command) of every revised record."""
    return commands.where("accepted").groupBy(F.col("target_id").alias("id")).agg(
        F.max("ord.timestamp").alias("revised_at"))


def with_revisions(crm: DataFrame, revised: DataFrame) -> DataFrame:
    """The whole CRM table, all columns kept, after revisions (``id, fields, revised_at``): the new
    fields, the owner that they name, and the time of the revision as ``modifiedtime``."""
    new = revised.select("id", F.col("fields").alias("_fields"), "revised_at")
    changed = F.col("revised_at").isNotNull()
    owner = J.variant_text(F.try_variant_get(J.parse(F.col("_fields")), "$.assigned_user_id", "variant"))
    values = {"fields": F.col("_fields"), "assigned_user_id": owner,
              "modifiedtime": F.greatest("revised_at", "modifiedtime")}
    return crm.join(new, "id", "left").select(*[
        F.when(changed, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in crm.columns])


def created_rows(created: DataFrame) -> DataFrame:
    """Complete CRM rows of the records that ``serve_batch`` created, stamped with the request's time."""
    return created.select(
        F.col("new_id").alias("id"), F.col("element_type").alias("module"), record_number(F.col("new_id")).alias("record_no"),
        F.col("timestamp").alias("createdtime"), F.col("timestamp").alias("modifiedtime"), F.lit(False).alias("deleted"),
        J.variant_text(F.try_element_at(F.col("fmap"), F.lit("assigned_user_id"))).alias("assigned_user_id"),
        J.to_json_keep_nulls(F.col("fmap")).alias("fields"))


def apply_writes(routed: DataFrame, crm: DataFrame, rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """The whole CRM table after all create requests and then all revise requests of ``routed`` (one row
    per position), without any replies.  Created ids are numbered as a stream numbers them, and above
    every id that a revise names."""
    prepared = materialize(prepare_writes(routed, rules))
    named = record_number(J.variant_text(F.try_element_at(F.col("element_map"), F.lit("id"))))
    highest = prepared.where(F.col("action") == "revise").select(F.max(F.when(named < 1 << 60, named)).alias("n"))
    numbers = F.greatest(number_base(crm).scalar(), highest.scalar()) + position_number()
    created = materialize(created_rows(run_creates(prepared, crm, catalog, numbers)[0]))
    records = crm.unionByName(created.select(*crm.columns))
    revises = revise_commands(prepared, records.where(~F.col("deleted")).select("id"), payload="element_map")
    return with_registers(records, field_registers(revises))
