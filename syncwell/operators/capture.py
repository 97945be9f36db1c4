"""Capture: turning "what changed since a cursor" into keyed change events.

Two inputs are supported: the CRM record table itself (``changes_since`` / ``capture_changes``,
a filter that reaches the parquet scan) and the raw bodies of the CRM's sync call
(``sync_entries``: ``{"updated": [records...], "deleted": [ids...]}``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonval as J
from ..functions.ids import id_prefix
from ..functions.times import DEFAULT_START, epoch_seconds
from .changes import encode_key

ENTRY_TYPE = "array<struct<phase:int,pos:int,elem:variant>>"
BODY_TYPE = "array<struct<updated:array<variant>,deleted:array<variant>,mark:bigint>>"
# The same strictness as the VARIANT parser.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _start(lo) -> int:
    return DEFAULT_START if lo is None or str(lo).strip() == "" else int(lo)


def window_filter(lo=None, hi=None):
    """Predicate ``lo < modifiedtime <= hi`` on epoch seconds; an empty ``lo`` is the default start
    and a missing ``hi`` is unbounded.  Adjacent windows are disjoint and cover their union."""
    cond = F.col("modifiedtime") > epoch_seconds(_start(lo))
    if hi is not None:
        cond = cond & (F.col("modifiedtime") <= epoch_seconds(hi))
    return cond


def changes_since(records: DataFrame, lo=None, hi=None) -> DataFrame:
    """Records changed in the window as the sync call reports them: deleted ones as 'delete'
    with no fields, the rest as 'update' with their fields text."""
    return records.where(window_filter(lo, hi)).select(
        "id", "module",
        F.when(F.col("deleted"), "delete").otherwise("update").alias("operation"),
        "modifiedtime",
        F.when(~F.col("deleted"), F.col("fields")).alias("fields"),
    )


def capture_changes(records: DataFrame, catalog: DataFrame, lo=None, hi=None,
                    topic: str = "crm.changes") -> DataFrame:
    """Change messages for the records in the window whose id prefix is catalogued; the module
    is the catalog's, the value the record JSON or the quoted id of a deleted record."""
    cat = catalog.select("id_prefix", F.col("module").alias("cat_module"))
    win = records.where(window_filter(lo, hi)).select("id", "deleted", "fields", "modifiedtime")
    tagged = win.withColumn("id_prefix", id_prefix(F.col("id"))).join(cat, "id_prefix", "inner")
    op = F.when(F.col("deleted"), "delete").otherwise("update")
    return tagged.select(
        "id",
        F.lit(topic).alias("topic"),
        op.alias("operation"),
        encode_key(op, F.col("cat_module")).alias("key"),
        F.when(F.col("deleted"), J.quoted(F.col("id"))).otherwise(F.col("fields")).alias("value"),
        "modifiedtime",
    )


def sync_entries(responses: DataFrame) -> DataFrame:
    """One row per usable list element of every sync body, with ``poll_id, polled_at, phase, pos,
    operation, id, record``.

    Bodies that are null, invalid or not objects give nothing; so do missing lists.  Updated
    elements must be objects with a string id (phase 0), deleted elements strings (phase 1); pos
    is the 0-based place in the list.  Both lists are unpacked in one pass over the body, each element
    into a VARIANT of its own, whose size limit thus does not bound the body.
    """
    # The second list element shows that the body is one complete value.
    mark = F.xxhash64("body")
    lists = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"mark":'), mark.cast("string"), F.lit("}]")), BODY_TYPE, STRICT)

    def entries(name: str, phase: int):
        return F.transform(
            F.col("_v")[0][name], lambda e, i: F.struct(F.lit(phase).alias("phase"), i.alias("pos"), e.alias("elem"))
        )

    both = F.flatten(F.filter(F.array(entries("updated", 0), entries("deleted", 1)), lambda a: a.isNotNull()))
    whole = (F.size("_v") == 2) & (F.get("_v", F.lit(1))["mark"] == mark)
    exploded = (
        responses.withColumn("_v", lists)
        .select("poll_id", "polled_at", F.explode(F.when(whole, both)).alias("e"))
        .select("poll_id", "polled_at", "e.phase", "e.pos", "e.elem")
    )
    upd_id = J.string_member(F.col("elem"), "id")
    del_id = F.when(J.member_kind(F.col("elem")) == "string", F.col("elem").cast("string"))
    return (
        exploded.withColumn("id", F.when(F.col("phase") == 0, upd_id).otherwise(del_id))
        .where(F.col("id").isNotNull())
        .select(
            "poll_id", "polled_at", "phase", "pos",
            F.when(F.col("phase") == 0, "update").otherwise("delete").alias("operation"),
            "id",
            F.when(F.col("phase") == 0, F.to_json(F.col("elem"))).alias("record"),
        )
    )


def flatten_sync(responses: DataFrame) -> DataFrame:
    """The change log of each sync body: updates in list order, then deletes."""
    return sync_entries(responses).select("poll_id", "phase", "pos", "operation", "id", "record")


def capture_from_sync(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sync entries as change messages; ids whose prefix is not catalogued are dropped."""
    cat = catalog.select("id_prefix", F.col("module").alias("cat_module"))
    ent = sync_entries(responses).withColumn("id_prefix", id_prefix(F.col("id"))).join(cat, "id_prefix", "inner")
    return ent.select(
        "poll_id", "polled_at", "phase", "pos", "id", "operation", "cat_module",
        encode_key(F.col("operation"), F.col("cat_module")).alias("key"),
        F.when(F.col("phase") == 0, F.col("record")).otherwise(J.quoted(F.col("id"))).alias("value"),
    )


def retrieve_records(responses: DataFrame, records: DataFrame) -> DataFrame:
    """The current fields text of each id named in the sync bodies; null when the record is
    missing or deleted.  Each list element gives its own row."""
    live = records.where(~F.col("deleted")).select("id", F.col("fields").alias("record"))
    ent = sync_entries(responses).select("poll_id", "phase", "pos", "id")
    return ent.join(live, "id", "left").select("poll_id", "phase", "pos", "id", "record")


def export_rows(responses: DataFrame) -> DataFrame:
    """Rows of the JSON export: operation 'updated' with the record JSON, or 'deleted' with the
    quoted id."""
    ent = sync_entries(responses)
    return ent.select(
        "poll_id",
        F.when(F.col("phase") == 0, "updated").otherwise("deleted").alias("operation"),
        "pos", "id",
        F.when(F.col("phase") == 0, F.col("record")).otherwise(J.quoted(F.col("id"))).alias("record"),
    )


def describe_modules(records: DataFrame) -> DataFrame:
    """Distinct (module, id prefix, field name) over every record; keys are read from the JSON
    text without building the document."""
    return (
        records.select(
            "module", id_prefix(F.col("id")).alias("id_prefix"),
            F.explode(F.json_object_keys(F.col("fields"))).alias("field"),
        )
        .distinct()
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Per module and field name of the live records: ``records`` of the module, how many have the field
    ``filled`` (neither absent, null nor an empty text), the JSON ``types`` of the filled values, and
    ``distinct_values`` among them.  A field fit for matching has as many distinct values as filled ones.

    Every record is parsed once.  Equal values shrink to one row per value before they are counted, so a
    value that very many records share does not gather in one task."""
    live = records.where(~F.col("deleted")).select("module", J.as_object(J.parse(F.col("fields"))).alias("fmap"))
    totals = live.groupBy("module").agg(F.count("*").alias("records"))
    # A null value stands for the module's field names that are never filled.
    entries = live.select("module", F.explode(F.map_entries("fmap")).alias("e")).select(
        "module", F.col("e.key").alias("field"), J.member_kind(F.col("e.value")).alias("type"), F.to_json("e.value").alias("value"))
    filled = F.coalesce((F.col("type") != "null") & (F.col("value") != '""'), F.lit(False))
    values = entries.groupBy("module", "field", F.when(filled, F.col("type")).alias("type"),
                             F.when(filled, F.sha2("value", 256)).alias("value")).agg(F.count("*").alias("n"))
    per_field = values.groupBy("module", "field").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.array_sort(F.collect_set("type")).alias("types"), F.count("value").alias("distinct_values"))
    return per_field.join(totals, "module").select("module", "field", "records", "filled", "types", "distinct_values")


def filter_records(records: DataFrame, module: str, terms: list[tuple[str, str, str]],
                   connective: str = "and", ignore_case: bool = False) -> DataFrame:
    """Whole non-deleted records of ``module`` matching ``terms`` of (field, '=' | 'like', pattern)
    joined by 'and' or 'or'.  In a 'like' pattern a backslash takes the character after it literally;
    a trailing one stands for itself.  Patterns are bound as literals, so a quote is data; the module and
    deleted predicates reach the parquet scan."""
    if connective not in ("and", "or"):
        raise ValueError("connective must be 'and' or 'or'")
    base = records.where((F.col("module") == module) & ~F.col("deleted")).select("id", "module", "fields")
    doc = J.parse(F.col("fields"))
    conds = []
    for field, op, pattern in terms:
        if field == "id":
            val = F.col("id")
        else:
            val = J.variant_text(F.try_variant_get(doc, '$["' + field.replace('"', '\\"') + '"]', "variant"))
        pat = F.lit(pattern)
        if op == "=":
            c = (F.lower(val) == F.lower(pat)) if ignore_case else (val == pat)
        elif op == "like":
            pattern = re.sub(r"\\(.?)", lambda m: m[0] if m[1] in ("%", "_", "\\") and m[1] else m[1] or "\\\\", pattern,
                             flags=re.DOTALL)
            c = val.ilike(pattern) if ignore_case else val.like(pattern)
        else:
            raise ValueError(f"unsupported operator {op!r}")
        conds.append(F.coalesce(c, F.lit(False)))
    if conds:
        cond = conds[0]
        for c in conds[1:]:
            cond = (cond & c) if connective == "and" else (cond | c)
        base = base.where(cond)
    return base
