"""Keeping a replica table current from upsert and delete events.

Replica rows are ``module, id, record_no, fields`` with ``fields`` a JSON object; the module's
first match field holds the id of the source record a row mirrors.

Ordered replay without a loop
-----------------------------
Events of different source ids never touch the same rows, so each (module, source id) is replayed
on its own.  Let the replica rows holding that id be ranked 1..n by ``record_no`` and let ``d`` be
the number of deletes.  A delete removes the lowest remaining row, and an update overlays the
lowest remaining row (or inserts one when none is left).  Every update writes the same field set
(all copy fields, the owner and the match field), so stacked updates equal the last one.  Hence:

* ranks ``1..min(d, n)`` are removed;
* if the last event is an update: with ``d < n`` it overlays rank ``d + 1``; otherwise a new row
  holding only the mapped fields is inserted;
* all other rows are unchanged.

So a replay needs only ``count(deletes)`` and ``max_by(last event, order)`` per key: two
aggregates with map-side partial aggregation, which absorb hot keys before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonval as J
from ..functions import maps
from ..functions.ids import sequence_numbers
from ..functions.lineage import materialize
from ..sources.tables import POSITION
from .changes import mapping_table, message_order, with_mapped_fields
from .ordered import bucketed_rank

KEY = ["module", "source_id"]
# Record numbers per bucket when ranking the replica rows that hold one source id.
RECORD_BUCKET = 1 << 16
REPLICA_COLUMNS = ["module", "id", "record_no", "source_id", "fields"]


def keyed_replica(replica: DataFrame, mappings: DataFrame) -> DataFrame:
    """Replica rows with their parsed ``fields`` (``fmap``) and ``source_id``, the text of the
    module's first match field (null for unmapped modules or rows without it)."""
    fmap = J.as_object(J.parse(F.col("fields")))
    return (
        replica.select("module", "id", "record_no", "fields")
        .join(mapping_table(mappings), "module", "left")
        .withColumn("fmap", fmap)
        .withColumn("source_id", J.variant_text(F.try_element_at(F.col("fmap"), F.col("match_field"))))
    )


def first_rows(keyed: DataFrame) -> DataFrame:
    """The lowest ``record_no`` row per (module, source id), via a partial ``min_by`` aggregate."""
    return (
        keyed.where(F.col("source_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.min_by(F.struct("record_no", "id"), "record_no").alias("first"))
        .select(*KEY, F.col("first.id").alias("target_id"), F.col("first.record_no").alias("target_record_no"))
    )


def key_summary(events: DataFrame) -> DataFrame:
    """Per (module, source id): ``deletes``, the order of the last of them (``last_delete``) and the
    last event (``last_is_update``, ``last_value``, ``last_ord``), in one aggregation pass.

    ``events`` has ``module, source_id, is_delete, value, ord``; ``ord`` is a sortable struct that
    identifies the event, so exact copies of a message share it.  Copies cannot change ``max_by``,
    and deletes are counted as distinct ``ord`` values.  Both aggregates are partial: update rows
    collapse per key on the map side, so the shuffles carry one row per key (and per distinct
    delete) rather than the messages themselves.
    """
    last = F.max_by(F.struct((~F.col("is_delete")).alias("is_update"), F.col("value"), F.col("ord")), F.col("ord"))
    deletes = F.count_distinct(F.when(F.col("is_delete"), F.col("ord")))
    last_delete = F.max(F.when(F.col("is_delete"), F.col("ord")))
    return events.groupBy(*KEY).agg(
        last.alias("last"), deletes.alias("deletes"), last_delete.alias("last_delete")).select(
        *KEY,
        F.col("deletes").cast("long").alias("deletes"),
        "last_delete",
        F.col("last.is_update").alias("last_is_update"),
        F.col("last.value").alias("last_value"),
        F.col("last.ord").alias("last_ord"),
    )


def merge_summaries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Summary of two disjoint sets of events: deletes add up, the last event is the greater by
    order, wherever it arrived."""
    both = earlier.unionByName(later)
    return both.groupBy(*KEY).agg(
        F.sum("deletes").alias("deletes"),
        F.max("last_delete").alias("last_delete"),
        F.max_by(F.struct("last_is_update", "last_value", "last_ord"), "last_ord").alias("l"),
    ).select(*KEY, "deletes", "last_delete", "l.last_is_update", "l.last_value", "l.last_ord")


def keep_numbers(summary: DataFrame, earlier: DataFrame, above: int) -> DataFrame:
    """``summary`` with ``new_no``, the number of the row that a key gets if it needs a new one, and
    ``born``, the last event when that number was given.

    ``earlier`` holds both for keys seen before.  A number stays with its key until an event deletes
    the row after ``born``; the key's next row then gets another one.  New numbers start above
    ``above`` and are at most as many as ``summary`` has rows."""
    known = earlier.select(*KEY, F.col("new_no").alias("_no"), F.col("born").alias("_born"))
    stays = F.col("_no").isNotNull() & F.coalesce(F.col("last_delete") <= F.col("_born"), F.lit(True))
    numbered = sequence_numbers(summary, KEY, name="_seq").join(known, KEY, "left")
    return numbered.select(
        *summary.columns,
        F.when(stays, F.col("_no")).otherwise(F.lit(above).cast("long") + F.col("_seq")).alias("new_no"),
        F.when(stays, F.col("_born")).otherwise(F.col("last_ord")).alias("born"))


def replay(replica: DataFrame, summary: DataFrame, mappings: DataFrame, catalog: DataFrame,
           owner: str) -> DataFrame:
    """The replica after replaying per-key event summaries (see module docstring).

    Ranks come from ``bucketed_rank`` (record-number buckets stitched by per-key offsets), so a
    source id held by very many rows is ranked by many tasks.  Every key whose last event is an
    update gets a candidate record number in advance, numbered on the (small) summary, so kept,
    overlaid and inserted rows all come out of one pass over the replica-summary join; numbers of
    keys that need no insert stay unused.  New record numbers start above the largest one of
    ``replica``, unless ``summary`` brings its own numbers along (``new_no``, see ``keep_numbers``).
    """
    keyed = keyed_replica(replica, mappings)
    loose = keyed.where(F.col("source_id").isNull()).select(*REPLICA_COLUMNS)

    ranked = bucketed_rank(keyed.where(F.col("source_id").isNotNull()), KEY, "record_no",
                           F.floor(F.col("record_no") / F.lit(RECORD_BUCKET)))
    if "new_no" not in summary.columns:
        base = replica.select(F.coalesce(F.max("record_no"), F.lit(0)).alias("m")).scalar()
        candidates = sequence_numbers(summary.where("last_is_update").select(*KEY), KEY, name="_cand")
        summary = summary.join(candidates, KEY, "left").withColumn("new_no", base + F.col("_cand"))
    prefixes = catalog.select("module", "id_prefix")
    ev = (
        with_mapped_fields(summary.join(mapping_table(mappings), "module", "inner"), "last_value", owner)
        .join(prefixes, "module", "left")
    )
    j = ranked.drop("copy_fields", "match_field").join(ev, KEY, "full_outer")

    d = F.coalesce(F.col("deletes"), F.lit(0))
    upd = F.coalesce(F.col("last_is_update"), F.lit(False))
    has_row = F.col("record_no").isNotNull()
    rank = F.col("rank")
    overlay_here = has_row & (rank == d + 1) & upd
    removed = has_row & (rank <= d)
    insert_here = upd & (~has_row | ((rank == F.col("n")) & (d >= F.col("n"))))
    mapped = F.col("mapped")
    new_no = F.col("new_no")
    new_id = F.concat(F.coalesce("id_prefix", "module"), F.lit("x"), new_no.cast("string"))

    out = j.where((has_row & ~removed) | insert_here).select(
        "module",
        F.when(insert_here, new_id).otherwise(F.col("id")).alias("id"),
        F.when(insert_here, new_no).otherwise(F.col("record_no")).alias("record_no"),
        "source_id",
        F.when(insert_here, J.to_json_keep_nulls(mapped))
        .when(overlay_here, J.to_json_keep_nulls(maps.overlay(F.col("fmap"), mapped)))
        .otherwise(F.col("fields")).alias("fields"),
    )
    return out.unionByName(loose)


def change_events(routed: DataFrame) -> DataFrame:
    """Accepted change messages as replay events; copies keep their shared ``ord``."""
    acc = routed.where(F.col("action").isin("upsert", "delete"))
    return acc.select(
        *KEY,
        (F.col("action") == "delete").alias("is_delete"),
        F.when(F.col("action") == "upsert", F.col("value")).alias("value"),
        message_order().alias("ord"),
    )


def resolve_deletes(routed: DataFrame, replica: DataFrame, mappings: DataFrame) -> DataFrame:
    """For each delete message position, the replica row it would remove: the lowest
    ``record_no`` row of its module whose match field equals the deleted id."""
    dels = routed.where(F.col("action") == "delete").select(*POSITION, *KEY).dropDuplicates(POSITION)
    targets = first_rows(keyed_replica(replica, mappings))
    return dels.join(targets, KEY, "inner").select(*POSITION, *KEY, "target_id", "target_record_no")


def delete_records(replica: DataFrame, targets: DataFrame) -> DataFrame:
    """Replica rows not named by any target (several targets naming one row remove it once)."""
    t = targets.select(F.col("target_id").alias("id")).distinct()
    return replica.join(t, "id", "left_anti").select("id", "module", "record_no", "fields")


def upsert_records(replica: DataFrame, commands: DataFrame, catalog: DataFrame) -> DataFrame:
    """Upserts mapped field sets (``map_fields`` rows with ``ord``) into the replica.

    Per (module, source id) the last command wins for every field it sends (all commands of a
    module send the same field set).  The lowest ``record_no`` row holding the id, found with a
    partial ``min_by`` aggregate, gets the sent fields overlaid; with no such row one new row is
    added.  Keys are numbered in advance on the (checkpointed) per-key commands, so all output
    rows come from one pass over the join.
    """
    last = materialize(commands.groupBy(*KEY).agg(F.max_by("fields", "ord").alias("new_fields")))
    keyed = replica.select("module", "id", "record_no", "fields", "source_id")
    first = first_rows(keyed).select(*KEY, "target_id")
    base = keyed.select(F.coalesce(F.max("record_no"), F.lit(0)).alias("m")).scalar()
    prefixes = catalog.select("module", "id_prefix")
    numbered = sequence_numbers(last.select(*KEY), KEY, name="_cand")
    ev = last.join(numbered, KEY, "left").join(prefixes, "module", "left")
    ranked = keyed.where(F.col("source_id").isNotNull()).join(first, KEY, "left") \
        .withColumn("first", F.col("id") == F.col("target_id")).drop("target_id")
    j = ranked.join(ev, KEY, "full_outer") \
        .withColumn("_patch", J.as_object(J.parse(F.col("new_fields")))) \
        .withColumn("_base", J.as_object(J.parse(F.col("fields"))))
    has_row = F.col("record_no").isNotNull()
    insert = ~has_row
    new_no = base + F.col("_cand")
    out = j.select(
        "module",
        F.when(insert, F.concat(F.coalesce("id_prefix", "module"), F.lit("x"), new_no.cast("string")))
        .otherwise(F.col("id")).alias("id"),
        F.when(insert, new_no).otherwise(F.col("record_no")).alias("record_no"),
        "source_id",
        F.when(insert, F.col("new_fields"))
        .when(F.col("first") & F.col("new_fields").isNotNull(),
              J.to_json_keep_nulls(maps.overlay(F.col("_base"), F.col("_patch"))))
        .otherwise(F.col("fields")).alias("fields"),
    )
    loose = keyed.where(F.col("source_id").isNull()).select(*REPLICA_COLUMNS)
    return out.unionByName(loose)


def reconcile(live: DataFrame, keyed: DataFrame) -> DataFrame:
    """Classifies every (module, source id) that is live or linked.

    ``live`` has ``module, source_id, src_map, copy_fields, match_field, is_live`` (one row per
    live source record); ``keyed`` is ``keyed_replica`` output.  Status is 'orphan' (not live), 'missing' (no
    linked row), 'duplicate' (two or more), 'differs' (a copy field other than the match field
    differs as text, absent and null alike) or 'same'.
    """
    linked = keyed.where(F.col("source_id").isNotNull()).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("replica_rows"), F.first("fmap").alias("rep_map")
    )
    j = live.join(linked, KEY, "full_outer")
    fields = F.array_sort(F.filter(
        F.coalesce(F.col("copy_fields"), F.array().cast("array<string>")),
        lambda f: (f != F.col("match_field"))
        & ~F.equal_null(
            J.variant_text(F.try_element_at(F.col("src_map"), f)),
            J.variant_text(F.try_element_at(F.col("rep_map"), f)),
        ),
    ))
    rows = F.coalesce(F.col("replica_rows"), F.lit(0))
    status = (
        F.when(F.col("is_live").isNull(), "orphan")
        .when(rows == 0, "missing")
        .when(rows >= 2, "duplicate")
        .when(F.size(fields) > 0, "differs")
        .otherwise("same")
    )
    return j.select(
        *KEY, status.alias("status"), rows.alias("replica_rows"),
        F.when(status == "differs", fields).otherwise(F.array().cast("array<string>")).alias("differing_fields"),
    )
