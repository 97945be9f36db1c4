"""Keyed document index: ``index_name, doc_id, doc`` (a JSON object), changed by ordered commands.

Commands are ``seq, action, index_name, doc_id, doc`` with action exactly 'put' (replace the whole
document; a null doc_id stores it under a generated id), 'patch' (merge into the stored document:
objects merge recursively, any other value replaces, absent fields stay) or 'delete'.

Documents are replaced whole by the last put or delete of their key, and the patches after that merge
into them by path, all with native aggregations (see ``merging``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonval as J
from ..functions.lineage import materialize
from .merging import merge_objects
from .ordered import fill_forward

KEY = ["index_name", "doc_id"]
ACTIONS = ["put", "patch", "delete"]
# Commands per bucket when looking up what was there before each patch.
SEQ_BUCKET = 1 << 16


def stored_documents(docs: DataFrame) -> DataFrame:
    """One stored document per (index, id): copies of a key collapse to the latest stored one."""
    if "stored_at" not in docs.columns:
        return docs.select(*KEY, "doc").dropDuplicates(KEY)
    return docs.groupBy(*KEY).agg(F.max_by("doc", "stored_at").alias("doc"))


def generated_id(seq_col) -> F.Column:
    """Id of a document put without one: derived from the command's seq, so a replayed command
    gets the same id."""
    return F.concat(F.lit("gen-"), F.substring(F.sha2(F.concat(F.lit("put:"), seq_col.cast("string")), 256), 1, 24))


def classify_commands(commands: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when the command can apply): 'bad_action' for anything but the three
    exact actions, 'bad_doc' for a put or patch whose doc is not a JSON object, 'no_id' for a patch
    without doc_id.  Puts without doc_id get a generated id in ``doc_id``."""
    is_obj = F.coalesce(J.json_kind(F.col("doc")) == "object", F.lit(False))
    a = F.col("action")
    reason = (
        F.when(~F.coalesce(a.isin(*ACTIONS), F.lit(False)), "bad_action")
        .when(a.isin("put", "patch") & ~is_obj, "bad_doc")
        .when((a == "patch") & F.col("doc_id").isNull(), "no_id")
    )
    return commands.withColumn("reason", reason).withColumn(
        "generated", (a == "put") & F.col("doc_id").isNull() & reason.isNull()
    ).withColumn("doc_id", F.when(F.col("generated"), generated_id(F.col("seq"))).otherwise(F.col("doc_id")))


def index_put(docs: DataFrame, commands: DataFrame) -> DataFrame:
    """Index after the valid puts: per key the highest-seq put replaces or adds the document."""
    puts = classify_commands(commands).where((F.col("action") == "put") & F.col("reason").isNull())
    last = puts.groupBy(*KEY).agg(F.max_by("doc", "seq").alias("new_doc"))
    return (
        stored_documents(docs).join(last, KEY, "full_outer")
        .select(*KEY, F.coalesce("new_doc", "doc").alias("doc"))
    )


def generated_ids(commands: DataFrame) -> DataFrame:
    """Generated ids of puts sent without one, with their command seq."""
    return classify_commands(commands).where("generated").select("seq", "index_name", "doc_id")


def index_delete(docs: DataFrame, commands: DataFrame) -> DataFrame:
    """Stored documents named by no delete command."""
    dels = commands.where((F.col("action") == "delete") & F.col("doc_id").isNotNull()).select(*KEY).distinct()
    return stored_documents(docs).join(dels, KEY, "left_anti")


def _steps(docs: DataFrame, commands: DataFrame) -> DataFrame:
    """Stored documents (seq -1, action 'stored') and the valid classified commands, one row per seq."""
    stored = stored_documents(docs).select(*KEY, F.lit(-1).cast("long").alias("seq"), F.lit("stored").alias("action"), "doc")
    valid = commands.where(F.col("reason").isNull() & F.col("doc_id").isNotNull())
    return stored.unionByName(valid.select(*KEY, F.col("seq").cast("long").alias("seq"), "action", "doc"))


def apply_commands(docs: DataFrame, commands: DataFrame) -> DataFrame:
    """The index (``index_name, doc_id, doc``) after the valid classified commands in seq order.

    The last put or delete of a key, or else its stored document, decides what is there.  Patches after
    it merge into that document (``merge_objects``); documents without such patches are not parsed."""
    steps = _steps(docs, commands)
    whole = steps.where("action <> 'patch'")
    state = whole.groupBy(*KEY).agg(F.max("seq").alias("since"), F.max_by("action", "seq").alias("last"))
    patches = materialize(
        steps.where("action = 'patch'").join(state.where("last <> 'delete'"), KEY).where("seq > since").select(*KEY, "seq", "doc"))
    last = whole.groupBy(*KEY).agg(F.max_by(F.struct("seq", "action", "doc"), "seq").alias("s")).select(*KEY, "s.*")
    patched = patches.select(*KEY).distinct()
    merged = merge_objects(last.join(patched, KEY, "left_semi").select(*KEY, "seq", "doc").unionByName(patches), KEY)
    return last.where("action <> 'delete'").join(patched, KEY, "left_anti").select(*KEY, "doc").unionByName(merged)


def unknown_patches(docs: DataFrame, commands: DataFrame) -> DataFrame:
    """Valid patches whose document was not there at their turn, with seq and reason."""
    steps = _steps(docs, commands).select(*KEY, "seq", "action")
    whole = F.when(F.col("action") != "patch", F.col("action"))
    known = fill_forward(steps, KEY, ["seq"], F.floor(F.col("seq") / F.lit(SEQ_BUCKET)), whole, "state")
    return known.where("action = 'patch' and coalesce(state, 'delete') = 'delete'").select(
        "seq", *KEY, F.lit("unknown_id").alias("reason"))


def rejected(commands: DataFrame) -> DataFrame:
    """Commands that can never apply, with seq and reason."""
    return commands.where(F.col("reason").isNotNull()).select("seq", "index_name", "doc_id", "reason")
