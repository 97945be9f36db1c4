"""Token totals that follow a changing corpus without recounting it.

Each batch stores the current row of every document it touches, and the signed change of the totals:
a new document adds its count, a deleted one takes its count back, and a revised one does both.
Totals by source, language and tokenizer version are sums of these changes.  A batch is written under
its number with a commit marker last; a batch that is already committed is skipped, so a repeated
batch changes nothing.  ``compact`` keeps the stored rows from growing with the number of revisions.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwell.llm.byte_bpe import RANK_FILE, ROWS_PER_BATCH, ByteBPE, read_ranks
from syncwell.streaming import runner, versions

GROUP = ["source", "lang", "tokenizer"]
DOCUMENT = ["key", "tokenizer"]


def count_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None,
                 file: str = RANK_FILE) -> DataFrame:
    """Rows (key, source, lang, version, tokens) of whole texts; null texts have no tokens.

    ``version`` is the name of the rank file."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], file)))

    def run(batches):
        bpe = ByteBPE(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                counts = pa.array([len(bpe.encode(t or "")) for t in part.column(3).to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns[:3], counts], ["key", "source", "lang", "tokens"])

    rows = docs.select(F.col(key).cast("long").alias("key"), "source", "lang", F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, source string, lang string, tokens long").withColumn("version", F.lit(file))


def apply_batch(state: str, batch: int, counts: DataFrame, deleted: DataFrame | None = None) -> bool:
    """Commits one batch: ``counts`` (see ``count_tokens``) holds new and revised documents, ``deleted``
    the keys (``key``) of removed ones.  Returns False if the batch was committed before.

    Batches come in the order of their numbers; an earlier number than the last is an error.  A key
    counts once: if ``counts`` repeats it, the entry with the most tokens stands.  A key in both tables
    is deleted.  Deleting an unknown key does nothing.  Null keys are left out."""
    spark = counts.sparkSession
    committed = runner.committed_batches(spark, state)
    if batch in committed:
        return False
    if committed and batch < committed[-1]:
        raise ValueError(f"batch {batch} comes after batch {committed[-1]}")
    changed = (
        counts.where("key is not null").groupBy("key", F.col("version").alias("tokenizer"))
        .agg(F.max(F.struct("tokens", "source", "lang")).alias("x"))
        .select(*DOCUMENT, "x.source", "x.lang", "x.tokens", F.lit(True).alias("present")))
    stored = versions.read(spark, state, "documents")
    if deleted is not None:
        gone = deleted.select("key").where("key is not null").distinct()
        changed = changed.join(gone, "key", "left_anti")
        if stored is not None:
            removed = versions.newest(stored.join(gone, "key", "left_semi"), DOCUMENT).where("present")
            changed = changed.unionByName(removed.withColumn("present", F.lit(False)).select(changed.columns))
    runner.begin_attempt(state, batch)
    runner.write_batch(changed, state, "documents", batch)
    changed = runner.read_snapshot(spark, state, "documents", batch)
    signed = changed.where("present").select(*GROUP, "tokens", F.lit(1).cast("long").alias("docs"))
    if stored is not None:
        before = versions.newest(stored.join(changed, DOCUMENT, "left_semi"), DOCUMENT).where("present")
        signed = signed.unionByName(before.select(*GROUP, (-F.col("tokens")).alias("tokens"), F.lit(-1).cast("long").alias("docs")))
    runner.write_batch(_summed(signed), state, "totals", batch)
    runner.mark_committed(spark, state, batch)
    return True


def _summed(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"), *more)


def compact(spark: SparkSession, state: str) -> int | None:
    """Combines all committed batches into one row per present document and one per group.  Returns the
    last batch included, or None without any.  Later batches then read these rows instead of all revisions."""
    return versions.compact(spark, state, {
        "documents": lambda rows: versions.newest(rows, DOCUMENT).where("present"),
        "totals": lambda rows: _summed(rows, F.max("version").alias("version"))})


def totals(spark: SparkSession, state: str) -> DataFrame:
    """source, lang, version, docs and tokens over all committed batches; groups without documents are left out."""
    changes = versions.read(spark, state, "totals")
    if changes is None:
        changes = spark.createDataFrame([], "source string, lang string, tokenizer string, docs long, tokens long")
    return _summed(changes).where("docs > 0").withColumnRenamed("tokenizer", "version")
