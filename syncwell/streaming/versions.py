"""Tables that a stream keeps current by writing only what each batch changes.

A batch writes the new rows of the keys it touches, as a version numbered by the batch.  Readers combine
the versions; how depends on the table: the newest version per key, or a merge of all.  Bytes written
therefore follow the batch and not the table.

Reading gets slower with the number of versions, so ``compact`` combines them into one folder from time
to time.  It only adds files and can run beside the stream: readers use the newest complete compaction
and the batches after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import runner as RN


def _compactions(spark: SparkSession, state: str, before: int | None) -> list[tuple[int, str]]:
    """(last batch, folder) of the complete compactions that hold only batches earlier than ``before``."""
    done = []
    for path in RN.list_names(spark, f"{state}/_compactions"):
        upto, _, token = path.partition("-")
        if token and (before is None or int(upto) < before):
            done.append((int(upto), f"{state}/_compacted/{path}"))
    return sorted(done)


def read(spark: SparkSession, state: str, name: str, before: int | None = None) -> DataFrame | None:
    """All rows written for table ``name`` by batches earlier than ``before`` (by default, by all
    committed ones), with the batch number as ``version``; None if there is no such batch."""
    done = _compactions(spark, state, before)
    after, parts = -1, []
    if done:
        after, folder = done[-1]
        parts.append(spark.read.parquet(f"{folder}/{name}"))
    batches = [b for b in RN.committed_batches(spark, state) if b > after and (before is None or b < before)]
    if batches:
        parts.append(RN.read_batches(spark, state, name, batches).withColumn("version", F.col("batch").cast("int")).drop("batch"))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest version per key, for tables with one row per key and version."""
    values = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("_row")).select(*keys, "_row.*")


def compact(spark: SparkSession, state: str, tables: dict[str, Callable[[DataFrame], DataFrame]]) -> int | None:
    """Writes every table of ``tables`` in its combined form, over all committed batches.

    Each function takes the rows of ``read`` and returns those that are still needed, with their
    ``version``.  Returns the last batch that is included, or None if there was none."""
    batches = RN.committed_batches(spark, state)
    if not batches:
        return None
    label = f"{batches[-1]}-{uuid.uuid4().hex}"
    for name, combined in tables.items():
        combined(read(spark, state, name, batches[-1] + 1)).write.parquet(f"{state}/_compacted/{label}/{name}")
    RN.create_marker(spark, f"{state}/_compactions/{label}")
    return batches[-1]
