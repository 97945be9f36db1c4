"""Record ids of the form ``<module prefix>x<record number>`` and retry-safe fresh numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def id_prefix(record_id: Column) -> Column:
    """Text before the first 'x'; the whole id when it has none."""
    return F.substring_index(record_id, "x", 1)


def record_number(record_id: Column) -> Column:
    """Second 'x'-separated piece as a base-10 integer; null when missing or not a whole number.
    Pieces after the second are ignored, so ``12x4x5`` gives 4 and ``12`` gives null."""
    piece = F.try_element_at(F.split(record_id, "x"), F.lit(2))
    return F.when(piece.rlike(r"^[+-]?[0-9]+$"), piece.try_cast("bigint"))


def sequence_numbers(df: DataFrame, order_cols: list[str], name: str = "seq_no",
                     buckets: int = 4096) -> DataFrame:
    """Adds ``name``: a dense 1-based number per row, deterministic for a given input and order.

    The rows are spread over ``buckets`` hash buckets of the ordering columns and ranked inside
    each bucket; the per-bucket counts (at most ``buckets`` rows) are turned into offsets and
    broadcast back.  No task ever sorts the whole input, and a retried job gives every row the
    same number, unlike ``monotonically_increasing_id`` or ``uuid``.  The numbers depend on the rows
    and on ``buckets`` alone, so a retry on a cluster of another size gives them too.
    """
    b = F.pmod(F.xxhash64(*order_cols), F.lit(buckets)).alias("_bucket")
    ranked = df.withColumn("_bucket", b).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    )
    counts = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return (
        ranked.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rank"))
        .drop("_bucket", "_rank", "_offset")
    )
