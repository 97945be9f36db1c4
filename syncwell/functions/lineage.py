"""Cutting lineage for intermediates that several branches of a plan reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpoint_dir(df: DataFrame) -> str | None:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``), if any."""
    spark = df.sparkSession
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions checkpoint into the server's configured folder.
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
    return configured


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and writes it to the session's checkpoint folder, so every later use
    reads the written rows instead of recomputing the plan, and a lost executor does not force a
    recomputation from the sources.  Without a configured folder the plan is returned unchanged
    (each use then recomputes it)."""
    if checkpoint_dir(df) is None:
        return df
    return df.checkpoint(eager=True)
