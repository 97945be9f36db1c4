"""Sinks: topic appends, audit lines and JSON exports.

Topic outputs are message rows partitioned by topic on disk (``partitionBy("topic")``); with a
broker the same rows go to ``write.format("kafka")``.  Each writer adds a new folder named by the
caller's batch token and fails rather than replace one that exists, so no output is removed and a
batch is never written twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonval as J


def with_defaults(messages: DataFrame, default_topic: str, default_key: str, default_value: str) -> DataFrame:
    """``topic, key, value`` with each null replaced by its default; empty strings are kept."""
    return messages.select(
        F.coalesce(F.col("topic"), F.lit(default_topic)).alias("topic"),
        F.coalesce(F.col("key"), F.lit(default_key)).alias("key"),
        F.coalesce(F.col("value"), F.lit(default_value)).alias("value"),
    )


def write_topic_rows(messages: DataFrame, path: str, batch: str) -> str:
    """Writes message rows under ``path/batch=<batch>/topic=<topic>``."""
    target = f"{path.rstrip('/')}/batch={batch}"
    messages.write.mode("errorifexists").partitionBy("topic").parquet(target)
    return target


def read_topic_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path).drop("batch")


def _mask_char(sid: Column) -> Column:
    """A character absent from the session id; a run of it replaces every occurrence, and no new
    occurrence can form across a replacement because the id does not contain it."""
    expr = F.when(~sid.contains("*"), F.lit("*"))
    for ch in ["#", "~", "_", "=", "+", "@", "!", "\u2588"]:
        expr = expr.when(~sid.contains(ch), F.lit(ch))
    return expr.otherwise(F.lit("\u2591"))


# A sessionID member's value in JSON text: a string with its quotes, or another scalar.
SESSION_ID = r'"sessionID"\s*:\s*("(?:[^"\\]|\\.)*"|[^,}\s]+)'


def audit_lines(messages: DataFrame) -> DataFrame:
    """One line per message: 'Topic - t, Key - k, Partition - p, Value: v' (null printed as null),
    with the key's sessionID masked wherever it appears in the line."""
    def null_text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("null"))

    line = F.concat(
        F.lit("Topic - "), null_text("topic"), F.lit(", Key - "), null_text("key"),
        F.lit(", Partition - "), F.col("partition").cast("string"), F.lit(", Value: "), null_text("value"),
    )
    # The id as the key writes it, escapes included, and as it reads after decoding.
    written = F.regexp_extract(F.coalesce("key", F.lit("")), SESSION_ID, 1)
    decoded = J.variant_text(F.try_variant_get(J.parse(F.col("key")), "$.sessionID", "variant"))
    with_ids = messages.withColumns({"_written": F.trim(written, F.lit('"')), "_decoded": F.coalesce(decoded, F.lit(""))})
    masked = line
    for name in ("_written", "_decoded"):
        sid = F.col(name)
        masked = F.when((F.length(sid) > 0) & (sid != "null"), F.replace(masked, sid, F.repeat(_mask_char(sid), 8))).otherwise(masked)
    return with_ids.select("topic", "partition", "offset", masked.alias("line"))


def write_json_export(rows: DataFrame, path: str) -> None:
    """Writes rows as JSON lines, one output folder per ``operation``, keeping null fields."""
    rows.write.mode("errorifexists").partitionBy("operation").option("ignoreNullFields", "false").json(path)


def read_json_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)
