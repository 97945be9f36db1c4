"""Inbox of JSON activity files: one pretty-printed object per file.

Files are rows ``path, modified_at, body``; on a file system the same rows come from
``spark.read.format("text").option("wholetext", True)`` plus ``input_file_name()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonval as J
from ..functions.decoding import decode

TEXT_FIELDS = ["SquareId", "TimeInterval", "CountryCode", "SmsInActivity", "SmsOutActivity",
               "CallInActivity", "CallOutActivity", "InternetTrafficActivity"]
USER_FIELDS = ["firstName", "lastName"]
ACTIVITY_COLUMNS = TEXT_FIELDS + ["user"]
ACTIVITY_SCHEMA = (", ".join(f"{f} string" for f in TEXT_FIELDS)
                   + ", user struct<" + ", ".join(f"{f}: string" for f in USER_FIELDS) + ">")


def decode_activity(files: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when the body fits the activity schema) and the nine schema columns.

    A leading byte-order mark is ignored.  Numbers and booleans count as text, strings are kept exactly,
    and absent and JSON-null fields are null."""
    body = J.strip_bom(F.col("body"))
    return decode(files, body, ACTIVITY_SCHEMA, "_activity", scalars_as_text=True).select(*files.columns, "reason", "_activity.*")


def read_json_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records that fit the activity schema, quarantined files with path and reason)."""
    dec = decode_activity(files)
    return (
        dec.where(F.col("reason").isNull()).select("path", *ACTIVITY_COLUMNS),
        dec.where(F.col("reason").isNotNull()).select("path", "reason"),
    )


def activity_messages(records: DataFrame, topic: str = "simple_topic", key: str = "mykey") -> DataFrame:
    """One message per activity record: the nine fields in schema order, nulls written."""
    value = J.to_json_keep_nulls(F.struct(*ACTIVITY_COLUMNS))
    return records.select("path", F.lit(topic).alias("topic"), F.lit(key).alias("key"), value.alias("value"))
