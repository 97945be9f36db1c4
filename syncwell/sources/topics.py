"""Topic tables: message rows ``topic, partition, offset, timestamp, key, value``.

A broker topic maps onto the same six columns (``format("kafka")`` gives them after casting key and
value to string); here topics are stored as parquet tables and selected by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsonval as J
from .tables import MESSAGE_COLUMNS, POSITION


def topic_list(topics: str) -> list[str]:
    """Names of a comma-separated topic list: spaces removed, empty names dropped, order kept,
    each name once."""
    seen: list[str] = []
    for name in topics.replace(" ", "").split(","):
        if name and name not in seen:
            seen.append(name)
    return seen


def read_topics(tables: list[DataFrame], topics: str) -> DataFrame:
    """Every stored message of the listed topics (copies included) from the given topic tables.
    The topic filter is pushed into each parquet scan."""
    names = topic_list(topics)
    parts = [t.select(*MESSAGE_COLUMNS).where(F.col("topic").isin(names)) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def union_topics(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [t.select(*MESSAGE_COLUMNS) for t in tables])


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per message position.  Copies at one position are equal in every column, so the
    kept row is fully determined; partial aggregation drops copies before the shuffle."""
    return messages.dropDuplicates(POSITION)


def without_records(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object with one of ``ids`` as its id.  Delete messages, which
    hold nothing but an id, stay."""
    carried = messages.withColumn("_id", J.string_member(J.parse(F.col("value")), "id"))
    return carried.join(ids.select(F.col("id").alias("_id")), "_id", "left_anti").select(*messages.columns)


def kafka_options(bootstrap_servers: str, topics: str) -> dict[str, str]:
    """Options for ``spark.read/readStream.format("kafka")`` subscribing to a topic list."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topic_list(topics))}


def from_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source rows as message rows (binary key and value decoded as UTF-8)."""
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )
