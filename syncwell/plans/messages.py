"""Queries over the topic tables and the activity inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import inbox as I
from ..sources import sinks as K
from ..sources import topics as T
from ..sources.tables import Tables


def read_topics(spark: SparkSession, folder: str, topics: str = "crm.changes, req.get,req.save") -> DataFrame:
    t = Tables(spark, folder)
    return T.read_topics([t.change_messages, t.request_messages], topics)


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.dedupe_messages(T.union_topics([t.change_messages, t.request_messages]))


def purge_deleted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics without the messages that carry data of records deleted in the CRM."""
    t = Tables(spark, folder)
    messages = T.dedupe_messages(T.union_topics([t.change_messages, t.request_messages]))
    return T.without_records(messages, t.crm_records.where("deleted").select("id"))


def write_topics(spark: SparkSession, folder: str, default_topic: str = "simple_topic",
                 default_key: str = "mykey", default_value: str = "default_value") -> DataFrame:
    t = Tables(spark, folder)
    return K.with_defaults(t.change_messages, default_topic, default_key, default_value)


def audit_messages(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.audit_lines(T.union_topics([t.change_messages, t.request_messages]))


def read_json_records(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = I.read_json_records(Tables(spark, folder).activity_docs)
    return good


def publish_activity_files(spark: SparkSession, folder: str, topic: str = "simple_topic",
                           key: str = "mykey") -> DataFrame:
    good, _ = I.read_json_records(Tables(spark, folder).activity_docs)
    return I.activity_messages(good, topic, key)
