"""Queries over the ticket document index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import documents as D
from ..sources.tables import Tables

OUT = ["index_name", "doc_id", "doc"]


def index_put(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.index_put(t.index_documents, t.index_commands).select(*OUT)


def index_delete(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.index_delete(t.index_documents, t.index_commands).select(*OUT)


def index_patch(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cmds = D.classify_commands(t.index_commands).where(F.col("action") == "patch")
    return D.apply_commands(t.index_documents, cmds).select(*OUT)


def index_apply_commands(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.apply_commands(t.index_documents, D.classify_commands(t.index_commands)).select(*OUT)
