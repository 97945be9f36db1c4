"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, folder) and returns the next stage's documents.  ``run`` writes every
stage's result to the shared folder and goes on with the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncwell.llm import byte_bpe, decontamination, line_dedup, near_dedup, quality_rules
from syncwell.llm.storage import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines found on many sites."""
    return line_dedup.remove_boilerplate(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark table."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each remaining document, and the bytes that they decode to."""
    return byte_bpe.encode(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_boilerplate_lines),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents: doc_id, ids and decoded bytes of what remains."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
