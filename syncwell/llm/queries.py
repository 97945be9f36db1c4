"""The corpus operators applied to the tables of a folder: each query takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwell.llm import (byte_bpe, decontamination, factorization, filter_audit, jaccard_join, lexical_search,
                          line_dedup, near_dedup, passage_dedup, quality_rules, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and keep-or-reject verdict of the quality rules for every document."""
    return quality_rules.measure(_table(spark, folder, "documents"))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's shingles they hold."""
    return decontamination.find_contained(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def remove_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that stand on many sites."""
    return line_dedup.remove_boilerplate(_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded bytes of every document."""
    return byte_bpe.digests(byte_bpe.encode(_table(spark, folder, "documents")))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicate documents (four-word shingles) that each document belongs to."""
    return near_dedup.group_similar(_table(spark, folder, "documents"), shingle_words=4)


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the rows that a classifier never learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document; a third of the labels is held out."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(3, 1)
    machine = factorization.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return _predictions(factorization.score_quality(docs, machine), held_out)


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic; a fifth of the labels is held out."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(5, 0)
    judge = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return _predictions(toxicity.score_toxicity(docs, judge), held_out)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 400 bytes found elsewhere, a digest of the rest, and the rest."""
    rest = passage_dedup.remove_repeated(_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "kept")


def audit_text_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove at every step of every order, per source."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def rank_documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.find_best(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def join_almost_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents with almost equal three-word n-grams that each document belongs to."""
    return jaccard_join.join_similar(_table(spark, folder, "documents"))
