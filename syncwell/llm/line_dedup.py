"""Removal of boilerplate lines: lines that stand on many different sites.

How many sites hold a line is estimated with one HyperLogLog sketch per line hash.  Sketches merge
by aggregation, so a line that fills a large part of the corpus is reduced before the shuffle.
Lines whose estimate is close to the limit get an exact distinct count.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwell.llm.near_dedup import MIN_PERCENT, SHINGLE_WORDS
from syncwell.llm.storage import written
from syncwell.llm.text import window_hashes, words

MIN_SITES = 10
# A line under three words can be an ordinary short sentence, so it must be on four times as many sites.
SHORT_WORDS = 3
SHORT_FACTOR = 4
# Base-2 logarithm of a sketch's registers; its standard error is about 1.04 / sqrt(2 ** LOG_REGISTERS).
LOG_REGISTERS = 10
# Estimates this close to the limit (five standard errors) are counted exactly.
MARGIN = 5 * 1.04 / 2 ** (LOG_REGISTERS / 2)
# Three least hashes make a band.  Texts with a similarity of 0.8 share none of the 12 with a probability of 0.0002.
_random = random.Random(20240229)
BANDS = [[_random.getrandbits(63) for _ in range(3)] for _ in range(12)]


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def lines_of(docs: DataFrame, key: str, site: str, text: str) -> DataFrame:
    """One row (key, site, line, short) for each document and distinct line hash, blank lines left out."""
    long_line = rf"\S+(\s+\S+){{{SHORT_WORDS - 1}}}"
    lines = F.array_distinct(F.transform(
        F.filter(F.split(F.col(text), "\n"), lambda a: a.rlike(r"\S")),
        lambda a: F.struct(line_hash(a).alias("line"), (~a.rlike(long_line)).alias("short"))))
    return docs.select(F.col(key).alias("key"), F.col(site).alias("site"), F.explode_outer(lines).alias("found")).where(
        "found is not null").select("key", "site", "found.*")


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (``line``) of the lines found on ``min_sites`` or more distinct sites; short lines need
    ``SHORT_FACTOR`` times as many."""
    limit = F.when(F.bool_or("short"), SHORT_FACTOR * min_sites).otherwise(min_sites).alias("limit")
    estimates = lines.groupBy("line").agg(
        limit, F.hll_sketch_estimate(F.hll_sketch_agg("site", LOG_REGISTERS)).alias("sites"))
    wide = written(estimates.where(F.col("sites") >= F.col("limit") * (1 - MARGIN)), "wide-lines")
    sure = F.col("sites") > F.col("limit") * (1 + MARGIN)
    exact = (lines.join(wide.where(~sure).select("line", "limit"), "line").groupBy("line", "limit")
             .agg(F.count_distinct("site").alias("sites")).where("sites >= limit"))
    return wide.where(sure).select("line").union(exact.select("line"))


def copied_texts(texts: DataFrame) -> DataFrame:
    """Hashes (``node``) of the texts in rows (site, text) that another site holds too, equal or nearly so.

    Nearly equal are texts whose sets of word shingles are as similar as near-duplicate removal asks for.
    Texts that share a band of least hashes are candidates, and each is compared with one of another site."""
    shingles = F.array_distinct(window_hashes(words(F.lower("text")), SHINGLE_WORDS))
    nodes = written(
        texts.groupBy(F.xxhash64("text").alias("node")).agg(
            F.min("site").alias("least"), F.max("site").alias("most"), F.first("text").alias("text"))
        .select("node", "least", "most", shingles.alias("shingles")), "distinct-texts")

    def least_hash(mask: int) -> Column:
        return F.array_min(F.transform("shingles", lambda h: h.bitwiseXOR(F.lit(mask))))

    def band(masks: list[int]) -> Column:
        return F.xxhash64(F.lit(masks[0]), *map(least_hash, masks))

    bands = written(nodes.where(F.size("shingles") > 0).select(
        "node", "least", "most", F.explode(F.array(*[band(m) for m in BANDS])).alias("band")), "text-bands")
    # The texts on the first and the last site of a band: one of them is on another site than any given text.
    ends = bands.where("least is not null").groupBy("band").agg(
        F.min(F.struct("least", "node")).alias("first"), F.max(F.struct("most", "node")).alias("last"))
    pairs = (bands.where("least <=> most").join(ends, "band")
             .select("node", F.expr("case when not first.least <=> least then first.node "
                                    "when not last.most <=> least then last.node end").alias("other"))
             .dropna().distinct())
    other = nodes.select(F.col("node").alias("other"), F.col("shingles").alias("others"))
    near = (pairs.join(nodes.select("node", "shingles"), "node").join(other, "other")
            .withColumn("common", F.size(F.array_intersect("shingles", "others")))
            .where(100 * F.col("common") >= MIN_PERCENT * (F.size("shingles") + F.size("others") - F.col("common"))))
    return nodes.where("least != most").select("node").union(near.select("node").distinct())


def remove_boilerplate(docs: DataFrame, key: str = "doc_id", site: str = "source", text: str = "text",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text``; all rows and columns stay.

    A copy of a document on another site keeps its whole text if over half of its characters would go:
    its lines are on many sites because the document is, which is the business of document
    deduplication.  So does a document without any other line, which has no text of its own.  Null and
    empty texts and blank lines stay as they are.  A null site counts as no site.  Rows that share a key
    are each cleaned of the lines found in any of them."""
    lines = written(lines_of(docs, key, site, text), "lines")
    common = written(boilerplate(lines, min_sites), "boilerplate")
    found = written(lines.join(common, "line").groupBy("key").agg(F.collect_set("line").alias("common")),
                    "documents-with-boilerplate").withColumnRenamed("key", "found_key")

    # The rows travel as one struct, so that their column names cannot clash with those used here.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    whole = F.col("doc")[text]
    rest = F.array_join(F.filter(F.split(whole, "\n"), lambda a: ~F.array_contains(F.col("common"), line_hash(a))), "\n")
    # Such documents grow with the corpus, so the join is a shuffled one at every size.
    joined = rows.join(found.hint("merge"), F.col("doc")[key] == F.col("found_key"), "left")
    joined = written(joined.select("doc", F.when(F.col("common").isNotNull(), rest).alias("rest")), "cleaned-documents")

    # A near copy of a text that loses over half loses a quarter at least.
    copied = written(copied_texts(joined.where(4 * F.length("rest") <= 3 * F.length(whole)).select(
        F.col("doc")[site].alias("site"), whole.alias("text"))), "copied-texts")
    has_words = F.col("rest").rlike(r"\S")
    mostly = F.coalesce((2 * F.length("rest") < F.length(whole)) & has_words, F.lit(False))

    def with_text(part: DataFrame, new: Column) -> DataFrame:
        return part.select(*[(new if c == text else F.col("doc")[c]).alias(c) for c in docs.columns])

    short = joined.where(mostly).join(copied, F.xxhash64(whole) == F.col("node"), "left")
    return with_text(joined.where(~mostly), F.when(has_words, F.col("rest")).otherwise(whole)).union(
        with_text(short, F.when(F.col("node").isNull(), F.col("rest")).otherwise(whole)))
