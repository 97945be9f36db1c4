"""Search for benchmark items inside documents by containment.

A short item inside a long document has a tiny Jaccard similarity, so plain MinHash signatures miss
it.  Documents are therefore partitioned by size: one with ``n`` shingles gets about ``n`` hash
buckets, and its signature is the smallest hash in each bucket.  A shingle that an item shares with
a document then survives in the signature at a rate that does not fall with the document's length.
Any common signature value makes a candidate, and the exact share of the item's shingles decides.

An item of fewer words than a shingle is one shingle of its own length, and documents are searched
for runs of that many words.

Buckets are prefixes of the hash.  So a hash that is the smallest of its bucket stays so in any
finer division, and one number per item hash tells from which size on it belongs to the signature.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwell.llm.storage import written
from syncwell.llm.text import let, shingles, window_hashes, words

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Probability with which the signatures may miss an item at the least containment.
MISS = 1e-6


def extra_bits(smallest_item: int, min_containment: float = MIN_CONTAINMENT) -> int:
    """How much finer than one bucket per shingle the division must be, so that an item of
    ``smallest_item`` shingles is missed with a probability of at most ``MISS``.

    With ``x`` other shingles per bucket a shared shingle is hidden with a probability below x/2."""
    shared = max(1, math.ceil(min_containment * smallest_item))
    return max(0, math.ceil(-math.log2(2 * MISS ** (1 / shared))))


def _normal(text: Column) -> Column:
    return words(F.lower(text))


def document_signature(hashes: Column, finer: int) -> Column:
    """Struct (bits, values): the bucket division for a list of hashes and the least hash per bucket."""
    bits = F.least(F.lit(63), F.greatest(F.lit(1), F.ceil(F.log2(F.size(hashes) + F.lit(1))).cast("int") + finer))

    def least(s: Column) -> Column:
        return let(64 - bits, lambda shift: F.filter(s, lambda x, i: (i == 0) | (
            _bucket(x, shift) != _bucket(F.get(s, i - 1), shift))))

    return F.struct(bits.alias("bits"), let(F.sort_array(hashes), least).alias("values"))


def _bucket(value: Column, shift: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, shift)


def item_signature(hashes: Column) -> Column:
    """Structs (value, from_bits): an item's hashes and the coarsest division in which each is the
    least of its bucket."""
    def ranked(s: Column) -> Column:
        same = lambda x, i: 65 - F.length(F.bin(x.bitwiseXOR(F.get(s, i - 1))))
        return F.transform(s, lambda x, i: F.struct(
            x.alias("value"), F.when(i == 0, 0).otherwise(same(x, i)).alias("from_bits")))

    return let(F.sort_array(hashes), ranked)


def _find(texts: DataFrame, items: DataFrame, size: int, min_containment: float) -> DataFrame:
    """Pairs for items (item, words) that have shingles of ``size`` words, in documents (key, text)."""
    known = written(items.select("item", shingles(F.col("words"), size).alias("wanted")).dropDuplicates(), "item-shingle-sets")
    smallest = known.agg(F.min(F.size("wanted"))).first()[0] or 1
    finer = extra_bits(smallest, min_containment)
    signatures = written(
        known.select("item", F.explode_outer(item_signature(F.flatten(F.transform(
            "wanted", lambda s: window_hashes(F.split(s, " "), size))))).alias("s")).select("item", "s.*"), "item-signatures")
    probes = (
        texts.select("key", let(_normal(F.col("text")), lambda w: let(
            window_hashes(w, size), lambda h: document_signature(h, finer))).alias("s"))
        .select("key", F.col("s.bits").alias("bits"), F.explode_outer("s.values").alias("value")))
    candidates = written(
        probes.join(signatures, "value").where(F.col("bits") >= F.col("from_bits")).select("key", "item").distinct(),
        "contained-candidates")
    wanted = written(known.select("item", F.size("wanted").cast("long").alias("n_shingles"),
                                  F.explode_outer("wanted").alias("shingle")), "item-shingles")
    own = (
        texts.join(candidates.select("key").distinct(), "key", "left_semi")
        .select("key", F.explode_outer(shingles(_normal(F.col("text")), size)).alias("shingle")))
    return (
        own.join(wanted, "shingle").groupBy("key", "item", "n_shingles")
        .agg(F.count_distinct("shingle").alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= min_containment))


def find_contained(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text",
                   min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item of which it holds ``min_containment`` of the distinct
    five-word shingles or more: key, item_key, n_shingles (of the item), n_shared and containment.

    An item of one to four words is found where all its words follow each other.  Letter case is
    ignored.  Texts that are null or have no words match nothing; repeated rows give no further pairs."""
    split = items.select(F.col(item_key).alias("item"), _normal(F.col(item_text)).alias("words"))
    known = written(
        split.where(F.size("words") > 0)
        .withColumn("size", F.least(F.size("words"), F.lit(SHINGLE_WORDS))).dropDuplicates(), "items")
    # One search for each length of shingles, of which there are five at most.
    sizes = [r.size for r in known.select("size").distinct().orderBy("size").collect()] or [SHINGLE_WORDS]
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = [_find(texts, known.where(F.col("size") == size), size, min_containment) for size in sizes]
    return reduce(DataFrame.union, found).withColumnsRenamed({"key": key, "item": item_key})


def remove_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold an item of ``items``.  Rows with a null key stay.

    An item of one common word takes out every document with that word, so leave such items out of ``items``."""
    found = written(find_contained(docs, items, key, text).select(F.col(key).alias("_found")).distinct(), "contaminated")
    return docs.join(found, docs[key] == found["_found"], "left_anti")
