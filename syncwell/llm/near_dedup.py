"""Near-duplicate documents by HyperMinHash signatures with exact verification.

1. Each text becomes a set of word-shingle hashes.  Equal sets are one node from here on.
2. A signature has 100 registers.  Each keeps the smallest hash of the set under its own hash
   function, compressed to the number of leading zeros and ten mantissa bits: 16 bits.
3. Four registers make a band.  Sets that share a band belong to one cluster of candidates.  Two sets
   with a similarity of 0.8 share none of the 25 bands with a probability of about 2 in a million.
4. Inside a cluster, pairs whose estimated similarity (corrected for chance collisions of compressed
   registers) is far too low are skipped; all others are confirmed on the full sets.  Pairs that
   are already connected need no test.  Clusters above a size are cut into blocks, and each pair of
   blocks is a piece of work of its own, so no task holds a whole large cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwell.llm.components import components
from syncwell.llm.hashing import _odd, mix, shingle_sets
from syncwell.llm.storage import written

SHINGLE_WORDS = 5
MIN_PERCENT = 80
REGISTERS, BAND = 100, 4
MANTISSA_BITS = 10
# Pairs are verified if their estimate is within five standard errors of the limit.
SLACK = 5 * 0.04
# Shingles that one block of a cluster holds, about 16 MB of hashes.
BLOCK_SHINGLES = 2_000_000

_MULTIPLIERS = _odd(REGISTERS)
_BAND_SEEDS = _odd(REGISTERS // BAND)


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set of 64-bit hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(hashes), 4096):
        np.minimum(least, (_MULTIPLIERS[:, None] * hashes[None, i:i + 4096]).min(axis=1), out=least)
    # A float's exponent and first mantissa bits are the leading-zero count and what follows it.
    code = (np.maximum(least, 1).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)).astype(np.int64)
    return np.minimum(code - (1023 << MANTISSA_BITS), 0xFFFF).astype(np.uint16)


def chance_collision(n: float, m: np.ndarray) -> np.ndarray:
    """Probability that a register of two disjoint sets with n and m elements is equal by chance."""
    z = np.arange(64)[:, None]
    total = n + np.atleast_1d(m)[None, :].astype(np.float64)
    inside = np.exp(-total * 2.0 ** -(z + 1)) - np.exp(-total * 2.0 ** -z)
    return (n * (total - n) / total * inside * 2.0 ** -(z + 1 + MANTISSA_BITS)).sum(axis=0)


def set_number(hashes: np.ndarray) -> int:
    """64-bit number of a set, the same for equal sets only."""
    whole = mix((hashes * _BAND_SEEDS[0]).sum(keepdims=True) + mix(hashes).sum(keepdims=True) * _BAND_SEEDS[1])
    return int(whole.view(np.int64)[0])


def _sketch(size: int):
    schema = pa.schema([("key", pa.int64()), ("node", pa.int64()), ("n_shingles", pa.int64()),
                        ("registers", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            keys, rows = batch.column(0).to_pylist(), []
            for key, s in zip(keys, shingle_sets(batch.column(1), size)):
                if len(s) == 0:
                    rows.append((key, None, 0, None, None))
                    continue
                r = registers(s)
                bands = mix(r.view(np.uint64) * _BAND_SEEDS + _BAND_SEEDS)
                rows.append((key, set_number(s), len(s), r.tobytes(), bands.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)] if rows else
                [pa.array([], t) for t in schema.types], schema=schema)

    return run


def link_group(sets: list[np.ndarray], signatures: np.ndarray, min_percent: int):
    """Pairs of positions whose sets are similar enough, without pairs that earlier ones connect."""
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sizes = np.array([len(s) for s in sets])
    for i in range(1, len(sets)):
        equal = (signatures[:i] == signatures[i]).mean(axis=1)
        near = np.flatnonzero((equal >= min_percent / 100 - SLACK)
                              & (100 * np.minimum(sizes[:i], sizes[i]) >= min_percent * np.maximum(sizes[:i], sizes[i])))
        if len(near) == 0:
            continue
        chance = chance_collision(sizes[i], sizes[near])
        estimate = (equal[near] - chance) / (1 - chance)
        for j in near[np.argsort(-estimate, kind="stable")][: int((estimate >= min_percent / 100 - SLACK).sum())]:
            if root(i) == root(j):
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= min_percent * (sizes[i] + sizes[j] - common):
                parent[root(i)] = root(j)
                yield i, int(j)


def _link(size: int, min_percent: int):
    def run(batches):
        group, nodes, sets, signatures = None, [], [], []

        def found():
            pairs = list(link_group(sets, np.array(signatures), min_percent)) if len(nodes) > 1 else []
            return pa.RecordBatch.from_arrays([
                pa.array([nodes[i] for i, _ in pairs], pa.int64()), pa.array([nodes[j] for _, j in pairs], pa.int64())],
                ["a", "b"])

        for batch in batches:
            groups = zip(*[batch.column(c).to_pylist() for c in ("cluster", "i", "j")])
            rows = zip(groups, batch.column("node").to_pylist(), batch.column("registers").to_pylist(),
                       shingle_sets(batch.column("text"), size))
            for key, node, signature, s in rows:
                if key != group:
                    yield found()
                    group, nodes, sets, signatures = key, [], [], []
                if len(s) == 0 or set_number(s) != node:
                    continue  # another text under a repeated key
                nodes.append(node)
                sets.append(s)
                signatures.append(np.frombuffer(signature, dtype=np.uint16))
        yield found()

    return run


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                  min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``docs``: key, n_shingles, component_id (smallest key among the documents that are
    reachable over links) and kept (the row's key is that smallest one).

    Linked are documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of
    ``min_percent`` or more.  The key is an integer.  Texts that are null, empty or without words
    have no shingles, are linked with nothing and kept.  Rows with the same key are one document:
    they stay or go together if their texts are equal.  Other columns are ignored."""
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketches = written(texts.mapInArrow(
        _sketch(shingle_words), "key long, node long, n_shingles long, registers binary, bands array<long>"), "sketches")
    nodes = written(
        sketches.where("node is not null").groupBy("node").agg(
            F.min("key").alias("key"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"),
            F.first("registers").alias("registers"), F.first("bands").alias("bands")), "nodes")

    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = written(bands.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("other"))
                     .where("hub != other").select("band", "hub"), "shared-bands")
    clusters = written(components(bands.join(shared, "band").select("node", "hub")), "clusters")

    firsts = written(nodes.join(clusters, "node").select("node", "component", "key", "n", "registers"), "cluster-members")
    sizes = firsts.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = firsts.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pieces = (
        members.select("key", "node", "registers", F.col("component").alias("cluster"), "block",
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("key", "node", "registers", "cluster", F.least("block", "other").alias("i"),
                F.greatest("block", "other").alias("j")))
    work = (pieces.join(texts, "key")
            .repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j"))
    links = written(work.mapInArrow(_link(shingle_words, min_percent), "a long, b long"), "links")

    joined = components(links)
    smallest = (
        nodes.select("node", "copies", F.col("key").alias("least")).join(joined, "node", "left")
        .where("copies > 1 or component is not null").withColumn("component", F.coalesce("component", "node")))
    smallest = written(smallest, "linked-nodes")
    ids = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    named = written(smallest.join(ids, "component").select("node", "component_id"), "components")
    return (
        sketches.select("key", "node", "n_shingles").join(named, "node", "left")
        .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest key."""
    dropped = written(group_similar(docs, key, text).where(~F.col("kept")).select(F.col(key).alias("_dropped")).distinct(),
                      "near-duplicates")
    # Near duplicates grow with the corpus, so the join is a shuffled one at every size.
    return docs.join(dropped.hint("merge"), docs[key] == dropped["_dropped"], "left_anti")
