"""Join of documents whose word n-grams are almost equal, by PartEnum signatures.

Two sets of n-grams with a high Jaccard similarity have similar sizes and few elements in only one of
them.  So sets are taken in bands of size, and each band has a largest number k of differing elements.
The hashes of all n-grams are cut into parts, so many that at least three hold no more than d differences,
and every part into three pieces, of which 3 - d must then be equal.  A signature is the hash of such a
choice of pieces: two of three for small sets and one of three for large ones, which have more parts.
Every set leaves out its emptiest part, as nearly empty pieces are equal in many sets; two sets then still
have one of the three parts in common.  Similar sets always share a signature: no link depends on chance.

1. Equal sets are one node from here on.  Every signature links its nodes to the smallest of them, its
   hub, which gives a number of candidates that grows with the nodes and not with their pairs.
2. Candidates are confirmed on the full sets.  Most near copies are connected by this.
3. Nodes that share a signature but are not connected yet are compared directly.  Their groups are cut
   into blocks of bounded size, and each pair of blocks is a piece of work of its own.  Blocks of one
   connected group are not compared with each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwell.llm.components import components
from syncwell.llm.hashing import mix, shingle_sets
from syncwell.llm.storage import written

SHINGLE_WORDS = 3
MIN_PERCENT = 90
# What a block may weigh: its n-grams, and 500 more for every document.
BLOCK_WEIGHT = 1_000_000
DOCUMENT_WEIGHT = 500
PIECES = 3
# Sets up to this size take signatures of two pieces.
SMALL_SET = 200
# Counters per set that bound the size of an intersection.
COUNTERS = 64


def size_bands(n: int, min_percent: int) -> list[tuple[int, int]]:
    """Band of a set with ``n`` elements, and the next one if it can hold similar sets, each with its
    highest size and number of differences.  A band where only equal sets are similar is left out."""
    low = 1
    while True:
        high = max(low, low * 10_000 // min_percent**2)
        if n <= high:
            break
        low = high + 1
    bands = [high]
    if 100 * n >= min_percent * (high + 1):
        bands.append(max(high + 1, (high + 1) * 10_000 // min_percent**2))
    differences = [(b, 2 * b * (100 - min_percent) // (100 + min_percent)) for b in bands]
    return [(b, k) for b, k in differences if k]


def signatures(hashes: np.ndarray, min_percent: int = MIN_PERCENT) -> np.ndarray:
    """Signatures of a non-empty sorted set of 64-bit hashes; similar but different sets share one."""
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64))
    out = [np.zeros(0, dtype=np.uint64)]
    for band, differences in size_bands(len(hashes), min_percent):
        allowed = 1 if band <= SMALL_SET else 2
        parts = differences // (allowed + 1) + 3
        piece = ((hashes >> np.uint64(32)) * np.uint64(PIECES * parts)) >> np.uint64(32)
        at = np.searchsorted(piece, np.arange(PIECES * parts + 1, dtype=np.uint64))
        chosen = np.array(list(combinations(range(PIECES), PIECES - allowed)))
        filled = np.diff(at).reshape(parts, PIECES)[:, chosen].sum(axis=2).min(axis=1)
        values = np.diff(sums[at]).reshape(parts, PIECES)[:, chosen].sum(axis=2)
        place = mix(np.arange(values.size, dtype=np.uint64) + np.uint64(band << 32)).reshape(values.shape)
        out.append(np.delete(mix(values + place), filled.argmin(), axis=0).ravel())
    return np.concatenate(out)


def set_number(hashes: np.ndarray) -> int:
    """64-bit number that stands for a whole set."""
    return int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def _sketch(size: int, min_percent: int):
    schema = pa.schema([("key", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("signatures", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            # Few rows at a time, as long texts have many signatures.
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                rows = [(set_number(s), len(s), signatures(s, min_percent).view(np.int64)) if len(s) else (None, 0, None)
                        for s in shingle_sets(part.column(1), size)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c, t) for c, t in zip(zip(*rows), schema.types[1:])]], schema=schema)

    return run


def _is_similar(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * common >= min_percent * (len(a) + len(b) - common)


def links_in(sets: list[np.ndarray], groups: list[int], sides: list[int], min_percent: int):
    """Pairs of positions with similar sets that connect different groups.

    Sets of side 0 are compared with those of side 1, and sets of side 2 with each other.  Pairs whose
    groups are known to be connected are left out."""
    sizes, group, side = np.array([len(s) for s in sets]), np.unique(groups, return_inverse=True)[1], np.array(sides)
    counters = np.array([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=COUNTERS) for s in sets], dtype=np.int32)
    for i in range(1, len(sets)):
        open_ = np.flatnonzero((group[:i] != group[i]) & ((side[:i] != side[i]) | (side[i] == 2))
                               & (100 * np.minimum(sizes[:i], sizes[i]) >= min_percent * np.maximum(sizes[:i], sizes[i])))
        # The intersection has at most the smaller count of each counter.
        most = np.minimum(counters[open_], counters[i]).sum(axis=1)
        for j in open_[100 * most >= min_percent * (sizes[open_] + sizes[i] - most)]:
            if group[i] != group[j] and _is_similar(sets[i], sets[j], min_percent):
                group[group == group[j]] = group[i]
                yield i, int(j)


def _compare(size: int, min_percent: int):
    def run(batches):
        piece, rows = None, []

        def found():
            pairs = links_in(*zip(*[r[1:] for r in rows]), min_percent) if len(rows) > 1 else ()
            nodes = [(rows[i][0], rows[j][0]) for i, j in pairs]
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in nodes], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("cluster", "i", "j", "node", "component", "side")]
            for *at, node, group, side, s in zip(*columns, shingle_sets(batch.column("text"), size)):
                if at != piece:
                    yield found()
                    piece, rows = at, []
                # A repeated key can bring another text along.
                if len(s) and set_number(s) == node:
                    rows.append((node, s, group, side))
        yield found()

    return run


def _confirmed(work: DataFrame, texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Links (a, b) within the pieces (cluster, i, j) of ``work``, whose rows are nodes with a side."""
    rows = (work.join(texts, "node").select("cluster", "i", "j", "node", "component", "side", "text")
            .repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j"))
    return written(rows.mapInArrow(_compare(size, min_percent), "a long, b long"), "links")


def _blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_WEIGHT).cast("int")


def _part(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks).cast("long")


def _stars(candidates: DataFrame, weights: DataFrame) -> DataFrame:
    """Work that compares every node with its hubs; the nodes of a hub are dealt to blocks."""
    blocks = (candidates.join(weights, "node").groupBy("hub").agg(_blocks(F.sum("weight")).alias("blocks")))
    members = candidates.join(blocks, "hub").select(
        F.col("hub").alias("cluster"), _part(F.col("blocks")).alias("i"), "node", F.lit(1).alias("side"))
    hubs = blocks.select(F.col("hub").alias("cluster"), F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("i"),
                         F.col("hub").alias("node"), F.lit(0).alias("side"))
    return members.union(hubs).select("cluster", "i", F.lit(0).cast("long").alias("j"), "node", F.col("node").alias("component"), "side")


def _remaining(members: DataFrame) -> DataFrame:
    """Work that compares the nodes of each cluster across its components.

    ``members`` has cluster, component, node and weight.  A heavy component has blocks of its own; light
    ones share blocks."""
    weights = members.groupBy("cluster", "component").agg(F.sum("weight").alias("weight"))
    weights = written(weights.withColumn("heavy", F.col("weight") > BLOCK_WEIGHT), "component-weights")
    light = weights.where("not heavy").groupBy("cluster").agg(_blocks(F.sum("weight")).alias("shared"))
    placed = written(
        members.drop("weight").join(weights, ["cluster", "component"]).join(light, "cluster", "left")
        .withColumn("home", F.when(F.col("heavy"), F.col("component")))
        .withColumn("block", F.when(F.col("heavy"), F.xxhash64("home", _part(_blocks(F.col("weight")))))
                    .otherwise(F.pmod(F.xxhash64("component"), F.col("shared"))))
        .select("cluster", "component", "node", "home", "block"), "placed-nodes")
    blocks = placed.select("cluster", "home", "block").distinct()
    pieces = written(
        blocks.withColumnsRenamed({"home": "home_i", "block": "i"}).join(
            blocks.withColumnsRenamed({"home": "home_j", "block": "j"}), "cluster")
        .where("i <= j and (home_i is null or home_j is null or home_i <> home_j)").select("cluster", "i", "j"), "pieces")
    columns = ["cluster", "i", "j", "node", "component", "side"]
    first = placed.join(pieces.withColumn("block", F.col("i")), ["cluster", "block"]).withColumn(
        "side", F.when(F.col("i") == F.col("j"), 2).otherwise(0))
    second = placed.join(pieces.where("i <> j").withColumn("block", F.col("j")), ["cluster", "block"]).withColumn("side", F.lit(1))
    return first.select(*columns).union(second.select(*columns))


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                 min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``docs``: key, n_shingles, component_id (smallest key that is reachable over links).

    Linked are documents whose sets of ``shingle_words``-word n-grams, A-Z in lower case, have a Jaccard
    similarity of ``min_percent`` or more.  The key is an integer.  A text with fewer words has one n-gram,
    all its words.  Null texts and texts without words have none and are linked with nothing.  Rows with a
    null key keep a null component, unless their text is linked with that of another key.  Rows with the
    same key are linked only if their texts are.  Other columns are ignored."""
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketches = written(texts.mapInArrow(
        _sketch(shingle_words, min_percent), "key long, node long, n long, signatures array<long>"), "signatures")
    nodes = written(sketches.where("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), (F.first("n") + DOCUMENT_WEIGHT).alias("weight")), "nodes")

    rows = sketches.select("node", F.explode("signatures").alias("signature"))
    shared = written(rows.groupBy("signature").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                     .where("hub <> last").select("signature", "hub"), "shared-signatures")
    # Both of these tables grow with the corpus, so the joins are shuffled ones at every size.
    candidates = written(rows.join(shared.hint("merge"), "signature").where("node <> hub").select("hub", "node").distinct(), "candidates")
    involved = candidates.select("node").union(candidates.select("hub")).distinct()
    involved = written(involved.join(nodes, "node").select("node", "key", "weight"), "involved-nodes")
    texts = written(involved.select("node", "key").hint("merge").join(texts, "key").select("node", "text"), "involved-texts")

    links = _confirmed(_stars(candidates, involved.select("node", "weight")), texts, shingle_words, min_percent)
    linked = written(components(links), "first-components")
    members = written(involved.join(linked, "node", "left").select(
        "node", "weight", F.coalesce("component", "node").alias("component")), "members")
    ends = members.select("node", "component")
    open_ = (candidates.join(ends.withColumnsRenamed({"component": "a"}), "node")
             .join(ends.withColumnsRenamed({"node": "hub", "component": "b"}), "hub").where("a <> b").select("a", "b").distinct())
    clusters = components(written(open_, "open-candidates")).select(F.col("node").alias("component"), F.col("component").alias("cluster"))
    rest = written(members.join(clusters, "component"), "open-members")
    more = _confirmed(_remaining(rest), texts, shingle_words, min_percent)

    joined = written(components(links.union(more)), "all-components")
    least = nodes.join(joined, "node", "left").where("copies > 1 or component is not null").select(
        "node", "key", F.coalesce("component", "node").alias("component"))
    ids = least.groupBy("component").agg(F.min("key").alias("component_id"))
    named = written(least.join(ids, "component").select("node", "component_id"), "named-nodes")
    return sketches.select("key", "node", "n").join(named, "node", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
