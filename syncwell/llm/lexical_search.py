"""The best-matching documents of every query, by exact ranked search over all documents.

Each task reads its documents in batches and turns a batch into postings: per query term, the documents
that hold it and how often.  Queries are answered term at a time, rarest term first.  A document gets an
accumulator when one of the terms processed so far occurs in it.  Once the bounds of the remaining terms
together cannot lift a new document to the k-th best partial score, no accumulator is added any more.
The remaining terms then only update those that can still reach that score, so the scores of the
survivors are exact.

The k-th best score found in earlier batches of a task holds for later ones too.  A query whose terms
cannot reach it in a batch is skipped there.  Tasks return k documents per query, and a window ranks
these.  Queries travel to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncwell.llm.hashing import LOWER, chunks, prefix_sums, range_hashes, text_buffers
from syncwell.llm.storage import written

# Bytes of query text that are sent to the tasks at a time.
BLOCK_BYTES = 4 << 20
NO_KEY = np.iinfo(np.int64).min

# ASCII letters and digits, and every byte of other characters, belong to terms.
_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass
class Postings:
    """Occurrences of terms in a batch of texts, ordered by term and text."""

    first: int          # position of the batch's first text in its column
    sizes: np.ndarray   # terms of each text, with repeats
    term: np.ndarray    # per posting: hash of the term, or its position among the wanted ones
    text: np.ndarray
    count: np.ndarray


def postings(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[Postings]:
    """Postings of the texts of a column, about 2 MB of text at a time; only of ``wanted`` sorted term
    hashes if these are given.  Terms are told apart by 64-bit hashes."""
    data, offsets = text_buffers(texts)
    for first, last in chunks(offsets):
        part, at = LOWER[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first]
        filled = np.zeros(len(part) + 2, dtype=bool)
        filled[1:-1] = _TERM[part]
        cut = np.zeros(len(part) + 1, dtype=bool)
        cut[at] = True
        begins = np.flatnonzero(filled[1:-1] & (~filled[:-2] | cut[:-1]))
        ends = np.flatnonzero(filled[1:-1] & (~filled[2:] | cut[1:])) + 1
        hashes = range_hashes(prefix_sums(part), begins, ends)
        ranges = np.searchsorted(begins, at)
        text = np.repeat(np.arange(last - first), np.diff(ranges))
        if wanted is None:
            terms, position = np.unique(hashes, return_inverse=True)
        else:
            terms, position = np.arange(len(wanted)), np.searchsorted(wanted, hashes)
            known = np.append(wanted, np.uint64(0))[position] == hashes
            known &= position < len(wanted)
            text, position = text[known], position[known]
        pair, count = np.unique(position * (last - first) + text, return_counts=True)
        yield Postings(first, np.diff(ranges), terms[pair // (last - first)], pair % (last - first), count)


@dataclass
class Block:
    """Queries with their terms: the terms of query i are at ``starts[i]:starts[i + 1]``."""

    keys: list
    starts: np.ndarray
    terms: np.ndarray    # positions in ``wanted``
    repeats: np.ndarray
    wanted: np.ndarray   # sorted hashes of all terms of the block

    @staticmethod
    def of(keys: list, texts: list[str]) -> Block:
        parts = list(postings(pa.array(texts, pa.large_string())))
        query = np.concatenate([p.first + p.text for p in parts])
        order = np.argsort(query, kind="stable")
        wanted, terms = np.unique(np.concatenate([p.term for p in parts]), return_inverse=True)
        return Block(keys, np.searchsorted(query[order], np.arange(len(keys) + 1)), terms[order],
                     np.concatenate([p.count for p in parts])[order], wanted)


@dataclass
class Statistics:
    """Counts over all documents: those with a term, all terms, and those that hold each wanted term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1)))
                         for df in self.holding], dtype=np.int64)


def _count(block: Block):
    """Per task: rows (term, n) with the number of documents that hold a term; -1 and -2 stand for
    documents with any term and for all terms."""
    def run(batches):
        holding, documents, terms = np.zeros(len(block.wanted), dtype=np.int64), 0, 0
        for batch in batches:
            for p in postings(batch.column(0), block.wanted):
                holding += np.bincount(p.term, minlength=len(holding))
                documents += int((p.sizes > 0).sum())
                terms += int(p.sizes.sum())
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, [-1, -2]), pa.int64()),
                                          pa.array(np.append(holding[found], [documents, terms]), pa.int64())], ["term", "n"])

    return run


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th highest score, 0 if there are fewer."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def best_scores(terms: list[tuple[np.ndarray, np.ndarray]], n_texts: int, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Texts that can be among the ``k`` best of a query, and their exact scores.

    ``terms`` holds per term, rarest first, the texts that contain it (rising) and what it adds to their
    scores.  Texts with a score below ``floor`` or below the k-th best may be left out."""
    left = np.append(np.cumsum([gain.max() for _, gain in terms][::-1])[::-1], 0)
    scores, done, bar = np.zeros(n_texts, dtype=np.int64), 0, floor
    while done < len(terms) and left[done] >= bar:
        texts, gain = terms[done]
        scores[texts] += gain
        done += 1
        bar = max(floor, _kth(scores, k))
    alive = np.flatnonzero((scores > 0) & (scores + left[done] >= bar))
    partial = scores[alive]
    for texts, gain in terms[done:]:
        at = np.minimum(np.searchsorted(texts, alive), len(texts) - 1)
        partial += np.where(texts[at] == alive, gain[at], 0)
    bar = max(floor, _kth(partial, k))
    return alive[partial >= bar], partial[partial >= bar]


def _search(block: Block, stats: Statistics, k: int):
    weights = stats.weights()
    # Terms of each query from the rarest to the most frequent one.
    query = np.repeat(np.arange(len(block.keys)), np.diff(block.starts))
    order = np.lexsort((block.terms, stats.holding[block.terms], query))
    terms, factors = block.terms[order], (block.repeats * weights[block.terms])[order]

    def run(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(block.keys)
        floors = np.zeros(len(block.keys), dtype=np.int64)
        for batch in batches:
            keys = batch.column(1).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            for p in postings(batch.column(0), block.wanted):
                if len(p.term) == 0:
                    continue
                norms = np.array([75 + 25 * int(n) * stats.documents // stats.terms for n in p.sizes])
                gains = 10**9 * p.count // (1000 * p.count + 12 * norms[p.text])
                starts = np.searchsorted(p.term, np.arange(len(block.wanted) + 1))
                highest = np.zeros(len(block.wanted), dtype=np.int64)
                held = np.flatnonzero(np.diff(starts))
                highest[held] = np.maximum.reduceat(gains, starts[held])
                bounds = np.append(0, np.cumsum(factors * highest[terms]))
                bounds = bounds[block.starts[1:]] - bounds[block.starts[:-1]]
                for q in np.flatnonzero((bounds > 0) & (bounds >= floors)):
                    own = slice(block.starts[q], block.starts[q + 1])
                    lists = [(p.text[starts[t]:starts[t + 1]], f * gains[starts[t]:starts[t + 1]])
                             for t, f in zip(terms[own], factors[own]) if highest[t] and f]
                    texts, scores = best_scores(lists, len(p.sizes), k, int(floors[q]))
                    scores, found = np.append(best[q][0], scores), np.append(best[q][1], keys[p.first + texts])
                    top = np.lexsort((found, -scores))[:k]
                    best[q] = scores[top], found[top]
                    floors[q] = scores[top[-1]] if len(top) == k else 0
        found = np.concatenate([b[1] for b in best])
        yield pa.RecordBatch.from_arrays([
            pa.array([key for key, b in zip(block.keys, best) for _ in b[0]], pa.int64()),
            pa.array(found, pa.int64(), mask=found == NO_KEY),
            pa.array(np.concatenate([b[0] for b in best]), pa.int64())], ["item", "key", "score"])

    return run


def _blocks(items: DataFrame) -> Iterator[Block]:
    """The queries in blocks of about ``BLOCK_BYTES``; the driver holds one block at a time."""
    keys, texts, size = [], [], 0
    for row in items.toLocalIterator():
        keys.append(row.item)
        texts.append(row.text)
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield Block.of(keys, texts)
            keys, texts, size = [], [], 0
    if keys:
        yield Block.of(keys, texts)


def find_best(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
              item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for every item: item_key, rank (from 1), key, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  A term's
    weight falls with the number of documents that hold it, and its part of a score grows with its
    occurrences and falls with the document's length.  All scores are integers above 0.  Equal scores are
    ranked by rising key, a null key first.

    Keys are integers.  Every row of ``docs`` is a document of its own, also one with a repeated key.
    Items with equal keys are one item that holds each of their different texts once.  Null and empty
    texts have no terms: such documents are never found, and such items find nothing."""
    queries = written(
        items.groupBy(F.col(item_key).cast("long").alias("item"))
        .agg(F.array_join(F.sort_array(F.collect_set(item_text)), "\n").alias("text")).where("text <> ''"), "queries")
    texts = docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("key"))
    found = [docs.sparkSession.createDataFrame([], "item long, key long, score long")]
    for block in _blocks(queries):
        counted = dict(texts.select("text").mapInArrow(_count(block), "term long, n long")
                       .groupBy("term").agg(F.sum("n")).collect())
        holding = np.array([counted.get(i, 0) for i in range(len(block.wanted))], dtype=np.int64)
        stats = Statistics(counted.get(-1, 0), counted.get(-2, 0), holding)
        found.append(texts.mapInArrow(_search(block, stats, k), "item long, key long, score long"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
    return (
        reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k)
        .select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score"))
