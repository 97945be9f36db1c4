"""Removal of byte passages that occur more than once anywhere in the corpus.

1. Every window of ``length`` bytes is known by the least hash among its 64-byte pieces, its anchor.
   Equal windows have equal anchors.  Neighbouring windows with one anchor form a segment.
2. Segments are counted by anchor and content, which reduces copies before the shuffle.  Anchors
   found only once cannot belong to a repeated window and are left out.
3. The segments of one anchor meet in one task, once per content.  Their suffixes are put in order by
   induced sorting, and neighbours in that order with a common prefix of ``length`` bytes are repeated.
   An anchor inside a passage that very many texts share has a segment of its own content for each of
   them.  The windows of such an anchor are dealt out by their hashes and counted instead.
4. The repeated windows of every document are merged, and the bytes that they cover are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncwell.llm.hashing import chunks, mix, prefix_sums, range_hashes, text_buffers
from syncwell.llm.storage import written
from syncwell.llm.suffix_sort import suffix_order

LENGTH = 400
PIECE = 64
# Text bytes that are sorted together, unless the segments of one anchor have more.
SORTED_BYTES = 4_000_000
# Different segments of one anchor that are sorted in one task; the windows of more are counted by hash.
SORTED_SEGMENTS = 1000


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every run of ``size`` values."""
    n = len(values)
    blocks = np.full(-(-n // size) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, size)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - size + 1], forward[size - 1:n])


def segments(data: np.ndarray, offsets: np.ndarray, length: int):
    """Arrays (text, start, windows, anchor, content, twice) of the segments of neighbouring texts.

    ``twice`` marks segments in which an anchor may stand twice, so that windows can repeat inside."""
    n, piece = len(data), min(PIECE, length)
    if n < length:
        return None
    sums = prefix_sums(data)
    at = np.arange(n - piece + 1)
    pieces, span = range_hashes(sums, at, at + piece), length - piece + 1
    least = sliding_least(pieces, span)
    inside = np.zeros(len(least) + 1, dtype=np.int8)
    first, last = offsets[:-1], offsets[1:] - length + 1
    for b, e in zip(first[last > first], last[last > first]):
        inside[b:e] = 1
    inside = inside[:-1].astype(bool)
    begin = inside.copy()
    begin[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    begin[first[first < len(begin)]] |= inside[first[first < len(begin)]]
    starts = np.flatnonzero(begin)
    if len(starts) == 0:
        return None
    text = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], n), last[text])
    twins = np.searchsorted(_twins(pieces, least, span), np.stack([starts, ends + span - 1]))
    return (text, starts - offsets[text], ends - starts, least[starts], range_hashes(sums, starts, ends + length - 1),
            twins[1] > twins[0])


def _twins(pieces: np.ndarray, least: np.ndarray, span: int) -> np.ndarray:
    """Positions of pieces that are the least of some window and have an equal one close by."""
    edge = np.full(span - 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    anchors = np.flatnonzero(pieces == ~sliding_least(np.concatenate([edge, ~least, edge]), span))
    order = anchors[np.argsort(pieces[anchors], kind="stable")]
    close = (pieces[order[1:]] == pieces[order[:-1]]) & (order[1:] - order[:-1] < 2 * span)
    return np.unique(np.concatenate([order[1:][close], order[:-1][close]]))


def _cut(length: int):
    def run(batches):
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for first, last in chunks(offsets):
                found = segments(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], length)
                if found:
                    text, start, windows, anchor, content, twice = found
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(text + first)), pa.array(start), pa.array(windows),
                        pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                        pa.array(twice.astype(np.int64))], ["key", "start", "windows", "anchor", "content", "twice"])

    return run


def _pick(length: int):
    """Cuts the wanted segments out of texts: their bytes, or hashes of all their windows if ``many``."""
    columns = ["anchor", "content", "copies"]
    schema = pa.schema([(c, pa.int64()) for c in columns]
                       + [("bytes", pa.binary()), ("at", pa.int64()), ("window", pa.int64())])

    def rows(wanted, n, **others):
        named = {c: np.repeat(np.array([w[c] for w in wanted], dtype=np.int64), n) for c in columns} | others
        size = len(named["anchor"])
        return pa.RecordBatch.from_arrays(
            [pa.array(named[f.name], f.type) if f.name in named else pa.nulls(size, f.type) for f in schema], schema=schema)

    def run(batches):
        for batch in batches:
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                text = (text or "").encode()
                part = lambda w: text[w["start"]:w["start"] + w["windows"] + length - 1]
                few = [w for w in wanted if not w["many"]]
                yield rows(few, 1, bytes=[part(w) for w in few])
                for w in wanted:
                    if w["many"]:
                        at = np.arange(w["windows"])
                        hashes = range_hashes(prefix_sums(np.frombuffer(part(w), dtype=np.uint8)), at, at + length)
                        yield rows([w], w["windows"], at=at, window=hashes.view(np.int64))

    return run


def _counted(windows: DataFrame) -> DataFrame:
    """Runs (anchor, content, first, last) of neighbouring ``windows`` whose hash occurs more than once
    with their anchor.  Equal windows have equal anchors, so different ones need two equal hashes to be mixed up."""
    several = written(windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1")
                      .select("anchor", "window"), "frequent-windows")
    # One segment's windows, in order: within a run, the position grows as fast as the row number.
    place = F.row_number().over(Window.partitionBy("anchor", "content").orderBy("at"))
    return (windows.join(several, ["anchor", "window"], "left_semi").select("anchor", "content", "at", (F.col("at") - place).alias("run"))
            .groupBy("anchor", "content", "run").agg(F.min("at").alias("first"), (F.max("at") + 1).alias("last"))
            .select("anchor", "content", "first", "last"))


def repeated_windows(parts: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each part, whether the window at each of its first positions occurs elsewhere too."""
    text = np.frombuffer(b"".join(parts), dtype=np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    whole = np.zeros(len(text), dtype=bool)
    several = np.zeros(len(text), dtype=bool)
    for end, part, n in zip(ends, parts, copies):
        whole[end - len(part):end - length + 1] = True
        several[end - len(part):end - length + 1] = n > 1
    sums = prefix_sums(text)
    order = suffix_order(text, length, sums)
    order = order[whole[order]]
    prefix = range_hashes(sums, order, order + length)
    same = prefix[1:] == prefix[:-1]
    several[order[1:][same]] = True
    several[order[:-1][same]] = True
    return [several[end - len(part):end - length + 1] for end, part in zip(ends, parts)]


def _compare(length: int):
    def run(batches):
        rows, size, anchor = [], 0, None

        def found():
            out = []
            if rows:
                flags = repeated_windows([r[3] for r in rows], np.array([r[2] for r in rows]), length)
                for (a, c, _, _), flag in zip(rows, flags):
                    edges = np.flatnonzero(np.diff(flag.astype(np.int8), prepend=0, append=0)).tolist()
                    out += [(a, c, b, e) for b, e in zip(edges[::2], edges[1::2])]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], pa.int64()) for i in range(4)], ["anchor", "content", "first", "last"])

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if size >= SORTED_BYTES and row[0] != anchor:
                    yield found()
                    rows, size = [], 0
                anchor = row[0]
                rows.append(row)
                size += len(row[3])
        yield found()

    return run


def _remove(length: int, kind: pa.DataType):
    schema = pa.schema([("key", kind), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept", pa.binary())])

    def run(batches):
        for batch in batches:
            rows = []
            for key, text, spans in zip(*[c.to_pylist() for c in batch.columns]):
                text, kept, at, removed, runs = (text or "").encode(), [], 0, 0, 0
                for s in sorted((s["b"], s["e"]) for s in spans or ()):
                    b, e = s[0], s[1] + length - 1
                    if b > at or not runs:
                        kept.append(text[at:b])
                        runs, removed, at = runs + 1, removed + e - b, e
                    elif e > at:
                        removed, at = removed + e - at, e
                kept.append(text[at:])
                rows.append((key, len(text), removed, runs, b"".join(kept)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    return run


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: key, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the other bytes).

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere else in the
    corpus, the same document included.  Null texts are empty, and texts under ``length`` bytes stay
    whole.  The integer key must be unique; other columns are ignored.  A row without a key keeps its text,
    and other documents still lose what they copy from each other."""
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    cut = written(texts.mapInArrow(_cut(length), "key long, start long, windows long, anchor long, content long, twice long"),
                  "segments")
    contents = cut.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.max("twice").alias("twice"),
        F.min(F.when(F.col("key").isNotNull(), F.struct("key", "start", "windows"))).alias("at"))
    contents = written(contents, "segment-contents")
    shared = written(
        contents.groupBy("anchor").agg(F.sum(F.col("copies") + F.col("twice")).alias("n"), F.count("*").alias("contents"))
        .where("n > 1").select("anchor", (F.col("contents") > SORTED_SEGMENTS).alias("many")), "shared-anchors")
    wanted = (
        contents.join(shared, "anchor").groupBy(F.col("at.key").alias("key"))
        .agg(F.collect_list(F.struct("at.start", "at.windows", "anchor", "content", "copies", "many")).alias("wanted")))
    parts = written(texts.join(wanted.hint("merge"), "key").select("text", "wanted").mapInArrow(
        _pick(length), "anchor long, content long, copies long, bytes binary, at long, window long"), "segment-parts")
    sorted_parts = (
        parts.where("window is null").select("anchor", "content", "copies", "bytes")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compare(length), "anchor long, content long, first long, last long"))
    counted = _counted(parts.where("window is not null").select("anchor", "content", "copies", "at", "window"))
    repeated = written(sorted_parts.union(counted), "repeated-windows")
    spans = (
        cut.join(repeated, ["anchor", "content"]).groupBy("key")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("b"), (F.col("start") + F.col("last")).alias("e")))
             .alias("spans")))
    return (texts.join(spans.hint("merge"), "key", "left").select("key", "text", "spans")
            .mapInArrow(_remove(length, pa.int64()), "key long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("key", key))
