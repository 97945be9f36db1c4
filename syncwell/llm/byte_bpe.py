"""Byte-level BPE encoding and decoding with sentencepiece.

A rank file lists byte strings and their merge ranks.  It is turned into a sentencepiece BPE model
without training: every byte becomes one printable character, every entry a piece, and a piece's
score is its negative rank, so that sentencepiece merges in the order of the ranks.  The model
normalises nothing.  Texts are split by the tokenizer's pattern and each part is encoded on its own.
"""

from __future__ import annotations

import base64
import os
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# Parts of text whose ids a task remembers, and the longest such part.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 64
ROWS_PER_BATCH = 256


def byte_characters() -> list[str]:
    """One character per byte: itself where it is printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


CHARACTERS = byte_characters()
TO_CHARACTERS = dict(enumerate(CHARACTERS))


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file, in the order of their ranks."""
    with open(path, "rb") as lines:
        entries = [line.split() for line in lines if line.strip()]
    ranked = {int(rank): base64.b64decode(token) for token, rank in entries}
    return [ranked[i] for i in range(len(ranked))]


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a number, a 32-bit float or a length-delimited value."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model whose piece ``i`` is ``tokens[i]``; the piece for unknown text is the last."""
    pieces = [_field(1, _field(1, t.decode("latin-1").translate(TO_CHARACTERS).encode()) + _field(2, float(-rank)))
              for rank, t in enumerate(tokens)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(40, len(tokens)) + _field(41, -1 & (1 << 64) - 1)
                     + _field(42, -1 & (1 << 64) - 1))
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + normalizer


class ByteBPE:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, tokens: list[bytes]):
        import regex
        import sentencepiece

        self._tokens = tokens
        self._split = regex.compile(PATTERN).findall
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self._known: dict[str, bytes] = {}

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        mapped = [p.encode().decode("latin-1").translate(TO_CHARACTERS) for p in parts]
        return [np.array(ids, dtype=np.int32).tobytes() for ids in self._model.encode(mapped, num_threads=1)]

    def encode(self, text: str) -> np.ndarray:
        parts = self._split(text)
        known = self._known
        new = [p for p in set(parts) if p not in known]
        once = {}
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set(parts))
            for part, ids in zip(new, self._encode_parts(new)):
                (known if len(part) <= REMEMBERED_LENGTH else once)[part] = ids
        ids = b"".join([known[p] for p in parts] if not once else [known.get(p) or once[p] for p in parts])
        return np.frombuffer(ids, dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None,
           file: str = RANK_FILE) -> DataFrame:
    """Rows (key, ids, decoded): the token ids of each whole text and the bytes they decode to.

    A null text counts as empty and has no ids.  ``folder`` holds the rank file and defaults to the
    environment variable TOKENIZER_DIR; it is read once, on the driver.  Other columns are ignored."""
    tokens = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches):
        bpe = ByteBPE(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                ids = [bpe.encode(t or "") for t in part.column(1).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                    pa.array([bpe.decode(i) for i in ids], pa.binary())], ["key", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, ids array<int>, decoded binary").withColumnRenamed("key", key))


def digests(encoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``encode``: key, n_tokens, and SHA-256 of the ids as text and of the decoded bytes."""
    return encoded.select(
        key, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
