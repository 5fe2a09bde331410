"""Packing of token sequences along a space-filling curve.

Each document's token counts, hashed to a few dimensions, give a point; its
position on a Hilbert curve puts documents with similar words near each other.
Documents are range-sorted by that position and packed in this order, so the
pieces that share a sequence come from neighbours on the curve.

A document's full-length stretches are sequences of their own and are finished
where the document is tokenised.  Only the rest of each document, shorter than
a sequence, is joined with its neighbours', so only those ids are shuffled.
What is left over at the end of a partition is cut into sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetally.llm.staging import staged
from sharetally.llm.vocabulary import SPLIT_PATTERN, read_json_vocabulary

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
DIMENSIONS = 4
BITS = 15  # for each dimension: positions on the curve fit a long
_FULL = 1 << 62  # ids of sequences that one document fills start here, above those of joined ones


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """The byte-level BPE of a ``tokenizers`` file, run by ``tiktoken``: the
    same ids from the same vocabulary, about four times faster.  Strings of
    special tokens are ordinary text."""
    import tiktoken
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=read_json_vocabulary(path),
                             special_tokens={})


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer points of shape ``(n, d)``,
    coordinates below ``2**bits``.

    From the highest bit down, each coordinate's bit says whether to mirror the
    lower bits of the first axis or to swap them with those of that axis; the
    turned coordinates, Gray-decoded and interleaved, are the position."""
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            mirrored = (x[axis] >> bit) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[axis] ^= swap
    key = np.zeros(x.shape[1], np.int64)
    parity = np.zeros_like(key)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            parity ^= (x[axis] >> bit) & 1
            key = key << 1 | parity
    return key


def _directions(size: int) -> np.ndarray:
    """A fixed random direction for each token id."""
    return np.random.default_rng(7).standard_normal((size, DIMENSIONS)).astype(np.float32)


def curve_position(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents from the sums of their tokens' directions.
    The sums are scaled by the length, so a long and a short document with the
    same mix of words lie together."""
    scaled = np.tanh(sums / np.maximum(lengths, 1)[:, None] * 2)
    return hilbert_key(((scaled + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))


_TOKENS = pa.schema([("doc_id", pa.int64()), ("curve", pa.int64()), ("doc_tokens", pa.int64()),
                     ("first_sequence", pa.int64()), ("full", pa.list_(pa.binary())), ("rest", pa.binary())])


def _tokenise(path: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(path)
        directions = _directions(encode.n_vocab)
        next_id = _FULL + (TaskContext.get().partitionId() << 40)
        for batch in batches:
            doc_ids, counts, sequences, full, rests, sums = [], [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.array([*encode.encode_ordinary(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                cut = len(ids) // length * length
                doc_ids.append(doc_id.as_py())
                counts.append(len(ids))
                sequences.append(next_id)
                next_id += cut // length
                full.append([ids[at:at + length].tobytes() for at in range(0, cut, length)])
                rests.append(ids[cut:].tobytes())
                sums.append(directions[ids].sum(axis=0))
            curve = curve_position(np.array(sums).reshape(-1, DIMENSIONS), np.array(counts))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
                (doc_ids, curve, counts, sequences, full, rests), _TOKENS)], schema=_TOKENS)

    return run


_PIECES = pa.schema([(name, pa.int64()) for name in
                     ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
                    + [("ids", pa.binary())])


class _Packer:
    """Fills one sequence after another; ``rows`` collects the pieces."""

    def __init__(self, length: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.open: list[tuple] = []  # pieces of the sequence being filled
        self.filled = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, start: int, ids: bytes, doc_tokens: int) -> None:
        while ids:
            part = ids[:4 * (self.length - self.filled)]
            self.open.append((doc_id, start, part, doc_tokens))
            self.filled += len(part) // 4
            start += len(part) // 4
            ids = ids[len(part):]
            if self.filled == self.length:
                self.close()

    def close(self) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in self.open:
            self.rows.append((doc_id, start, len(ids) // 4, doc_tokens, self.next_id, offset, ids))
            offset += len(ids) // 4
        self.next_id += 1
        self.open, self.filled = [], 0

    def finish(self) -> None:
        """Cut the last, partly filled sequence into powers of two."""
        left, most = self.open, self.length
        self.open, total = [], self.filled
        self.filled = 0
        while total:
            self.length = 1 << (total.bit_length() - 1)
            total -= self.length
            waiting, left = left, []
            for doc_id, start, ids, doc_tokens in waiting:
                room = 0 if left else 4 * (self.length - self.filled)
                part = ids[:room]
                if part:
                    self.open.append((doc_id, start, part, doc_tokens))
                    self.filled += len(part) // 4
                if len(part) < len(ids):
                    left.append((doc_id, start + len(part) // 4, ids[len(part):], doc_tokens))
            self.close()
        self.length = most


def _pack(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, TaskContext.get().partitionId() << 40)

        def emit() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            columns = zip(*rows) if rows else [[]] * len(_PIECES)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)

        for batch in batches:
            for doc_id, doc_tokens, rest in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "doc_tokens", "rest"))):
                packer.add(doc_id, doc_tokens - len(rest) // 4, rest, doc_tokens)
            yield emit()
        packer.finish()
        yield emit()

    return run


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, ids``.  ``start`` counts the document's ids before the
    piece, ``offset`` the sequence's; ``ids`` holds the piece's ids (unsigned
    32-bit, little-endian).  Each document ends with the id 0, so an empty or
    null text still has one piece.  A repeated row is packed each time it is
    given; a null ``doc_id`` comes back null.

    Sequences are full but for the last few of a partition, whose lengths are
    powers of two."""
    tokens = staged(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _tokenise(tokenizer_path, length),
        "doc_id bigint, curve bigint, doc_tokens bigint, first_sequence bigint, full array<binary>, rest binary"), "document-tokens")
    full = tokens.select("doc_id", "doc_tokens", "first_sequence", F.posexplode("full").alias("number", "ids")).select(
        "doc_id", (F.col("number").cast("bigint") * length).alias("start"), F.lit(length).cast("bigint").alias("length"), "doc_tokens",
        (F.col("first_sequence") + F.col("number")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"), "ids")
    order = ["curve", "doc_id", "doc_tokens"]
    joined = tokens.select(*order, "rest").repartitionByRange(*order).sortWithinPartitions(*order, "rest").mapInArrow(
        _pack(length), "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
    return full.unionByName(joined).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")
