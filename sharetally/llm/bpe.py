"""Byte-level BPE in linear time: longest matches with backtracking.

Merging pairs in order of rank can be had without any merging: of all ways to
cut a piece of text into tokens, exactly one has only compatible neighbours,
where two tokens are compatible if merging their joined bytes gives back just
these two.  The encoder takes the longest token at each position and steps
back to a shorter one when it doesn't fit its left neighbour.  Compatibility is
remembered for each pair, so a position is tried a bounded number of times.

The automaton that finds the tokens works on text, not bytes: each byte is
written as the Latin-1 character of the same number.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetally.llm.vocabulary import SPLIT_PATTERN, read_ranks

_REMEMBERED_PIECES = 200_000
_REMEMBERED_PAIRS = 500_000


class BytePairEncoder:
    """Encoder and decoder for a table of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick
        import regex

        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.find_pieces = regex.compile(SPLIT_PATTERN).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if self.merge(token) == [rank]:  # else no merging ever yields it
                self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.shorter = [self.next_shorter(token) for token in self.tokens]
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.older_pieces: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Ids by merging the lowest-ranked pair again and again: the
        definition, used for short strings only."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.tokens):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def next_shorter(self, token: bytes) -> int:
        """The longest token that ``token`` starts with, other than itself, or -1."""
        for size in range(len(token) - 1, 0, -1):
            if token[:size].decode("latin-1") in self.automaton:
                return self.ranks[token[:size]]
        return -1

    def compatible(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= _REMEMBERED_PAIRS:
                self.pairs.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self.pairs[pair] = known
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one piece of text."""
        text = data.decode("latin-1")
        if text in self.automaton:
            return [self.ranks[data]]
        size = len(data)
        longest = [-1] * size  # the longest token that starts at each position
        for end, (length, rank) in self.automaton.iter(text):
            longest[end - length + 1] = rank
        tokens, shorter, pairs = self.tokens, self.shorter, self.pairs
        out: list[int] = []
        position, left, rank = 0, -1, longest[0]
        while True:
            while rank >= 0:
                fits = left < 0 or pairs.get(left << 32 | rank)
                if fits is None:
                    fits = self.compatible(left, rank)
                if fits:
                    break
                rank = shorter[rank]
            if rank >= 0:
                out.append(rank)
                position, left = position + len(tokens[rank]), rank
                if position == size:
                    return out
                rank = longest[position]
            else:
                # Nothing fits here: step back and go on with a shorter token before.  Compatible tokens
                # reach a position in one way only, so the search never comes to it again.
                rank = out.pop()
                position -= len(tokens[rank])
                left = out[-1] if out else -1
                rank = shorter[rank]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian unsigned 32-bit integers."""
        pieces, known, older = self.find_pieces(text), self.pieces, self.older_pieces
        for piece in set(pieces).difference(known):
            known[piece] = older.get(piece) or array("I", self.encode_piece(piece.encode("utf-8"))).tobytes()
        ids = b"".join(map(known.__getitem__, pieces))
        if len(known) > _REMEMBERED_PIECES:  # forget those not met since the last time
            self.pieces, self.older_pieces = {}, known
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder for a ``.tiktoken`` file, built once for each worker."""
    return BytePairEncoder(read_ranks(path))


_IDS = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text as little-endian
    unsigned 32-bit integers.  An empty or null text has none; repeated rows
    and null ids stay as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path).encode
        for batch in batches:
            ids = [encode(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], schema=_IDS)

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that the ids of
    :func:`encode_documents` stand for; null ids count as none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(ranks_path).decode
        for batch in batches:
            decoded = [decode(ids.as_py() or b"") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.binary())],
                                             names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded binary")
