"""An n-gram model of words, whose counts are divided by context.

The model gives each word's chance after the word before it, by interpolated
Kneser-Ney smoothing over all trusted text.  The documents' pairs of words are sent
to the shard of their first word, each once for a document and with its number.
A shard counts the pairs of trusted documents, joins every document's pairs with
these counts, and returns its part of each document's surprise.  So counts grow with
the text, and no task or the driver holds them all.

A trusted document is judged by the counts of the others: its own pairs would
make it look easier than any new text of the same kind.

Words are runs of letters and digits, A-Z lower-cased.  The most frequent have numbers;
all others share one, and its chance is divided evenly among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetally.llm.staging import chunks, raw_texts, staged
from sharetally.llm.words import NO_TERM, find_words, hash_words, mix

SHARDS = 64
RARE, EDGE = 0, 0xFFFF  # word numbers: of all rare words, and of the place between two texts
_CHUNK_BYTES = 4 << 20
_PENDING_PAIRS = 4 << 20


class Vocabulary(NamedTuple):
    hashes: np.ndarray  # of the words with numbers, ascending; the first has number 1
    rare: int  # how many other words trusted text has, and one for those it hasn't


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the texts, and the number of its text."""
    data = np.frombuffer(b"".join(text + b"\n" for text in texts), np.uint8)
    starts, ends = find_words(data, NO_TERM)
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return hash_words(data, starts, ends), np.searchsorted(stops, starts, "right")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = raw_texts(batch.column("text"))
        for a, b in chunks(texts, _CHUNK_BYTES):
            hashes, text = _words(texts[a:b])
            once = np.unique(hashes ^ mix(text.astype(np.uint64)), return_index=True)[1]
            words, holders = np.unique(hashes[once], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(holders)], names=["word", "n"])


def learn_vocabulary(trusted: DataFrame) -> Vocabulary:
    """The words that most trusted documents hold, two at least."""
    words = staged(trusted.select("text").mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    top = words.where("n > 1").orderBy(F.desc("n"), "word").limit(EDGE - 1).select("word").toArrow()
    hashes = np.sort(top["word"].to_numpy().view(np.uint64))
    return Vocabulary(hashes, words.count() - len(hashes) + 1)


def number_pairs(texts: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number behind that of the word before it, as one number of 32
    bits, and the text it is in.  Each text ends with an edge."""
    hashes, text = _words(texts)
    numbers = np.zeros(len(hashes), np.uint32)
    if len(vocabulary.hashes):
        at = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
        numbers = np.where(vocabulary.hashes[at] == hashes, at + 1, RARE).astype(np.uint32)
    ends = np.searchsorted(text, np.arange(len(texts)), "right")
    numbers, text = np.insert(numbers, ends, EDGE), np.insert(text, ends, np.arange(len(texts)))
    return np.concatenate(([np.uint32(EDGE)], numbers[:-1])) << np.uint32(16) | numbers, text


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending keys and their counts in few bytes: steps, not keys, with bytes of the same rank together."""
    steps = np.diff(keys, prepend=np.uint64(0))
    planes = [part.view(np.uint8).reshape(-1, part.itemsize).T.tobytes() for part in (steps, counts.astype(np.uint32))]
    return len(keys).to_bytes(8, "little") + pa.Codec("zstd").compress(b"".join(planes), asbytes=True)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.Codec("zstd").decompress(packed[8:], 12 * size, asbytes=True), np.uint8)
    steps, counts = (np.ascontiguousarray(part.reshape(width, size).T) for width, part in ((8, planes[:8 * size]), (4, planes[8 * size:])))
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64), counts.view(np.uint32).ravel().astype(np.int64)


def _by_shard(keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Keys have the first word's number in their highest 16 bits."""
    shard = (keys >> np.uint64(48)).astype(np.int64) % SHARDS
    order = np.argsort(shard, kind="stable")
    keys, counts, bounds = keys[order], counts[order], np.searchsorted(shard[order], np.arange(SHARDS + 1))
    for number, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a < b or number == 0:
            yield number, _pack(keys[a:b], counts[a:b])


def _add_up(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and their summed counts.  Parts are merged whenever they have
    grown as large as all before, so each pair is sorted only a few times."""
    pairs, counts, pending = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0

    def merge() -> None:
        found, at = np.unique(np.concatenate(pairs), return_inverse=True)
        counts[:] = [np.bincount(at, weights=np.concatenate(counts)).astype(np.int64)]
        pairs[:] = [found]

    for found, n in parts:
        pairs.append(found)
        counts.append(n)
        pending += len(found)
        if pending > max(_PENDING_PAIRS, len(pairs[0])):
            merge()
            pending = 0
    merge()
    return pairs[0], counts[0]


def _trusted_pairs(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = _unpack(packed)
    known = keys & np.uint64(1) == 1
    return (keys[known] >> np.uint64(32)).astype(np.int64), counts[known]


def continuations(trusted: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The chance of each word number when nothing is known of the word before
    it: by how many different words it follows, and one more for each."""
    shared = trusted.sparkSession.sparkContext.broadcast(vocabulary)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = raw_texts(batch.column("text"))
            for a, b in chunks(texts, _CHUNK_BYTES):
                found = np.unique(number_pairs(texts[a:b], shared.value)[0]).astype(np.uint64) << np.uint64(32) | np.uint64(1)
                yield pa.RecordBatch.from_pylist([{"shard": s, "pairs": p} for s, p in _by_shard(found, np.zeros(len(found)))],
                                                 pa.schema([("shard", pa.int32()), ("pairs", pa.binary())]))

    def followed(table: pa.Table) -> pa.Table:
        found, _ = _add_up(_trusted_pairs(packed.as_py()) for packed in table["pairs"])
        words, counts = np.unique(found & 0xFFFF, return_counts=True)
        return pa.table({"word": words, "n": counts})

    rows = trusted.select("text").mapInArrow(pairs, "shard int, pairs binary").groupBy("shard").applyInArrow(
        followed, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(EDGE + 1)
    counts[[RARE, EDGE]] = counts[1:len(vocabulary.hashes) + 1] = 1
    counts[rows["word"].to_numpy()] += rows["n"].to_numpy()
    return counts / counts.sum()


def pack_pairs(texts: list[bytes], trusted: np.ndarray, vocabulary: Vocabulary) -> tuple[list[tuple[int, bytes]], np.ndarray, np.ndarray]:
    """The texts' distinct pairs for each shard (a key is a pair, the text's number and
    whether it is trusted), each text's number of words with its
    end, and the surprise at which of the rare words its rare ones are."""
    pairs, text = number_pairs(texts, vocabulary)
    keys, counts = np.unique(pairs.astype(np.uint64) << np.uint64(32) | (text * 2 + trusted[text]).astype(np.uint64), return_counts=True)
    rare = np.bincount(text[(pairs & np.uint32(0xFFFF)) == RARE], minlength=len(texts))
    return list(_by_shard(keys, counts)), np.bincount(text, minlength=len(texts)), rare * np.log(vocabulary.rare)


def score_shard(rows: list[bytes], chances: np.ndarray) -> Iterator[np.ndarray]:
    """For each row of packed pairs, the surprise of its texts at them, in nats."""
    pairs, counts = _add_up(map(_trusted_pairs, rows))
    once, twice = (max(np.count_nonzero(counts == k), 1) for k in (1, 2))
    discount = once / (once + 2 * twice)
    total = np.bincount(pairs >> 16, weights=counts, minlength=EDGE + 1)
    kinds = np.bincount(pairs >> 16, minlength=EDGE + 1)
    for packed in rows:
        keys, n = _unpack(packed)
        pair, text = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first, seen = pair >> 16, np.zeros(len(pair), np.int64)
        if len(pairs):
            at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            seen = np.where(pairs[at] == pair, counts[at], 0)
        all_seen, all_kinds = total[first], kinds[first]
        own = np.flatnonzero(text & 1)  # a trusted text's own pairs don't count for it
        place = np.unique(first[own] << 32 | text[own], return_inverse=True)[1]
        all_seen[own] -= np.bincount(place, weights=n[own])[place]
        all_kinds[own] -= np.bincount(place, weights=seen[own] == n[own])[place].astype(np.int64)
        seen[own] -= n[own]
        chance = chances[pair & 0xFFFF]
        known = all_seen > 0
        chance[known] = (np.maximum(seen - discount, 0) + discount * all_kinds * chance)[known] / all_seen[known]
        yield np.bincount(text >> 1, weights=-np.log(chance) * n)


def chunk_number(count: int) -> int:
    """A number for the ``count``-th run of texts in this task, which no other task gives."""
    return TaskContext.get().partitionId() << 32 | count


def sum_by_text(rows: DataFrame, chances: np.ndarray, about: pa.Schema, columns: str) -> DataFrame:
    """One row per text: the columns ``about`` it (``columns`` names them for
    Spark), with its surprise at all words.

    ``rows`` has ``shard, chunk, pairs``, and with shard 0 a record batch ``about`` the
    texts of the chunk, in which ``word_surprise`` is yet without the pairs."""
    shared = rows.sparkSession.sparkContext.broadcast(chances)

    def one_shard(table: pa.Table) -> pa.Table:
        sums = [x.astype(np.float32).tobytes() for x in score_shard(table["pairs"].to_pylist(), shared.value)]
        return pa.table({"shard": table["shard"], "chunk": table["chunk"], "sums": pa.array(sums, pa.binary()), "about": table["about"]})

    def one_chunk(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        batch = pa.ipc.read_record_batch(pa.py_buffer(table["about"][0].as_py()), about)
        surprise = batch.column("word_surprise").to_numpy().copy()
        for part in table["sums"]:
            sums = np.frombuffer(part.as_py(), np.float32)
            surprise[:len(sums)] += sums
        return pa.Table.from_batches([batch]).set_column(about.get_field_index("word_surprise"), "word_surprise", pa.array(surprise))

    return rows.groupBy("shard").applyInArrow(one_shard, "shard int, chunk bigint, sums binary, about binary").groupBy(
        "chunk").applyInArrow(one_chunk, columns)
