"""Importance resampling: documents drawn to resemble a target text collection.

Words are hashed into 10,000 buckets.  A bucket's *gain* says how much more
frequent it is in the target than in the documents, and a document's weight is
the mean gain of its words.  Documents are then drawn without replacement, with
chances that grow with their weights: each weight gets random noise that depends
on the document's id alone, and the highest sums are drawn.

All sums are bit-sliced.  A document's bucket counts are stored as planes of
10,000 bits, the first plane holding the lowest bit of each count.  Planes of many
documents are added like binary numbers, all buckets at once, which gives the
counts of the whole table.  The gains are planes too.  The popcount of a count
plane AND a gain plane, times their powers of two, summed over all pairs of
planes, is the exact sum of a document's gains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetally.llm.staging import in_small_batches, only_ids, raw_texts, slices, staged
from sharetally.llm.words import NO_TERM
from sharetally.operators.ranking import global_rank

BUCKETS = 10_000
LONGEST = 1  # words in a feature
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"
_WORDS = -(-BUCKETS // 64)  # 64-bit words in a plane
_FOLD = bytes(32 if NO_TERM[b] else b for b in range(256)).lower()
_PLANES_BYTES = 4 << 20


# ---- planes -------------------------------------------------------------------------

def features(text: bytes, longest: int = LONGEST) -> tuple[list[bytes], list[bytes]]:
    """A text's words, and all runs of 1 to ``longest`` of them."""
    words = text.translate(_FOLD).split()
    runs = words
    for size in range(2, longest + 1):
        runs = runs + [b" ".join(words[at:at + size]) for at in range(len(words) - size + 1)]
    return words, runs


def to_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """The lowest ``planes`` bits of a number for each bucket, as ``planes`` rows
    of bits; a negative number in two's complement."""
    bits = (numbers >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    packed = np.zeros((planes, 8 * _WORDS), np.uint8)
    packed[:, :-(-numbers.size // 8)] = np.packbits(bits, axis=1, bitorder="little")
    return packed.view("<u8")


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The number of each bucket."""
    bits = np.unpackbits(planes.view(np.uint8), axis=1, count=BUCKETS, bitorder="little")
    return (bits.astype(np.int64) << np.arange(len(planes))[:, None]).sum(axis=0)


def add_planes(stack: np.ndarray) -> np.ndarray:
    """The planes of the sum of many documents' counts (document, plane, word).

    Each round adds the documents in pairs, with one plane more for the carry."""
    while len(stack) > 1:
        half = len(stack) // 2
        one, other, rest = stack[:half], stack[half:2 * half], stack[2 * half:]
        total = np.zeros((half + len(rest), stack.shape[1] + 1, _WORDS), np.uint64)
        carry = np.zeros((half, _WORDS), np.uint64)
        for k in range(stack.shape[1]):
            odd = one[:, k] ^ other[:, k]
            total[:half, k] = odd ^ carry
            carry = one[:, k] & other[:, k] | odd & carry
        total[:half, -1] = carry
        total[half:, :-1] = rest
        stack = total
    return stack[0]


def sum_gains(stack: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Each document's sum of counts times gains.  ``gains`` are planes in
    two's complement: the last has a negative weight."""
    sums = np.zeros(stack.shape[:2], np.int64)
    for k, plane in enumerate(gains):
        common = np.bitwise_count(stack & plane).sum(axis=2, dtype=np.int64) << k
        sums += -common if k == len(gains) - 1 else common
    return (sums << np.arange(stack.shape[1])).sum(axis=1)


def _stacks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in slices(batches, "planes", _PLANES_BYTES):
        if batch.num_rows:
            planes = [np.frombuffer(blob, "<u8").reshape(-1, _WORDS) for blob in batch.column("planes").to_pylist()]
            stack = np.zeros((len(planes), max(map(len, planes)), _WORDS), np.uint64)
            for at, own in enumerate(planes):
                stack[at, :len(own)] = own
            yield batch, stack


# ---- counts of a table ----------------------------------------------------------------

def _slice_counts(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _PLANES_BYTES):
            words, sizes, planes = [], [], []
            for text in raw_texts(batch.column("text")):
                own, runs = features(text, longest)
                counts = np.bincount(np.fromiter(map(zlib.crc32, runs), np.uint32, len(runs)) % BUCKETS, minlength=BUCKETS)
                words.append(len(own))
                sizes.append(len(runs))
                planes.append(to_planes(counts, int(counts.max()).bit_length()).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.array(planes, pa.binary())], names=["doc_id", "n_words", "n_features", "planes"])

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for _, stack in _stacks(batches):
        total += from_planes(add_planes(stack))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])


def sliced_counts(texts: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``doc_id, n_words, n_features, planes`` of each row of ``doc_id, text``."""
    return staged(in_small_batches(texts).mapInArrow(
        _slice_counts(longest), "doc_id bigint, n_words bigint, n_features bigint, planes binary"), "count-planes")


def bucket_totals(sliced: DataFrame) -> list[int]:
    """How many features of all rows fall into each of the ``BUCKETS``."""
    totals = dict(sliced.select("planes").mapInArrow(_add_counts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect())
    return [totals.get(bucket, 0) for bucket in range(BUCKETS)]


def bucket_gains(own: list[int], target: list[int]) -> list[int]:
    """A thousand times the log of how much likelier each bucket is in the target."""
    s, t = sum(own), sum(target)
    return [math.floor(1000 * math.log((b + 1) * (s + BUCKETS) / ((a + 1) * (t + BUCKETS)))) for a, b in zip(own, target)]


# ---- weights and draws ----------------------------------------------------------------

def _weigh(gains: list[int]):
    planes = to_planes(np.array(gains, np.int64), max(abs(gain) for gain in gains).bit_length() + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, stack in _stacks(batches):
            sizes = batch.column("n_features").to_numpy()
            weights = sum_gains(stack, planes) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("doc_id", "n_words", "n_features")), pa.array(weights)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return run


def importance_ranks(documents: DataFrame, target: DataFrame, longest: int = LONGEST, percent: int = PERCENT,
                     min_words: int = MIN_WORDS, seed: str = SEED) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_features, weight, score,
    rank``; ``rank`` counts the documents drawn and is null for the others.

    ``percent`` per cent of the documents with at least ``min_words`` words are
    drawn to resemble the ``text`` of ``target``.  A null text has no words, and no
    words give the weight 0.  Rows with equal ids get equal noise; equal scores
    rank by ``doc_id``, null last.  A null id counts as an empty one for the
    noise."""
    sliced = sliced_counts(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), longest)
    wanted = sliced_counts(target.select(F.lit(None).cast("bigint").alias("doc_id"), "text"), longest)
    gains = bucket_gains(bucket_totals(sliced), bucket_totals(wanted))
    weighed = sliced.mapInArrow(_weigh(gains), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = staged(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance)))), "importance")
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = eligible.count() * percent // 100
    ranked = global_rank(eligible, [F.desc("score"), F.asc_nulls_last("doc_id")])
    columns = ("doc_id", "n_features", "weight", "score")
    return ranked.select(*columns, F.when(F.col("rank0") < drawn, F.col("rank0") + 1).alias("rank")).unionByName(
        scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def draw_documents(documents: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents drawn to resemble ``target``, with all their columns."""
    return only_ids(documents, "doc_id", importance_ranks(documents, target, percent=percent).where("rank IS NOT NULL"))
