"""Near duplicates by SimHash fingerprints, met at the anchors of a covering code.

A text's fingerprint has 64 bits, each decided by the majority of its hashed
shingles.  Two texts link when few bits of their fingerprints differ.

Candidates meet at anchors.  If two fingerprints differ in at most five bits,
one of their halves differs in at most two.  The anchors of a half are the code
words of the Hamming code over 31 of its bits, which has one within a *covering
radius* of 1 of every value.  Between two such halves lies a value at most 1 from
either, so both halves are within 1 + 1 bits of the anchor next to it.  Each
distinct fingerprint is therefore copied to the anchors within that distance, at
most 16 for each half, and compared with what else is there; the whole 64 bits
decide.

Only distinct fingerprints take part, so copies of a text cost nothing.  An anchor
with very many fingerprints is divided into blocks, and each pair of blocks is a
piece of work of its own.  Within a block a link found takes a fingerprint out of
the search, so a group of near copies costs about a comparison for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetally.llm.components import connected_components
from sharetally.llm.staging import in_small_batches, only_ids, raw_texts, staged

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
BLOCK = 1 << 15  # fingerprints of one anchor that are compared in one go
_VOTES = 1 << 15  # shingles counted at once


def fingerprint(text: bytes) -> int:
    """The fingerprint of a text: a bit is set if it is set in over half of the
    hashes of its shingles.  Fewer words than a shingle has make one shingle;
    no words give 0."""
    words = text.lower().split()
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)) if words else ends
    size = min(SHINGLE_WORDS, len(words))
    spans = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())) if words else []
    votes = np.zeros(64, np.int64)
    for at in range(0, len(spans), _VOTES):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[at:at + _VOTES]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text) for text in raw_texts(batch.column("text"))], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])


# ---- anchors ----------------------------------------------------------------------

def anchors(half: Column) -> Column:
    """All code words within 2 bits of a 31-bit value.

    Number the bits from 1.  The numbers of the set bits of a code word cancel
    out under exclusive or; in another value they leave the number of the bit
    that leads to the nearest code word.  Two bits whose numbers cancel the same
    rest lead to one as well; number 0 stands for no bit."""
    rest = F.lit(0)
    for k in range(5):
        mask = sum(1 << (place - 1) for place in range(1, 32) if place >> k & 1)
        rest = rest + F.bit_count(half.bitwiseAND(F.lit(mask))) % 2 * (1 << k)

    def flipped(place: Column) -> Column:
        return F.element_at(F.array(*[F.lit(1 << p >> 1).cast("bigint") for p in range(32)]), place + 1)

    pairs = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda a: (a < a.bitwiseXOR(rest)) | ((rest == 0) & (a == 0)))
    return F.transform(pairs, lambda a: half.bitwiseXOR(flipped(a)).bitwiseXOR(flipped(a.bitwiseXOR(rest.cast("int")))))


def _links(most: int):
    """Links between the fingerprints at each anchor: enough to connect all that
    the links among them connect."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones, others = [], []
            prints = batch.column("prints")
            values, bounds = prints.flatten().to_numpy().view(np.uint64), prints.offsets.to_numpy() - prints.offsets[0].as_py()
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                left, reached = values[low:high], []
                while len(left) > 1 or (reached and len(left)):
                    if reached:
                        one = reached.pop()
                    else:
                        one, left = left[0], left[1:]
                    near = np.bitwise_count(left ^ one) <= most
                    if near.any():
                        found = left[near]
                        ones.append(np.full(len(found), one))
                        others.append(found)
                        reached.extend(found)
                        left = left[~near]
            empty = np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([empty, *side]).view(np.int64)) for side in (ones, others)], names=["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """``a, b``: links between distinct fingerprints (``print``) of which at
    most ``most`` bits differ; enough of them to connect all that are connected."""
    if not 0 <= most <= 5:
        raise ValueError("the anchors serve up to 5 differing bits")
    low, high = (F.shiftrightunsigned("print", shift).bitwiseAND(F.lit((1 << 31) - 1)) for shift in (0, 32))
    placed = prints.select("print", F.explode(F.concat(
        anchors(low), F.transform(anchors(high), lambda a: a + (1 << 31)))).alias("anchor"))
    shared = staged(placed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "shared-anchors")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("own", other).alias("one"), F.greatest("own", other).alias("other")))
    blocks = placed.join(shared, "anchor").withColumn("own", own).select("anchor", "print", F.explode(pairs).alias("pair"))
    together = blocks.groupBy("anchor", "pair").agg(F.collect_list("print").alias("prints"))
    return together.select("prints").mapInArrow(_links(most), "a bigint, b bigint").distinct()


def similar_fingerprints(documents: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document itself included.  Texts that are
    null or without words have fingerprint 0 and link like any other.  Repeated
    rows stay; a null ``doc_id`` links too but is never a component's id."""
    rows = in_small_batches(documents).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    printed = staged(rows.mapInArrow(_fingerprints, "doc_id bigint, print bigint"), "fingerprints")
    smallest = staged(printed.groupBy("print").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(smallest.select("print"), most)).withColumnRenamed("node", "print")
    placed = smallest.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = staged(placed.join(named, "component").select("print", "component_id"), "fingerprint-components")
    return printed.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_similar(documents: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """One document of each component, the one with the smallest ``doc_id``,
    with all columns."""
    return only_ids(documents, "doc_id", similar_fingerprints(documents, most).where("doc_id <=> component_id"))
