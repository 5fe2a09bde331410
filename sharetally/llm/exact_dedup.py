"""Exact duplicates by deterministic block naming.

A text, with each run of white space replaced by one space, is cut into
blocks of a fixed size.  The distinct blocks are sorted and each gets an
integer name; then adjacent pairs of names are named the same way, and so on,
until one name is left for each document.  A name stands for exactly one
content, so equal identities mean equal texts: nothing rests on a hash being
free of collisions.

A name is ``bucket * 2**40 + rank``: blocks are spread over buckets by a hash
and ranked within their bucket in byte order.  It depends on the set of blocks
alone, not on how rows are partitioned, so recomputed tasks give equal names.

Each task sends a block it meets again only once, so a text that a third of
all documents repeat is shuffled once for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetally.llm.staging import only_ids, raw_texts, staged

BLOCK_BYTES = 4096
BUCKETS = 1 << 16
_SPACE = b" \t\n\x0b\x0c\r"
_REMEMBERED_BYTES = 32 << 20

_BLOCKS = "doc_id bigint, text_sha256 string, position int, part int, local bigint, block binary"


def normalised(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return (b" " if text[0] in _SPACE else b"") + b" ".join(words) + (b" " if text[-1] in _SPACE else b"")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each document.  ``part`` and ``local`` name a block
    within its task; its bytes go along only where the task meets it first."""
    part = TaskContext.get().partitionId()
    known: dict[bytes, int] = {}
    taken: set[int] = set()
    held = 0
    for batch in batches:
        out: dict[str, list] = {name: [] for name in ("doc_id", "text_sha256", "position", "part", "local", "block")}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), raw_texts(batch.column("text"))):
            text = normalised(text)
            digest = hashlib.sha256(text).hexdigest()
            for position, at in enumerate(range(0, max(len(text), 1), BLOCK_BYTES)):
                block = text[at:at + BLOCK_BYTES]
                local, new = known.get(block), None
                if local is None:
                    local = int.from_bytes(hashlib.blake2b(block, digest_size=7).digest())
                    while local in taken:
                        local += 1
                    taken.add(local)
                    known[block], new = local, block
                    held += len(block)
                for name, value in zip(out, (doc_id, digest, position, part, local, new)):
                    out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=_BLOCK_SCHEMA)
        if held > _REMEMBERED_BYTES:  # blocks forgotten here are sent again if they return, under a new local name
            known, held = {}, 0


_BLOCK_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("position", pa.int32()),
                           ("part", pa.int32()), ("local", pa.int64()), ("block", pa.binary())])


def _name(*content: str) -> Column:
    """The integer name of the row's content among all rows."""
    bucket = F.pmod(F.xxhash64(*content), F.lit(BUCKETS))
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy(*content))
    return bucket * F.lit(1 << 40) + rank


def _documents(names: DataFrame) -> DataFrame:
    """One row per document with its names in text order."""
    return names.groupBy("doc_id", "text_sha256").agg(
        F.array_sort(F.collect_set(F.struct("position", "name"))).getField("name").alias("names"))


def text_identities(documents: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, identity``: two documents have one identity if
    and only if their normalised texts are equal.  Rows that agree in both
    ``doc_id`` and text are one document."""
    rows = staged(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                  .mapInArrow(_cut, _BLOCKS), "text-blocks")
    blocks = rows.where("block IS NOT NULL").select("part", "local", _name("block").alias("name"))
    left = staged(_documents(rows.drop("block").join(blocks, ["part", "local"])), "block-names")
    longest = left.agg(F.max(F.size("names"))).first()[0] or 1
    done = []
    for level in range(longest.bit_length() + 1):
        done.append(left.where(F.size("names") == 1).select(
            "doc_id", "text_sha256", (F.lit(level << 56) + F.col("names")[0]).alias("identity")))
        if longest == 1:
            break
        pairs = left.where(F.size("names") > 1).select("doc_id", "text_sha256", F.posexplode(F.expr(
            "transform(sequence(0, (size(names) - 1) div 2), i -> struct(names[int(2 * i)] AS a,"
            " coalesce(get(names, int(2 * i + 1)), -1L) AS b))")).alias("position", "pair")).select("*", "pair.*")
        named = pairs.select("a", "b").distinct().select("a", "b", _name("a", "b").alias("name"))
        left = staged(_documents(pairs.join(named, ["a", "b"])), "pair-names")
        longest = (longest + 1) // 2
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept,
    text_sha256``.

    Of documents with equal texts the smallest ``doc_id`` is kept.  A null
    ``doc_id`` is kept only where no document with an id has its text.  An
    empty or null text equals other empty texts, not one of white space."""
    found = text_identities(documents)
    groups = found.groupBy("identity").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return found.join(groups, "identity").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, with all columns;
    a row given twice with the same id and text comes out once.

    Rows are found by their ids, so texts stay where they lie.  Only where an id
    stands on several rows, or is null, are texts compared."""
    own = F.col("doc_id").cast("bigint")
    kept = staged(exact_duplicates(documents).where("kept").select("doc_id", "text_sha256"), "kept-documents")
    unclear = staged(documents.groupBy(own.alias("doc_id")).count().where("count > 1 OR doc_id IS NULL").select("doc_id"), "repeated-ids")
    same_id = F.col("doc_id").eqNullSafe(F.col("unclear_id"))
    found = only_ids(documents, "doc_id", kept.join(unclear.withColumnRenamed("doc_id", "unclear_id"), same_id, "left_anti"))
    if unclear.isEmpty():
        return found
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    same = (F.sha2(text.cast("binary"), 256) == F.col("_kept_text")) & own.eqNullSafe(F.col("_kept_id"))
    by_text = only_ids(documents, "doc_id", unclear).join(
        kept.toDF("_kept_id", "_kept_text"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return found.unionByName(by_text)
