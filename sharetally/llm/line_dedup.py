"""Lines that many documents repeat, dropped from all but one of them.

Hashes of the long lines are range-partitioned and sorted by hash, document
(largest first) and line, so one pass over a partition meets each line's
keeper first and knows the rest to be repeats once enough documents have
shown it.  The sort key holds the document too: a line found in a third of
all documents spreads over many partitions.  Where a line's rows cross the
edge of a partition, the few undecided rows and one summary row go to a small
join that settles them.

The result is a compressed bitmap of kept lines for each document, not text;
:func:`kept_text` applies it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetally.llm.staging import raw_texts, staged

MIN_KEY_CHARS = 40
MIN_DOCUMENTS = 5
_SPACE = b" \t\n\x0b\x0c\r"
_DROP, _OPEN, _SUMMARY = 0, 1, 2


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: outer white space and ASCII case don't count."""
    return line.strip(_SPACE).lower()


def _code_points(data: bytes) -> int:
    return len(data) if data.isascii() else len(data.decode("utf-8", "replace"))


def _hash_lines(min_chars: int):
    schema = pa.schema([(n, pa.int64()) for n in ("high", "low", "doc_id", "text_hash")] + [("line", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, docs, hashes, lines = [], [], [], []
            for doc_id, text_hash, text in zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist(),
                                               raw_texts(batch.column("text"))):
                for number, line in enumerate(text.split(b"\n")):
                    if len(line) >= min_chars and _code_points(key := line_key(line)) >= min_chars:
                        digests.append(hashlib.blake2b(key, digest_size=16).digest())
                        docs.append(doc_id)
                        hashes.append(text_hash)
                        lines.append(number)
            words = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(words[:, 0]), pa.array(words[:, 1]), pa.array(docs, pa.int64()),
                                              pa.array(hashes, pa.int64()), pa.array(lines, pa.int32())], schema=schema)

    return run


class _Run:
    """One line's rows within a partition, as far as they have come."""

    def __init__(self, key: tuple[int, int], first: bool):
        self.key, self.first = key, first  # first: an earlier partition may hold more of it
        self.documents, self.last, self.largest = 0, None, None
        self.undecided: list[tuple] = []

    def add(self, doc, text_hash, line, needed: int, out: list) -> None:
        if self.documents == 0 or doc != self.last:
            self.documents, self.last = self.documents + 1, doc
            if self.documents == 1:
                self.largest = doc
            if self.documents == needed:  # enough: all after the largest are repeats
                out += [(*self.key, *row, _DROP, 0) for row in self.undecided if row[0] != self.largest]
                self.undecided = [row for row in self.undecided if row[0] == self.largest and self.first]
        if self.documents >= needed and doc != self.largest:
            out.append((*self.key, doc, text_hash, line, _DROP, 0))
        elif self.documents < needed or self.first:
            self.undecided.append((doc, text_hash, line))

    def close(self, last: bool, out: list) -> None:
        """At the run's end: only rows of a run at the partition's edge can still be open."""
        if self.first or last:
            out += [(*self.key, *row, _OPEN, 0) for row in self.undecided]
            out.append((*self.key, self.largest, 0, 0, _SUMMARY, self.documents))


def _find_repeats(needed: int):
    schema = pa.schema([(n, pa.int64()) for n in ("high", "low", "doc_id", "text_hash")]
                       + [("line", pa.int32()), ("state", pa.int32()), ("documents", pa.int64())])

    def emit(rows: list) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Run | None = None
        begun = False
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, docs, hashes, lines = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            starts = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
            ends = np.r_[starts[1:], len(high)]
            out: list = []
            # a row alone between two others decides nothing: skip those at once
            matters = (ends - starts > 1) | (starts == 0) | (ends == len(high))
            for start, end in zip(starts[matters].tolist(), ends[matters].tolist()):
                key = (int(high[start]), int(low[start]))
                if now is None or now.key != key:
                    if now:
                        now.close(False, out)
                    now, begun = _Run(key, not begun), True
                for row in zip(docs[start:end].tolist(), hashes[start:end].tolist(), lines[start:end].tolist()):
                    now.add(*row, needed, out)
            yield emit(out)
        if now:
            out = []
            now.close(True, out)
            yield emit(out)

    return run


def repeated_lines(documents: DataFrame, min_chars: int = MIN_KEY_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, text_hash, line`` of every line to drop: its key has at least
    ``min_chars`` code points, at least ``min_documents`` documents hold it,
    and this is not the largest of them.  ``documents`` carries ``text_hash``
    to tell rows apart that share a ``doc_id``."""
    lines = staged(documents.mapInArrow(
        _hash_lines(min_chars), "high bigint, low bigint, doc_id bigint, text_hash bigint, line int"), "line-hashes")
    order = [F.col("high"), F.col("low"), F.col("doc_id").desc()]
    found = staged(lines.repartitionByRange(*order).sortWithinPartitions(*order, "text_hash", "line").mapInArrow(
        _find_repeats(min_documents), "high bigint, low bigint, doc_id bigint, text_hash bigint, line int,"
                                      " state int, documents bigint"), "repeated-lines")
    edges = found.where(F.col("state") == _SUMMARY).groupBy("high", "low").agg(
        F.sum("documents").alias("documents"), F.max("doc_id").alias("largest"))
    settled = found.where(F.col("state") == _OPEN).drop("documents").join(edges, ["high", "low"]).where(
        (F.col("documents") >= min_documents) & (F.col("doc_id") < F.col("largest")))
    columns = ["doc_id", "text_hash", "line"]
    return found.where(F.col("state") == _DROP).select(columns).unionByName(settled.select(columns))


def kept_text(text: bytes, bitmap: bytes) -> bytes:
    """The lines of ``text`` that ``bitmap`` keeps, joined by line ends."""
    lines = text.split(b"\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
    return b"\n".join(line for line, kept in zip(lines, keep) if kept)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()),
                        ("kept_sha256", pa.string()), ("kept_lines", pa.binary())])
    for batch in batches:
        rows = []
        for doc_id, text, dropped in zip(batch.column("doc_id").to_pylist(), raw_texts(batch.column("text")),
                                         batch.column("dropped").to_pylist()):
            keep = np.ones(text.count(b"\n") + 1, np.uint8)
            keep[dropped or []] = 0
            bitmap = zlib.compress(np.packbits(keep).tobytes(), 1)
            kept = kept_text(text, bitmap) if dropped else text
            rows.append((doc_id, len(keep), len(keep) - int(keep.sum()), hashlib.sha256(kept).hexdigest(), bitmap))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, schema)],
                                         schema=schema)


def line_bitmaps(documents: DataFrame, min_chars: int = MIN_KEY_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_lines, n_dropped,
    kept_sha256, kept_lines`` (the bitmap of kept lines, compressed).

    An empty or null text is one empty line.  Rows that share a ``doc_id``
    count as one document but keep their own lines; null ids count as one
    document, smaller than all others, and come back null."""
    no_id = -(1 << 63)
    rows = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(no_id)).alias("doc_id"),
                            F.xxhash64("text").alias("text_hash"), "text")
    dropped = repeated_lines(rows, min_chars, min_documents).groupBy("doc_id", "text_hash").agg(
        F.collect_set("line").alias("dropped"))
    marked = rows.join(dropped, ["doc_id", "text_hash"], "left").select("doc_id", "text", "dropped")
    return marked.mapInArrow(
        _bitmaps, "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string, kept_lines binary",
    ).withColumn("doc_id", F.when(F.col("doc_id") != no_id, F.col("doc_id")))
