"""Work tables in the shared folder, and Arrow helpers for tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetally.session import fresh_dir

FILTER_BITS = 1 << 23
BATCH_BYTES = 16 << 20  # of rows sent to a Python worker at once; the JVM and the worker hold several copies


def in_small_batches(df: DataFrame, most_bytes: int = BATCH_BYTES) -> DataFrame:
    """``df``, with its session set to send rows to Python in batches of at most
    ``most_bytes``, so that long texts don't fill an executor's memory.  A lower
    limit that the session has already stays."""
    key, conf = "spark.sql.execution.arrow.maxBytesPerBatch", df.sparkSession.conf
    now = conf.get(key)
    if not now.isdigit() or int(now) > most_bytes:  # Spark's default has a unit
        conf.set(key, most_bytes)
    return df


_passing: list[list[str]] = []  # folders of the work tables made in each open passing_tables()


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Work tables made by :func:`staged` inside are deleted at the end.  What is
    to outlive them must be written inside, by ``staged(..., lasting=True)``."""
    _passing.append([])
    try:
        yield
    finally:
        for folder in _passing.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def staged(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it as read back.

    This cuts the lineage: later steps read the stored rows, which every
    executor can reach, and never run the steps before again."""
    in_small_batches(df)
    folder = fresh_dir(df.sparkSession, name)
    if _passing and not lasting:
        _passing[-1].append(folder)
    path = folder + "/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _match_ids(key: str, wanted: DataFrame) -> tuple[DataFrame, Column, Column]:
    """The ids in ``wanted``, stored 64 to a row, the condition that joins a
    ``key`` to its row, and whether that row has it."""
    own = F.col(key).cast("bigint")
    packed = staged(wanted.select(own.alias("_id")).groupBy(F.shiftright("_id", 6).alias("_id_word")).agg(
        F.expr("bit_or(shiftleft(1L, int(_id & 63)))").alias("_id_bits")), "packed-ids")
    has_bit = F.getbit("_id_bits", own.bitwiseAND(63).cast("int")) == 1
    return packed, F.shiftright(own, 6).eqNullSafe(F.col("_id_word")), own.isNull() | has_bit


def only_ids(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose integer ``key`` is also in ``wanted``; null matches null.

    The ids wanted are stored first, 64 to a row.  So Spark knows how large they
    really are and broadcasts them while they are small: rows with long texts
    then stay where they lie.  Larger tables of ids are joined by a shuffle."""
    packed, same_row, has_id = _match_ids(key, wanted)
    return rows.join(packed, same_row & has_id, "left_semi")


def mark_ids(rows: DataFrame, key: str, wanted: DataFrame, mark: str) -> DataFrame:
    """All rows, with a column ``mark`` that tells which :func:`only_ids` would keep."""
    packed, same_row, has_id = _match_ids(key, wanted)
    return rows.join(packed, same_row, "left").select(*rows.columns, (F.col("_id_bits").isNotNull() & has_id).alias(mark))


def likely_members(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is one of ``wanted``, and a few others.

    The keys wanted are told by a bitmap over their hashes.  It has a fixed
    size and is broadcast, so rows are filtered where they lie and no others are
    shuffled later."""
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bits = wanted.select(slot.alias("_slot")).groupBy(F.expr("_slot div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, int(_slot % 64)))").alias("_bits"))
    return rows.withColumn("_slot", slot).withColumn("_word", F.expr("_slot div 64")).join(F.broadcast(bits), "_word").where(
        "getbit(_bits, int(_slot % 64)) = 1").select(*rows.columns)


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that takes many times the
    memory of its text."""
    for batch in batches:
        rows = max(1, batch.num_rows * most_bytes // max(batch.column(column).nbytes, most_bytes))
        for start in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(start, rows)


def chunks(texts: list[bytes], most_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about ``most_bytes``; a longer text
    is a run of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most_bytes:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
