"""Distributed ranking: exact top-k per group and a global dense rank.

Neither puts a whole group, or the whole table, into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetally.session import work_root


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, spread: Sequence[str], rank_col: str = "rank",
                    buckets: int = 256) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total
    order, ending in a unique tie-break), with the 1-based rank in
    ``rank_col``.

    Two phases keep it exact and bounded: rows are hashed into ``buckets``
    per group and ranked there, keeping each bucket's top k; every global
    top-k row is in its bucket's top k, so the second ranking over at most
    ``buckets * k`` candidates per group gives the exact answer.
    """
    groups = [F.col(c) for c in group_cols]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets))
    cand = (df.withColumn("_b", bucket)
            .withColumn("_r", F.row_number().over(Window.partitionBy(*groups, F.col("_b")).orderBy(*order)))
            .filter(F.col("_r") <= k)
            .drop("_b", "_r"))
    final = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return (cand.withColumn(rank_col, F.row_number().over(final).cast("bigint"))
            .filter(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank0",
                partitions: int | None = None) -> DataFrame:
    """Zero-based position of every row in one total order (``order`` must
    end in a unique tie-break).

    The rows are range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    and the offset of its partition from a running total over the partition
    counts, a table of at most ``partitions`` rows that is broadcast.  The
    ranged rows are checkpointed so both uses see the same partitioning.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_p", F.spark_partition_id())
              .withColumn("_i", F.monotonically_increasing_id() - F.shiftleft(F.col("_p").cast("bigint"), 33))
              .checkpoint(eager=True))
    counts = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_o"))
    return (ranged.join(F.broadcast(offsets), "_p")
            .withColumn(rank_col, (F.coalesce(F.col("_o"), F.lit(0)) + F.col("_i")).cast("bigint"))
            .drop("_p", "_i", "_o"))


def running_total(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each one in one
    total order.  Rows are summed within ranges, and each range is shifted by the
    total of those before it, a table of one row a range that is broadcast."""
    spark = df.sparkSession
    work_root(spark)
    ranged = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).withColumn(
        "_p", F.spark_partition_id()).checkpoint()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_p").agg(F.sum(value).alias("_n")).select(
        "_p", F.sum("_n").over(before.orderBy("_p")).alias("_o"))
    within = F.sum(value).over(before.partitionBy("_p").orderBy(*order))
    return ranged.withColumn("_i", within).join(F.broadcast(offsets), "_p").withColumn(
        name, F.coalesce("_o", F.lit(0)) + F.coalesce("_i", F.lit(0))).drop("_p", "_i", "_o")
