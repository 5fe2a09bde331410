"""The erasure job: the stored response log without people who ask to be removed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sharetally.operators.erasure import erase_users
from sharetally.sources.tables import read_table, spread, table_path


def erase_users_job(spark: SparkSession, input_folder: str, output_folder: str, users: Collection[str]) -> DataFrame:
    """Write the whole log of ``input_folder`` anew to ``output_folder``, without
    ``users``, and return what has changed: ``seq, bookmarks_removed,
    stars_removed, body``, one row per record.

    The new log has the rows and columns of the old one, repeated rows included,
    so every job can read it in its place.  What changed is also stored beside it, as
    ``erased``.  The output must be new; the old log stays until you remove it."""
    # kept on disk for both outputs, so the log is read and each body edited once
    edited = erase_users(spread(read_table(spark, input_folder, "responses")), users).persist(StorageLevel.DISK_ONLY)
    counts = ("bookmarks_removed", "stars_removed")
    edited.drop(*counts).write.parquet(table_path(output_folder, "responses"))
    edited.where("stars_removed IS NOT NULL").select("seq", *counts, "body").dropDuplicates(["seq"]).write.parquet(
        table_path(output_folder, "erased"))
    edited.unpersist()
    return read_table(spark, output_folder, "erased")
