"""Readers of the collector's stored tables.

Each reader takes the folder holding the tables and selects only the
columns the callers use, so the Parquet scan reads no more than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame, pieces: int = 1) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy parsing.

    A large input already arrives in many splits and passes through
    untouched; only a scan with fewer partitions than the default
    parallelism (a file with one row group, say) is redistributed.

    With ``pieces`` each partition of the scan is also cut into so many, for work
    that keeps the rows: stored bodies take many times the space of their file.
    """
    found = df.rdd.getNumPartitions()
    target = max(df.sparkSession.sparkContext.defaultParallelism, found * pieces)
    return df.repartition(target) if found < target else df


RESPONSE_COLUMNS = ("seq", "service", "url", "fetched_at", "object_key", "body")


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only log of fetched responses: ``seq, service, url,
    fetched_at, object_key, body``.  A replay repeats a row exactly."""
    return spread(read_table(spark, folder, "responses", *RESPONSE_COLUMNS))


def page_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Page views of the main site: ``hit_id, ts, path, client_id``."""
    return read_table(spark, folder, "page_hits", "hit_id", "ts", "path", "client_id")


def article_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The article list as JSON text lines: ``line_no, line``."""
    return read_table(spark, folder, "article_catalog", "line_no", "line")


def task_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "task_messages",
                      "message_id", "publish_time", "delivery_attempt", "data")


def request_templates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_templates", "service", "template")


def rendered_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rendered_pages", "capture_id", "url", "fetched_at", "html")


def object_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "object_listing", "object_key", "size_bytes", "updated")


def snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_lines", "seq", "object_key", "line")
