"""Jobs that condense the response log: versions of each stored object, and
the site totals of past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharetally.operators import history, timeseries
from sharetally.session import prepare
from sharetally.sources import tables


def response_history_job(spark: SparkSession, input_folder: str, output: str) -> DataFrame:
    """Write the dated versions of every stored object under ``output``, by
    service; a rerun replaces them.  Returns the rows as written."""
    log = tables.read_table(spark, input_folder, "responses", *tables.RESPONSE_COLUMNS)
    versions = history.response_versions(log)
    versions.write.mode("overwrite").partitionBy("service").parquet(output)
    return spark.read.schema(versions.schema).parquet(output).select(*versions.columns)


def totals_history_job(spark: SparkSession, input_folder: str, output: str, site: str,
                       domain: str = "blog.example.net") -> DataFrame:
    """Write one totals snapshot for each past day under ``output``, replacing
    those of the same dates.  Returns the rows as written."""
    totals = history.totals_history(tables.responses(prepare(spark), input_folder), domain, site)
    timeseries.write_totals_snapshot(totals, output)
    return spark.read.schema(totals.schema).parquet(output).select(*totals.columns)
