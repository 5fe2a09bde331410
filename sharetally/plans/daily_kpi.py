"""The daily KPI job: dated site-status and totals snapshots merged into
one KPI row per date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetally.operators import metrics, timeseries
from sharetally.schemas import conform
from sharetally.session import prepare, work_root
from sharetally.sources import payloads, sinks, tables

NEWEST = (1 << 63) - 1  # the place in the series after every stored line


def daily_kpi_job(spark: SparkSession, input_folder: str, output_prefix: str, env: str = "dev",
                  dataset: str | None = None) -> DataFrame:
    """Merge the snapshot lines under ``input_folder``.  The series is
    always written as JSON-line text under ``output_prefix``; in ``prod``
    the ``daily_kpi`` table is also replaced.  Malformed and undated lines
    go to ``<output_prefix>-rejects``.  Returns the rows as written."""
    prepare(spark)
    work_root(spark)
    lines = tables.snapshot_lines(spark, input_folder).checkpoint()
    return _write_series(spark, lines, timeseries.snapshot_rejects(lines), output_prefix, env, dataset)


def nightly_kpi_job(spark: SparkSession, payload_pattern: str, snapshot_pattern: str, output_prefix: str,
                    as_of: str | dt.date, site: str, env: str = "dev", domain: str = "blog.example.net",
                    dataset: str | None = None, base_path: str | None = None, by_name: bool = False) -> DataFrame:
    """Total the payload files of all articles, date the totals ``as_of`` and
    merge them, as the newest record, with the snapshot files into the series.

    The new snapshot is kept under ``<output_prefix>-totals``, one folder per
    date, so a rerun replaces it.  Rejected snapshot lines carry their file and
    line number.  Returns the rows as written."""
    prepare(spark)
    work_root(spark)
    summary = metrics.article_summary(payloads.scan_raw_payloads(spark, payload_pattern, base_path, by_name), domain)
    totals = timeseries.totals_snapshot(summary, as_of, site).checkpoint()
    timeseries.write_totals_snapshot(totals, output_prefix + "-totals")
    files = payloads.scan_raw_payloads(spark, snapshot_pattern, base_path, by_name)
    stored = files.select("seq", "object_key", F.col("body").alias("line"))
    newest = totals.select(F.lit(NEWEST).alias("seq"), F.lit("totals").alias("object_key"),
                           F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
    rejects = timeseries.snapshot_rejects(stored).join(files.select("seq", "line_no"), "seq")
    return _write_series(spark, stored.unionByName(newest), rejects.select("object_key", "line_no", "line", "reason"),
                         output_prefix, env, dataset)


def _write_series(spark: SparkSession, lines: DataFrame, rejects: DataFrame, output_prefix: str, env: str,
                  dataset: str | None) -> DataFrame:
    kpi, undated = conform(timeseries.daily_kpi(lines), "daily_kpi")
    sinks.write_json_lines(rejects, output_prefix + "-rejects")
    sinks.write_json_lines(undated, output_prefix + "-table-rejects")
    sinks.write_json_lines(kpi, output_prefix)
    if env == "prod":
        sinks.write_tables({"daily_kpi": kpi}, dataset, output_prefix + "-tables")
    return sinks.read_json_lines(spark, output_prefix, "daily_kpi")
