"""The daily KPI series: dated site-status and totals snapshots merged by
date, and reports over it.

Snapshot values are levels, not increments: merging never adds.  Within a
date the records apply in ``seq`` order, a present key overriding earlier
values even with null and an absent key leaving them, which is ``max_by``
with the ordering set only where the key is present.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharetally.functions import json as J
from sharetally.functions.times import as_date, iso_date
from sharetally.operators import metrics
from sharetally.schemas import COUNTERS, KPI_FIELDS, KPI_NUMERIC_FIELDS

KPI_COLUMNS = ("date", "url") + KPI_FIELDS
READING_FIELDS = ("subscribers", "entries")


def classify_snapshots(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse snapshot lines; adds ``v``, ``date``, ``status`` (``ok``,
    ``skipped`` for null and blank lines, ``rejected``) and ``reason``."""
    parsed = J.with_parsed(lines, line, "v")
    blank = F.col(line).rlike(r"\A[ \t\r\n]*\z")
    date_v = J.field(F.col("v"), "$.date")
    date = iso_date(J.as_text(date_v))
    is_obj = F.col("v").isNotNull() & F.col(line).rlike(r"\A[ \t\r\n]*\{")
    reason = (F.when(blank, F.lit(None).cast("string"))
              .when(F.col("v").isNull(), "malformed")
              .when(F.is_variant_null("v"), F.lit(None).cast("string"))
              .when(~is_obj, "malformed")
              .when(date.isNull(), "date"))
    skipped = blank | (F.col("v").isNotNull() & F.is_variant_null("v"))
    status = F.when(skipped, "skipped").when(reason.isNotNull(), "rejected").otherwise("ok")
    return parsed.withColumn("date", date).withColumn("reason", reason).withColumn("status", status)


def snapshot_rejects(lines: DataFrame) -> DataFrame:
    """Lines that can't enter the series: ``seq, object_key, line, reason``.
    The reason is ``malformed`` where a line isn't one JSON object and
    ``date`` where it has no real date written ``yyyy-MM-dd``."""
    return (classify_snapshots(lines).filter(F.col("status") == "rejected")
            .select("seq", "object_key", "line", "reason"))


def snapshot_fields(lines: DataFrame) -> DataFrame:
    """Usable snapshot records as ``seq, date, url`` plus, per field,
    ``<f>`` (its value) and ``<f>__p`` (whether the key is present)."""
    ok = classify_snapshots(lines).filter(F.col("status") == "ok")
    cols: list[Column] = [F.col("seq"), F.col("date")]
    url = J.field(F.col("v"), "$.url")
    cols += [F.variant_get(url, "$", "string").alias("url"), url.isNotNull().alias("url__p")]
    for f in KPI_FIELDS:
        x = J.field(F.col("v"), f"$.{f}")
        cols += [J.integer_or_integer_text(x).alias(f), x.isNotNull().alias(f + "__p")]
    return ok.select(*cols)


def merge_fields(records: DataFrame, keys: list[str], fields) -> DataFrame:
    """Per key, each field from the record with the greatest ``seq`` among
    those where the field's key is present."""
    return records.groupBy(*keys).agg(*[
        F.max_by(F.col(f), F.when(F.col(f + "__p"), F.col("seq"))).alias(f) for f in fields])


def daily_kpi(lines: DataFrame) -> DataFrame:
    """One KPI row per valid date, all sites overriding one another."""
    merged = merge_fields(snapshot_fields(lines), ["date"], ("url",) + KPI_FIELDS)
    return merged.select(*KPI_COLUMNS)


def daily_kpi_by_site(lines: DataFrame) -> DataFrame:
    """One KPI row per date and site url; records without a url (totals
    snapshots) form the date's NULL-url row."""
    merged = merge_fields(snapshot_fields(lines), ["date", "url"], KPI_FIELDS)
    return merged.select(*KPI_COLUMNS)


def totals_snapshot(summary: DataFrame, as_of: str | dt.date, site_url: str) -> DataFrame:
    """Site totals stamped with ``as_of`` and the site url, as one totals
    snapshot row for the KPI series."""
    totals = metrics.site_totals(summary)
    return totals.select(F.lit(as_date(as_of)).alias("date"), F.lit(site_url).alias("url"), *COUNTERS)


def write_totals_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write a totals snapshot partitioned by date, replacing only the
    dates it holds."""
    (snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def kpi_day_over_day(kpi: DataFrame) -> DataFrame:
    """Change of each numeric KPI field from the previous present date.

    The series has one row per calendar date, so the unpartitioned window
    holds at most a few thousand rows whatever the data size.
    """
    w = Window.orderBy("date")
    prev = kpi.select("date", F.lag("date").over(w).alias("prev_date"),
                      *[F.col(f) for f in KPI_NUMERIC_FIELDS],
                      *[F.lag(f).over(w).alias(f + "__prev") for f in KPI_NUMERIC_FIELDS])
    prev = prev.filter(F.col("prev_date").isNotNull())
    per_field = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"),
                                   F.col(f + "__prev").alias("prev_value"))
                          for f in KPI_NUMERIC_FIELDS])
    return (prev.select("date", "prev_date", F.inline(per_field))
            .select("date", "field", "prev_date", "value", "prev_value",
                    (F.col("value") - F.col("prev_value")).alias("delta")))


def snapshot_gaps(kpi_by_site: DataFrame) -> DataFrame:
    """Dates strictly between a site's first and last reading on which it
    has no reading."""
    sites = kpi_by_site.filter(F.col("url").isNotNull()).select("url", "date")
    span = sites.groupBy("url").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.filter(F.datediff("hi", "lo") > 1).select(
        "url", F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("date"))
    return days.join(sites, ["url", "date"], "left_anti")


def subscriber_growth(kpi_by_site: DataFrame) -> DataFrame:
    """First and last known subscriber and article counts per site."""
    sites = kpi_by_site.filter(F.col("url").isNotNull())
    aggs = []
    for f in READING_FIELDS:
        known = F.col(f).isNotNull()
        aggs += [F.min(F.when(known, F.col("date"))).alias(f + "__fd"),
                 F.min_by(F.col(f), F.when(known, F.col("date"))).alias(f + "__fv"),
                 F.max(F.when(known, F.col("date"))).alias(f + "__ld"),
                 F.max_by(F.col(f), F.when(known, F.col("date"))).alias(f + "__lv")]
    per_url = sites.groupBy("url").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f + "__fd").alias("first_date"),
                              F.col(f + "__fv").alias("first_value"), F.col(f + "__ld").alias("last_date"),
                              F.col(f + "__lv").alias("last_value")) for f in READING_FIELDS])
    return (per_url.select("url", F.inline(rows))
            .filter(F.col("first_date").isNotNull())
            .withColumn("change", F.col("last_value") - F.col("first_value")))
