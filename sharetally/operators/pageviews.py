"""Page-view reports and page-hit analytics.

Two inputs carry page views: analytics bodies in the response log (one
report per range, rows of path and views) and the raw ``page_hits`` of the
main site.  A double-sent beacon repeats a hit exactly, so hits are counted
by distinct ``hit_id``: rows are first grouped by (key, hit_id), which
spreads even the hottest path over many tasks, and then counted per key
with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetally.functions import json as J
from sharetally.functions.times import as_date
from sharetally.functions.urls import path_hier_part
from sharetally.operators import routing
from sharetally.operators.ranking import top_k_per_group

SINCE = "2013-03-01"


def report_path(row: Column) -> Column:
    """Path of one page-view report row."""
    return F.variant_get(row, "$.dimensions[0]", "string")


def report_views(row: Column) -> Column:
    """Views of one page-view report row, from its integer text."""
    return F.trim(F.variant_get(row, "$.metrics[0].values[0]", "string")).try_cast("bigint")


def flatten_pageview_report(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of the first report of each range of every usable
    analytics body: ``seq, range, ordinal, path, views``.  A replayed record
    counts once.  ``carry`` names record columns to keep on each row."""
    ok = routing.usable(responses, "analytics")
    ranges = F.array(*[F.struct(F.lit(r).alias("range"), routing.report_rows(F.col("v"), r).alias("rows"))
                       for r in routing.PAGEVIEW_RANGES])
    per_range = ok.select("seq", *carry, F.inline(ranges))
    rows = per_range.select("seq", *carry, "range", F.posexplode("rows").alias("ordinal", "row"))
    return (rows.select(
                "seq", *carry, "range", F.col("ordinal").cast("bigint").alias("ordinal"),
                report_path(F.col("row")).alias("path"),
                report_views(F.col("row")).alias("views"))
            .dropDuplicates(["seq", "range", "ordinal"]))


def pageviews_by_path(report: DataFrame, domain: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Page-view metric rows per article key and range, summed within each
    report and never across reports (``seq`` is part of the key)."""
    key = path_hier_part(domain, F.col("path"))
    return (report.groupBy("seq", *carry, "range", key.alias("hier_part"))
            .agg(F.sum("views").cast("bigint").alias("value"))
            .select("seq", F.lit(None).cast("string").alias("url"), "hier_part",
                    F.lit("analytics").alias("service"), F.col("range").alias("metric"), "value", *carry))


def distinct_hits(hits: DataFrame, *keys: str | Column) -> DataFrame:
    """One row per (keys, hit_id); copies of a hit are identical, so any of
    their other values stand for the hit."""
    return hits.groupBy(*keys, "hit_id").agg(F.first("client_id").alias("client_id"),
                                            F.min("ts").alias("ts"))


def trailing_pageviews(hits: DataFrame, as_of: str | dt.date, since: str | dt.date = SINCE) -> DataFrame:
    """Views per verbatim path over the trailing 8-day and 31-day ranges and
    all time since ``since``, each ending the day before ``as_of``, both
    ends inclusive.  Paths without hits in a range give no row there."""
    end = as_date(as_of)
    start = as_date(since)
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    window = hits.filter((F.col("ts") >= F.lit(lo).cast("timestamp_ntz"))
                         & (F.col("ts") < F.lit(hi).cast("timestamp_ntz")))
    per_hit = distinct_hits(window, "path")
    counts = per_hit.groupBy("path").agg(
        F.count_if(F.to_date("ts") >= F.lit(end - dt.timedelta(days=8))).alias("last7days"),
        F.count_if(F.to_date("ts") >= F.lit(end - dt.timedelta(days=31))).alias("last30days"),
        F.count(F.lit(1)).alias("total"))
    return (counts.unpivot("path", ["last7days", "last30days", "total"], "range", "views")
            .filter(F.col("views") > 0)
            .select("range", "path", F.col("views").cast("bigint").alias("views")))


def cap_report_rows(report: DataFrame, limit: int = 5000) -> DataFrame:
    """At most ``limit`` most-viewed paths per range, ranked by views
    descending then path; the rank is 1-based."""
    return top_k_per_group(report, ["range"], [F.col("views").desc(), F.col("path").asc()],
                           limit, spread=["path"], rank_col="rank")


def path_key(path: Column) -> Column:
    """Path cut before its first ``?`` or ``#``; case and trailing slash kept."""
    return F.regexp_extract(path, r"^([^?#]*)", 1)


def pageview_daily_counts(hits: DataFrame) -> DataFrame:
    """Views and distinct visitors per normalised path and calendar day of
    the stored local time."""
    keyed = hits.select(path_key(F.col("path")).alias("path_key"),
                        F.to_date("ts").alias("day"), "hit_id", "client_id", "ts")
    per_hit = distinct_hits(keyed, "path_key", "day")
    return per_hit.groupBy("path_key", "day").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("client_id").alias("visitors"))


def approx_daily_visitors(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct hits and approximately distinct visitors per day."""
    per_hit = distinct_hits(hits.withColumn("day", F.to_date("ts")), "day")
    return per_hit.groupBy("day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.approx_count_distinct("client_id", rsd).cast("double").alias("visitors_approx"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_pageview_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the daily views
    counts; rank error at most ``1 / accuracy``."""
    qs = daily.agg(F.percentile_approx("views", list(QUANTILES), accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"))


def approx_top_paths(hits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed verbatim paths.  The counts are exact distinct
    hits, which meets any error bound an estimate would be held to."""
    per_path = distinct_hits(hits, "path").groupBy("path").agg(F.count(F.lit(1)).alias("views_approx"))
    top = top_k_per_group(per_path, [], [F.col("views_approx").desc(), F.col("path").asc()],
                          k, spread=["path"], rank_col="_rank")
    return top.select("path", F.col("views_approx").cast("bigint"))
