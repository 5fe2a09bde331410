"""Per-service metric rows, the long metric table and the article summary.

Metric rows of the five per-article services come from one projection:
each usable record yields an array of ``(metric, value)`` pairs that is
inlined, so the bodies are scanned and parsed once for all kinds.  Page-view
rows need a sum within each report and come from :mod:`pageviews`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetally.functions import json as J
from sharetally.functions.numbers import decimal_text_to_long
from sharetally.functions.urls import hier_part, host_of, path_hier_part
from sharetally.operators import pageviews, routing
from sharetally.schemas import COUNTERS

METRIC_COLUMNS = ("seq", "url", "hier_part", "service", "metric", "value")
SCALAR_KINDS = ("twitter", "pocket", "facebook", "hatena", "hatenastar")


def _pair(metric: str, value: Column) -> Column:
    return F.struct(F.lit(metric).alias("metric"), value.cast("bigint").alias("value"))


def _url(v: Column, kind: Column) -> Column:
    def text(path: str) -> Column:
        return F.variant_get(v, path, "string")
    return (F.when(kind.isin("twitter", "pocket"), text("$.url"))
            .when(kind == "facebook", text("$.id"))
            .when(kind == "hatena", text("$.requested_url"))
            .when(kind == "hatenastar", text("$.entries[0].uri")))


def _length_or_zero(x: Column) -> Column:
    return F.coalesce(F.array_size(J.as_array(x)), F.lit(0))


def _non_empty_comments(v: Column) -> Column:
    """Only the JSON string ``""`` reads as empty text."""
    return F.size(F.filter(routing.bookmarks(v, "comment:string"), lambda b: ~b["comment"].eqNullSafe(F.lit(""))))


def _pairs(v: Column, kind: Column) -> Column:
    og = J.field(v, "$.og_object")
    entry = "$.entries[0]"
    return (F.when(kind == "twitter", F.array(
                _pair("shared", J.json_integer(J.field(v, "$.count"))),
                _pair("likes", J.json_integer(J.field(v, "$.likes")))))
            .when(kind == "pocket", F.array(
                _pair("count", decimal_text_to_long(J.as_text(J.field(v, "$.count"))))))
            .when(kind == "facebook", F.array(
                _pair("share", F.when(F.is_variant_null(og), F.lit(0))
                      .otherwise(J.json_integer(J.field(og, "$.engagement.count"))))))
            .when(kind == "hatena", F.array(
                _pair("bookmark", J.integer_or_integer_text(J.field(v, "$.count"))),
                _pair("comments", _non_empty_comments(v))))
            .when(kind == "hatenastar", F.array(
                _pair("star", _length_or_zero(J.field(v, entry + ".stars"))),
                _pair("colorstar", _length_or_zero(J.field(v, entry + ".colored_stars"))))))


def _service(kind: Column) -> Column:
    return F.when(kind == "hatenastar", F.lit("hatena")).otherwise(kind)


def service_metric_rows(records: DataFrame, *kinds: str, dedupe: bool = True,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Metric rows of the per-article services for usable records of
    ``kinds`` (all five when none are given).  With ``dedupe``, a replayed
    record (same ``seq``) counts once.  ``carry`` names record columns to
    keep on each row."""
    ok = routing.usable(records, *(kinds or SCALAR_KINDS))
    url = _url(F.col("v"), F.col("kind"))
    rows = ok.select(
        "seq", *carry, url.alias("url"), _service(F.col("kind")).alias("service"),
        F.inline(_pairs(F.col("v"), F.col("kind"))),
    ).withColumn("hier_part", hier_part(F.col("url"))).select(*METRIC_COLUMNS, *carry)
    return rows.distinct() if dedupe else rows


def twitter_metrics(responses: DataFrame) -> DataFrame:
    """Share count and likes of each twitter body; a value that is not a
    JSON integer is NULL and the row stays."""
    return service_metric_rows(responses, "twitter")


def pocket_metrics(responses: DataFrame) -> DataFrame:
    """Save count of each pocket body: the count text as a long when it is
    all decimal digits of any script, else NULL."""
    return service_metric_rows(responses, "pocket")


def facebook_metrics(responses: DataFrame) -> DataFrame:
    """Share count of each facebook body, 0 when ``og_object`` is null."""
    return service_metric_rows(responses, "facebook")


def bookmark_metrics(responses: DataFrame) -> DataFrame:
    """Reported bookmark count and number of non-empty comments of each
    bookmark body, keyed by its ``requested_url``."""
    return service_metric_rows(responses, "hatena")


def star_metrics(responses: DataFrame) -> DataFrame:
    """Plain and coloured star counts of the first entry of each star body,
    under service ``hatena``."""
    return service_metric_rows(responses, "hatenastar")


_ELEMENT = "struct<metric:string,value:bigint,path:string,ordinal:bigint>"


def _pageview_elements(v: Column) -> Column:
    """The rows of the first report of each range of an analytics body as
    elements ``(range, views, path, ordinal)``."""
    parts = []
    for rng in routing.PAGEVIEW_RANGES:
        rows = routing.report_rows(v, rng)
        parts.append(F.coalesce(F.transform(rows, lambda row, i: F.struct(
            F.lit(rng).alias("metric"), pageviews.report_views(row).alias("value"),
            pageviews.report_path(row).alias("path"), i.cast("bigint").alias("ordinal"))),
            F.array().cast(f"array<{_ELEMENT}>")))
    return F.flatten(F.array(*parts))


def _elements(v: Column, kind: Column) -> Column:
    pairs = F.transform(_pairs(v, kind), lambda p: F.struct(
        p["metric"].alias("metric"), p["value"].alias("value"),
        F.lit(None).cast("string").alias("path"), F.lit(None).cast("bigint").alias("ordinal")))
    return F.when(kind == "analytics", _pageview_elements(v)).otherwise(pairs)


def metric_rows(responses: DataFrame, domain: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The long metric table: bag union of all per-service metric rows and
    the page-view rows of ``domain``.  Nothing is merged across records.

    One pass over the bodies: every usable record, whatever its kind,
    yields its elements from one generator (metric pairs, or one element
    per page-view report row).  Elements are made distinct, which drops
    replayed records, and summed per record, range and article key, which
    totals page views within a report; a per-service element is alone in
    its group.  The shuffle carries only these small rows, clustered by
    ``seq`` so both steps share it.
    """
    ok = routing.usable(responses)
    kind = F.col("kind")
    elems = ok.select("seq", *carry, _url(F.col("v"), kind).alias("url"), _service(kind).alias("service"),
                      F.inline(_elements(F.col("v"), kind)))
    key = F.when(F.col("service") == "analytics", path_hier_part(domain, F.col("path"))) \
        .otherwise(hier_part(F.col("url")))
    keyed = elems.select("seq", *carry, "url", key.alias("hier_part"), "service", "metric", "value", "ordinal")
    summed = (keyed.repartition("seq").distinct()
              .groupBy("seq", *carry, "url", "hier_part", "service", "metric")
              .agg(F.sum("value").cast("bigint").alias("value")))
    return summed.select(*METRIC_COLUMNS, *carry)


def summary_from_metric_rows(rows: DataFrame) -> DataFrame:
    """Pivot metric rows to one row per ``hier_part`` with the 11 counters.

    Each cell takes the value of the row of that service and metric with
    the greatest ``seq``, NULL values included; values are never added.
    ``max_by`` over a long ordering keeps the plan to one hash exchange with
    map-side partial aggregation, which also absorbs hot keys.
    """
    name = F.concat(F.col("service"), F.lit("_"), F.col("metric"))
    keyed = rows.filter(F.col("hier_part").isNotNull()).withColumn("counter", name)
    return keyed.groupBy("hier_part").agg(*[
        F.max_by("value", F.when(F.col("counter") == c, F.col("seq"))).alias(c) for c in COUNTERS
    ])


def article_summary(responses: DataFrame, domain: str) -> DataFrame:
    """One row per article key with the eleven counters, the later record
    winning each cell.  Replays need no dedupe here: a repeated ``seq`` has
    the same values."""
    return summary_from_metric_rows(metric_rows(responses, domain))


def site_totals(summary: DataFrame) -> DataFrame:
    """Sum of each counter over all summary rows; NULL for a column with no
    value, and for every column when there are no rows."""
    return summary.agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def site_totals_by_host(summary: DataFrame) -> DataFrame:
    """Counter totals and number of articles per site host."""
    host = host_of(F.col("hier_part"), "/?#")
    return summary.groupBy(host.alias("host")).agg(
        F.count(F.lit(1)).alias("articles"),
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def scheme_collisions(rows: DataFrame) -> DataFrame:
    """Article keys reached through more than one URL form (for example the
    http and https forms), whose counters overwrite each other."""
    pairs = (rows.filter((F.col("service") != "analytics") & F.col("url").isNotNull()
                         & F.col("hier_part").isNotNull())
             .select("hier_part", "url").distinct())
    return (pairs.groupBy("hier_part")
            .agg(F.count(F.lit(1)).alias("n_urls"), F.array_sort(F.collect_list("url")).alias("urls"))
            .filter(F.col("n_urls") >= 2))
