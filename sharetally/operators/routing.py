"""Parsing, routing by shape and quarantine of stored response bodies.

A body carries no type tag; its kind follows from the top-level keys it
holds, by the first matching rule:

1. has ``likes``                              -> ``twitter``
2. has ``eid``                                -> ``hatena`` (bookmarks)
3. ``entries`` holds a non-empty array        -> ``hatenastar`` (stars)
4. exactly two keys, one of them ``count``    -> ``pocket``
5. has ``og_object``                          -> ``facebook``
6. has ``last7days``                          -> ``analytics`` (page views)

A key holding ``null`` counts as present, a repeated key once.  The folder
(``service``) a body landed in is never consulted.

Every record ends in one of three states: ``ok`` (routed and processable),
``rejected`` (not exactly one JSON value, or routed but unprocessable, with a
reason) or ``dropped`` (the literal null, a non-object or an unknown shape).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetally.functions import json as J
from sharetally.functions.times import bookmark_time, utc_date

PAGEVIEW_RANGES = ("last7days", "last30days", "total")

# a key that each kind of body has
_NEEDED_KEY = {"twitter": "likes", "hatena": "eid", "hatenastar": "entries", "pocket": "count",
               "facebook": "og_object", "analytics": "last7days"}

OK, REJECTED, DROPPED = "ok", "rejected", "dropped"


def kind_of(v: Column, text: Column) -> Column:
    """Payload kind of a parsed body ``v`` of JSON text ``text``, or NULL
    when no rule matches.  ``v`` is an object exactly when it parsed and its
    text starts with ``{``."""
    is_obj = v.isNotNull() & text.rlike(r"\A[ \t\r\n]*\{")
    has_count = J.has(v, "$.count")
    return (F.when(~is_obj, F.lit(None).cast("string"))
            .when(J.has(v, "$.likes"), "twitter")
            .when(J.has(v, "$.eid"), "hatena")
            .when(J.has(v, "$.entries[0]"), "hatenastar")
            .when(has_count & (J.object_size(v) == 2), "pocket")
            .when(J.has(v, "$.og_object"), "facebook")
            .when(J.has(v, "$.last7days"), "analytics"))


def _integer_text(x: Column) -> Column:
    return J.is_string(x) & F.variant_get(x, "$", "string").rlike(r"\A\s*[+-]?[0-9]+\s*\z")


def report_rows(v: Column, rng: str) -> Column:
    """Rows of the first report of one page-view range, as ``array<variant>``."""
    return J.as_array(J.field(v, f"$.{rng}.reports[0].data.rows"))


def time_of_bookmark(b: Column) -> Column:
    """When a bookmark was made; NULL when that can't be read.  Only a JSON string
    has the form of a time, so its type needs no check."""
    return bookmark_time(F.try_variant_get(b, "$.timestamp", "string"))


def bookmarks(v: Column, fields: str) -> Column:
    """The bookmarks of a body as structs of the given fields; NULL when they are not
    an array.  Only these fields are read: elements kept as Variants would each be
    built anew, which takes longer than all else that is done with them."""
    return F.try_variant_get(v, "$.bookmarks", f"array<struct<{fields}>>")


def _bookmarks_fault(v: Column) -> Column:
    """What is wrong with a body's bookmarks.  The array is taken apart once:
    ``exists`` is NULL when there is none."""
    unreadable = F.exists(bookmarks(v, "timestamp:string"), lambda b: bookmark_time(b["timestamp"]).isNull()).cast("int")
    faults = F.array(F.lit(None).cast("string"), F.lit("a bookmark time is not year/month/day hour:minute"),
                     F.lit("bookmarks is not an array"))
    return F.get(faults, F.coalesce(unreadable, F.lit(2)))


def reject_reason(v: Column, kind: Column) -> Column:
    """Why a routed body cannot be processed; NULL when it can."""
    og = J.field(v, "$.og_object")
    bad_metric = F.lit(False)
    for rng in PAGEVIEW_RANGES:
        bad_metric = bad_metric | F.coalesce(
            F.exists(report_rows(v, rng),
                     lambda r: ~_integer_text(J.field(r, "$.metrics[0].values[0]"))),
            F.lit(False))
    return (F.when(kind == "pocket",
                   F.when(~J.is_string(J.field(v, "$.count")), "pocket count is not a JSON string"))
            .when(kind == "hatena",
                  F.when(~J.is_string(J.field(v, "$.requested_url")), "requested_url is not text")
                  .otherwise(_bookmarks_fault(v)))
            .when(kind == "hatenastar",
                  F.when(~J.is_string(J.field(v, "$.entries[0].uri")), "first entry has no text uri"))
            .when(kind == "facebook",
                  F.when(F.is_variant_null(og), F.lit(None).cast("string"))
                  .when(~J.is_object(og), "og_object is neither an object nor null")
                  .when(~J.has(og, "$.engagement.count"), "og_object has no engagement.count"))
            .when(kind == "analytics",
                  F.when(bad_metric, "a page-view metric value is not integer text")))


def classify(records: DataFrame, body: str = "body") -> DataFrame:
    """Add ``v`` (the parsed body), ``kind``, ``status`` and ``reason``.

    ``kind`` is set for ``ok`` and routed-but-rejected records; ``reason``
    is set exactly for rejected ones.  Records already classified pass
    through unchanged, so a job can classify once and share the result.
    The body is parsed once; ``kind`` and ``reason`` are computed once each
    from the parsed value.
    """
    if "status" in records.columns:
        return records
    parsed = J.with_parsed(records, body, "v")
    routed = J.computed_once(parsed, "kind", kind_of(F.col("v"), F.col(body)))
    reason = (F.when(F.col("v").isNull(), F.lit("not exactly one JSON value"))
              .when(F.col("kind").isNotNull(), reject_reason(F.col("v"), F.col("kind"))))
    checked = J.computed_once(routed, "reason", reason)
    status = (F.when(F.col("reason").isNotNull(), F.lit(REJECTED))
              .when(F.col("kind").isNull(), F.lit(DROPPED))
              .otherwise(F.lit(OK)))
    return checked.withColumn("status", status)


def usable(records: DataFrame, *kinds: str) -> DataFrame:
    """Records that routed and can be processed, optionally of some kinds.

    Only bodies that can be of these kinds are parsed: those with the text of a key
    that the kind needs, or with an escape that may stand for it."""
    if kinds and "status" not in records.columns:
        possible = F.contains("body", F.lit("\\u"))
        for kind in kinds:
            possible = possible | F.contains("body", F.lit(f'"{_NEEDED_KEY[kind]}"'))
        records = records.filter(possible)
    out = classify(records).filter(F.col("status") == OK)
    if kinds:
        out = out.filter(F.col("kind").isin(*kinds))
    return out


def route_by_shape(responses: DataFrame) -> DataFrame:
    """``seq, service, kind`` per distinct record whose keys match a rule,
    also where its values then make it a reject."""
    return (classify(responses).filter(F.col("kind").isNotNull())
            .select("seq", "service", "kind")
            .dropDuplicates(["seq"]))


def reject_records(responses: DataFrame) -> DataFrame:
    """Quarantined records: ``seq, service, body, reason``, one per distinct
    seq.  They reach no other output."""
    return (classify(responses)
            .filter(F.col("status") == REJECTED)
            .select("seq", "service", "body", "reason")
            .dropDuplicates(["seq"]))


# What article_rejects_by_reason calls the faults of each kind of body.
_KIND_FAULTS = {"pocket": "pocket_count", "hatenastar": "star_uri", "facebook": "facebook_count", "analytics": "pageview_value"}


def article_rejects_by_reason(responses: DataFrame) -> DataFrame:
    """Rejected records per service, UTC day of the fetch and short reason,
    which follows from the body's kind, not from the service."""
    fault = F.when(F.col("kind").isNull(), "not_json").when(
        F.col("kind") == "hatena", F.when(F.col("reason").startswith("a bookmark time"), "bookmark_time").otherwise("bookmark_shape"))
    for kind, name in _KIND_FAULTS.items():
        fault = fault.when(F.col("kind") == kind, name)
    return (classify(responses).filter(F.col("status") == REJECTED)
            .select("seq", "service", utc_date(F.col("fetched_at")).alias("day"), fault.alias("reason"))
            .dropDuplicates(["seq"]).groupBy("service", "day", "reason").agg(F.count(F.lit(1)).alias("rejected")))


def bookmark_time_rejects(responses: DataFrame) -> DataFrame:
    """Each impossible time in a bookmark body, as given: the bodies it makes
    rejects of lose all their bookmarks."""
    bodies = classify(responses).filter(
        (F.col("kind") == "hatena") & J.is_string(J.field(F.col("v"), "$.requested_url")) & J.is_array(J.field(F.col("v"), "$.bookmarks")))
    marks = bodies.select("seq", "service", "fetched_at", F.variant_get("v", "$.requested_url", "string").alias("url"),
                          F.posexplode(J.as_array(J.field(F.col("v"), "$.bookmarks"))).alias("ordinal", "b"))
    return (marks.filter(time_of_bookmark(F.col("b")).isNull())
            .select("seq", F.col("ordinal").cast("bigint").alias("ordinal"), "service", "fetched_at", "url",
                    J.as_text(J.field(F.col("b"), "$.timestamp")).alias("time_text"))
            .dropDuplicates(["seq", "ordinal"]))
