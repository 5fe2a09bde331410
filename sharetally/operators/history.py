"""Counter history from the response log and rankings over the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharetally.functions import json as J
from sharetally.functions.times import utc_date
from sharetally.operators import metrics, routing
from sharetally.operators.ranking import global_rank, top_k_per_group
from sharetally.schemas import COUNTERS
from sharetally.session import work_root

LEVEL_KEYS = ["hier_part", "service", "metric", "day"]


def daily_metric_levels(responses: DataFrame, domain: str) -> DataFrame:
    """Per article counter and UTC fetch day: the value fetched last that
    day (ties to the greater seq, NULL kept) and the number of records."""
    rows = metrics.metric_rows(responses, domain, carry=("fetched_at",))
    dated = rows.filter(F.col("hier_part").isNotNull()).withColumn("day", utc_date(F.col("fetched_at")))
    return dated.groupBy(*LEVEL_KEYS).agg(
        F.max_by("value", F.struct("fetched_at", "seq")).alias("value"),
        F.count(F.lit(1)).alias("fetches"))


def engagement_growth(levels: DataFrame) -> DataFrame:
    """Change of each counter from its previous fetched day; a series holds
    one row per day, so each window partition stays small."""
    w = Window.partitionBy("hier_part", "service", "metric").orderBy("day")
    prev = levels.select(*LEVEL_KEYS, "value", F.lag("day").over(w).alias("prev_day"),
                         F.lag("value").over(w).alias("prev_value"))
    return (prev.filter(F.col("prev_day").isNotNull())
            .select(*LEVEL_KEYS, "prev_day", "value", "prev_value",
                    (F.col("value") - F.col("prev_value")).alias("delta")))


def top_articles_per_counter(summary: DataFrame, k: int = 10) -> DataFrame:
    """For each counter, the ``k`` article keys with the largest value."""
    cells = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("value")) for c in COUNTERS])
    long = summary.select("hier_part", F.inline(cells)).filter(F.col("value").isNotNull())
    top = top_k_per_group(long, ["counter"], [F.col("value").desc(), F.col("hier_part").asc()],
                          k, spread=["hier_part"], rank_col="rank")
    return top.select("counter", "rank", "hier_part", "value")


def response_versions(responses: DataFrame) -> DataFrame:
    """The dated versions of each stored object: runs of neighbouring
    responses (by ``fetched_at``, then ``seq``) with the same body.

    Rows: ``object_key, first_seq, service, url, valid_from, valid_to, fetches,
    body``; ``valid_to`` is NULL for an object's newest version.  A replayed
    ``seq`` counts once.  Neighbours are found by joining on their place in one
    order of all responses, so the responses of one busy object are shared out
    among tasks; only digests of bodies are sorted.
    """
    log = responses.select("seq", "object_key", "fetched_at", F.unhex(F.sha2("body", 256)).alias("digest")).dropDuplicates(["seq"])
    placed = global_rank(log, [F.col("object_key"), F.col("fetched_at"), F.col("seq")], "place")
    before = placed.select((F.col("place") + 1).alias("place"), F.col("object_key").alias("_key"),
                           F.col("digest").alias("_digest"), F.lit(True).alias("_any"))
    same = (F.col("_any").isNotNull() & F.col("_key").eqNullSafe(F.col("object_key"))
            & F.col("_digest").eqNullSafe(F.col("digest")))
    starts = placed.join(before, "place", "left").filter(~same).select("seq", "object_key", "fetched_at", "place")
    numbered = global_rank(starts, [F.col("place")], "version")
    after = numbered.select((F.col("version") - 1).alias("version"), F.col("object_key").alias("_key"),
                            F.col("fetched_at").alias("_from"), F.col("place").alias("_place"))
    versions = numbered.join(after, "version", "left").select(
        "seq", F.col("fetched_at").alias("valid_from"),
        F.when(F.col("_key").eqNullSafe(F.col("object_key")), F.col("_from")).alias("valid_to"),
        (F.coalesce("_place", F.lit(placed.count())) - F.col("place")).alias("fetches"))
    bodies = responses.select("seq", "object_key", "service", "url", "body")
    # merged, as a compressed log looks small enough to broadcast
    return versions.join(bodies.hint("merge"), "seq").dropDuplicates(["seq"]).select(
        "object_key", F.col("seq").alias("first_seq"), "service", "url", "valid_from", "valid_to", "fetches", "body")


def totals_history(responses: DataFrame, domain: str, site_url: str) -> DataFrame:
    """Site totals as they stood at the end of each UTC day, from the first
    fetch to the last, days without fetches included.

    A day changes an article's counter if it brings a record with a greater
    ``seq`` than all days before.  Those changes are added up by day and then
    over the days, so no day reads the log again.
    """
    rows = metrics.metric_rows(responses, domain, carry=("fetched_at",)).filter(F.col("hier_part").isNotNull())
    daily = rows.groupBy("hier_part", F.concat("service", F.lit("_"), "metric").alias("counter"),
                         utc_date(F.col("fetched_at")).alias("date")).agg(F.max(F.struct("seq", "value")).alias("last"))
    series = Window.partitionBy("hier_part", "counter").orderBy("date")
    level = daily.withColumn("level", F.max("last").over(series)["value"])
    before = F.lag("level").over(series)
    changes = level.select(
        "date", "counter", (F.coalesce("level", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("change"),
        (F.col("level").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("known"))
    by_day = changes.groupBy("date").agg(
        *[F.sum(F.when(F.col("counter") == c, F.col("change"))).alias(c) for c in COUNTERS],
        *[F.sum(F.when(F.col("counter") == c, F.col("known"))).alias(c + "__known") for c in COUNTERS])
    span = responses.agg(utc_date(F.min("fetched_at")).alias("lo"), utc_date(F.max("fetched_at")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    return days.join(by_day, "date", "left").select("date", F.lit(site_url).alias("url"), *[
        F.when(F.sum(c + "__known").over(so_far) > 0, F.sum(c).over(so_far)).cast("bigint").alias(c) for c in COUNTERS])


def bookmark_history(responses: DataFrame) -> DataFrame:
    """One row per bookmark ever fetched: ``url, user, timestamp, comment, tags,
    first_seen, last_seen, withdrawn_at``.

    A bookmark is withdrawn by the first usable record of its url that comes
    after the last one holding it; error pages withdraw nothing.  Comment and tags
    are those of the last record.  Records count by their fetch times, so late and
    replayed ones change nothing."""
    work_root(responses.sparkSession)
    ok = routing.usable(responses, "hatena")
    marks = F.posexplode_outer(J.as_array(J.field(F.col("v"), "$.bookmarks"))).alias("ordinal", "b")
    rows = ok.select("seq", "fetched_at", F.variant_get("v", "$.requested_url", "string").alias("url"), marks).select(
        "seq", "fetched_at", "url", "ordinal", F.variant_get("b", "$.user", "string").alias("user"),
        F.variant_get("b", "$.comment", "string").alias("comment"),
        routing.time_of_bookmark(F.col("b")).alias("timestamp"),
        F.try_variant_get("b", "$.tags", "array<string>").alias("tags")).checkpoint()  # an empty list gives one row
    after = F.lead("fetched_at").over(Window.partitionBy("url").orderBy("fetched_at", "seq"))
    records = rows.select("url", "fetched_at", "seq").distinct().withColumn("after", after)
    last = F.max_by(F.struct("comment", "tags", "fetched_at", "seq"), F.struct("fetched_at", "seq", -F.col("ordinal")))
    found = rows.where("ordinal IS NOT NULL AND seq IS NOT NULL").groupBy("url", "user", "timestamp").agg(
        F.min("fetched_at").alias("first_seen"), last.alias("last"))
    # only the last record of each bookmark is looked up, so the many fetches of a bookmark are moved as one row for each task;
    # merged, as Spark takes the rows for much smaller than they are and would broadcast them
    same_record = ((F.col("b.last.seq") == F.col("r.seq")) & (F.col("b.url") == F.col("r.url"))
                   & F.col("b.last.fetched_at").eqNullSafe(F.col("r.fetched_at")))
    return found.alias("b").join(records.alias("r").hint("merge"), same_record).select(
        "b.url", "user", "timestamp", "last.comment", "last.tags", "first_seen", F.col("last.fetched_at").alias("last_seen"),
        F.col("after").alias("withdrawn_at"))
