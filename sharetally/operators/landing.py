"""The response store and checks on it, and readings of stored pages.

The store holds, per object key (one per service and URL, and a single
slot for the page-view report), the response with the greatest
``fetched_at``, ties to the greater ``seq``.  The body is not checked: an
error page replaces a good body, as it does in the collectors.  Because the
newest fetch wins rather than the last arrival, replays and late rows are
harmless and any split of the log into runs gives the same store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetally.functions.html import entry_content_dd_texts, first_element_text
from sharetally.functions.numbers import decimal_text_to_long, leading_integer
from sharetally.functions.times import iso_utc_instant, utc_date, utc_instant_literal
from sharetally.functions.urls import hier_part
from sharetally.operators import routing
from sharetally.session import work_root
from sharetally.sources import parted

STORE_COLUMNS = ("object_key", "service", "url", "fetched_at", "seq", "body")
STORE_KEY = ["object_key"]
_STORE_SCHEMA = "object_key string, service string, url string, fetched_at timestamp, seq bigint, body string"
MAX_AGE = dt.timedelta(days=2)


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str], columns) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple, as ``columns``.
    ``max_by`` aggregates partially on the map side, so a hot key costs no
    more than one row per task in the exchange."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_w"))
    return agg.select(*keys, *[F.col("_w")[c].alias(c) for c in rest]).select(*columns)


def latest_responses(responses: DataFrame, columns: Sequence[str] = STORE_COLUMNS) -> DataFrame:
    """The store over the given rows: newest response per object key, with
    the ``columns`` wanted.  Without ``body`` no body is read or moved."""
    return latest_per_key(responses, "object_key", ["fetched_at", "seq"], columns)


def land_latest_responses(responses: DataFrame, store_root: str, writer: str | None = None,
                          parts: int = parted.PARTS) -> DataFrame:
    """Upsert ``responses`` into the store at ``store_root``.

    Only the parts of the store that get newer responses are written, by service;
    the next version takes the others over.  Rows that are in the store already,
    or came late, write nothing, and rows of a ``writer`` that has landed before
    are not merged again.  Returns the store as now readable.
    """
    spark = responses.sparkSession
    if not (writer and parted.is_written(spark, store_root, writer)):
        work_root(spark)
        newer = latest_responses(responses).checkpoint()
        held = parted.read_touched(store_root, newer, STORE_KEY)
        if held is not None:  # only keys and times are read of it
            place = F.struct("fetched_at", "seq")
            newer = newer.join(held.select(*STORE_KEY, place.alias("_held")), STORE_KEY, "left").filter(
                F.col("_held").isNull() | (place > F.col("_held"))).select(*STORE_COLUMNS)
        parted.update(store_root, newer, STORE_KEY, _replace, writer, partition_by=("service",), parts=parts)
    return read_store(spark, store_root)


def _replace(current: DataFrame | None, newer: DataFrame) -> DataFrame:
    if current is None:
        return newer
    return current.join(newer.select(*STORE_KEY), STORE_KEY, "left_anti").select(*STORE_COLUMNS).unionByName(newer)


def last_good_responses(responses: DataFrame, statuses: DataFrame) -> DataFrame:
    """The newest successful response of each object, and in
    ``newer_failures`` how many others came after it.

    A response succeeded if its HTTP status, by ``seq`` in ``statuses``, is
    200 to 299 and its body isn't empty.  Objects without one are left out.
    Responses are compared without their bodies, which are then looked up for the
    newest only."""
    places = ["object_key", "fetched_at", "seq"]
    succeeded = F.coalesce(F.col("status").between(200, 299), F.lit(False)) & F.col("filled")
    log = responses.select(*places, (F.col("body") != "").alias("filled")).join(statuses.select("seq", "status"), "seq", "left")
    good = latest_responses(log.filter(succeeded), places)
    failures = log.filter(~succeeded).select(*places).distinct()
    place = F.struct("fetched_at", "seq")
    newer = failures.withColumn("place", place).join(
        good.select("object_key", place.alias("good")), "object_key").filter("place > good").groupBy("object_key").agg(
        F.count(F.lit(1)).alias("newer_failures"))
    found = good.join(newer, "object_key", "left")
    # merged, as a compressed log looks small enough to broadcast
    return responses.filter("body != ''").join(found.hint("merge"), places).dropDuplicates(places).select(
        *STORE_COLUMNS, F.coalesce("newer_failures", F.lit(0)).cast("bigint").alias("newer_failures"))


def read_store(spark, store_root: str, version: int | None = None) -> DataFrame:
    """The newest or a given version of the store; empty before the first response."""
    df = parted.read(spark, store_root, version)
    return spark.createDataFrame([], _STORE_SCHEMA) if df is None else df.select(*STORE_COLUMNS)


def _hours_between(earlier: Column, later: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000)


def stale_latest_responses(latest: DataFrame, as_of: str | dt.datetime,
                           max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Stored objects whose response is strictly older than ``as_of -
    max_age``, with whole hours of age rounded down."""
    now = utc_instant_literal(as_of)
    cutoff_micros = F.unix_micros(now) - F.lit(int(max_age.total_seconds() * 1_000_000))
    return (latest.filter(F.unix_micros("fetched_at") < cutoff_micros)
            .select("object_key", "service", "url", "fetched_at",
                    F.floor(_hours_between(F.col("fetched_at"), now)).cast("bigint").alias("age_hours")))


def response_age_quantiles(latest: DataFrame, as_of: str | dt.datetime,
                           quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the age in hours of each service's stored
    responses; rank error at most ``1 / accuracy``."""
    now = utc_instant_literal(as_of)
    ages = latest.select("service", _hours_between(F.col("fetched_at"), now).alias("age"))
    q = ages.groupBy("service").agg(F.percentile_approx("age", list(quantiles), accuracy).alias("a"))
    qs = F.array(*[F.lit(float(x)) for x in quantiles])
    return q.select("service", F.posexplode("a").alias("i", "age_hours")).select(
        "service", F.element_at(qs, F.col("i") + 1).alias("q"), F.col("age_hours").cast("double"))


def list_objects(spark, pattern: str) -> DataFrame:
    """The objects stored under ``pattern`` as a listing: ``object_key,
    size_bytes, updated``.  Only what the file system knows of them is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern)
    updated = F.date_format(F.to_utc_timestamp("modificationTime", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return files.select(F.col("path").alias("object_key"), F.col("length").alias("size_bytes"), updated.alias("updated"))


def find_stale_objects(listing: DataFrame, as_of: str | dt.datetime,
                       max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Objects of a storage listing not updated within ``max_age`` before
    ``as_of``, compared to the second.  Unreadable times count as stale."""
    now = utc_instant_literal(as_of)
    cutoff = F.unix_seconds(now) - F.lit(int(max_age.total_seconds()))
    updated_at = iso_utc_instant(F.col("updated"))
    return (listing.withColumn("updated_at", updated_at)
            .filter(F.col("updated_at").isNull() | (F.unix_seconds("updated_at") < cutoff))
            .select("object_key", "size_bytes", "updated", "updated_at"))


class StaleObjectsError(RuntimeError):
    """Raised by :func:`check_fresh` when stale objects exist."""


def check_fresh(listing: DataFrame, as_of, error_path: str, max_age: dt.timedelta = MAX_AGE) -> None:
    """The freshness check: passes when no object is stale.  Otherwise the
    stale rows are written as JSON lines to ``error_path`` and the check
    fails with their number."""
    stale = find_stale_objects(listing, as_of, max_age)
    if stale.isEmpty():
        return
    stale.write.mode("overwrite").json(error_path)
    n = stale.count()
    raise StaleObjectsError(f"{n} stored objects are older than {max_age} at {as_of}; see {error_path}")


def about_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("url").endswith("/about"))


def extract_site_status(pages: DataFrame) -> DataFrame:
    """Subscriber and article counts read from stored ``/about`` pages."""
    about = about_pages(pages)
    subs = first_element_text(F.col("html"), "span", "about-subscription-count")
    entries = F.get(F.filter(entry_content_dd_texts(F.col("html")), lambda t: t.contains("記事")), 0)
    return about.select(
        "capture_id", F.regexp_replace("url", r"/about$", "").alias("url"), "fetched_at",
        leading_integer(subs).alias("subscribers"), leading_integer(entries).alias("entries"))


def extract_widget_counts(pages: DataFrame) -> DataFrame:
    """Save-button count of stored widget pages, as the pocket count of the
    article named in the page's ``url=`` parameter."""
    widgets = pages.filter(~F.col("url").endswith("/about"))
    article = F.regexp_extract("url", r"[?&]url=([^&]*)", 1)
    has_param = F.col("url").rlike(r"[?&]url=")
    text = first_element_text(F.col("html"), "span")
    return widgets.select(
        "capture_id", F.when(has_param, article).alias("article_url"), "fetched_at",
        text.alias("count_text")
    ).select("capture_id", "article_url", hier_part(F.col("article_url")).alias("hier_part"),
             "fetched_at", "count_text", decimal_text_to_long(F.col("count_text")).alias("value"))


def land_daily_snapshots(pages: DataFrame) -> DataFrame:
    """One site-status reading per site and UTC day: the latest capture of
    the day, its values kept even when NULL."""
    status = extract_site_status(pages).withColumn("date", utc_date(F.col("fetched_at")))
    latest = latest_per_key(status, ["url", "date"], ["fetched_at", "capture_id"],
                            ("url", "date", "subscribers", "entries"))
    return latest.select("date", "url", "subscribers", "entries", F.lit("hatenastatus").alias("service"))


def write_daily_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write readings partitioned by service and date, replacing only the
    dates present."""
    (snapshots.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("service", "date").parquet(path))


def error_responses_by_service(responses: DataFrame) -> DataFrame:
    """Records per folder service and UTC day, split into usable, rejected
    and dropped bodies; ``total = ok + rejected + dropped``."""
    status = (routing.classify(responses)
              .select("seq", "service", utc_date(F.col("fetched_at")).alias("day"), "status")
              .dropDuplicates(["seq"]))
    return status.groupBy("service", "day").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == routing.OK).alias("ok"),
        F.count_if(F.col("status") == routing.REJECTED).alias("rejected"),
        F.count_if(F.col("status") == routing.DROPPED).alias("dropped"))
