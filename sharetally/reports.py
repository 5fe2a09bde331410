"""Ready-made runs over a folder of the collector's tables.

Each function takes a session and the folder holding the stored tables and
returns the DataFrame of one report, with the parameters the operations
team uses by default (main site ``blog.example.net``, as of the end of the
collection span).  They are thin compositions of the operators; pass other
parameters by calling the operators directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetally.operators import (details, forecast, history, landing, messages, metrics, pageviews, readers,
                                  refresh, routing, timeseries)
from sharetally.plans import daily_kpi as daily_kpi_plan
from sharetally.plans import engagement as engagement_plan
from sharetally.plans import erasure as erasure_plan
from sharetally.plans import history as history_plan
from sharetally.plans import refresh as refresh_plan
from sharetally.session import fresh_dir, prepare
from sharetally.sources import tables
from sharetally.streaming import common as stream_common
from sharetally.streaming import jobs as stream_jobs

DOMAIN = "blog.example.net"
SITE_URL = "https://blog.example.net"
AS_OF_INSTANT = "2024-12-01T00:00:00Z"
AS_OF_DAY = "2024-12-01"
SNAPSHOT_DAY = "2024-11-30"
USERS_TO_ERASE = ("kurokuma", "tanuki_reader")


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return tables.responses(prepare(spark), folder)


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return landing.latest_responses(_responses(spark, folder))


def _halves(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The response log, and the ``seq`` at which its newer half begins."""
    cut = tables.read_table(spark, folder, "responses", "seq").agg(F.percentile_approx("seq", 0.5)).first()[0]
    return _responses(spark, folder), cut or 0


def _ages(spark: SparkSession, folder: str) -> DataFrame:
    """The store without its bodies."""
    columns = ("object_key", "service", "url", "fetched_at", "seq")
    return landing.latest_responses(tables.read_table(spark, folder, "responses", *columns), columns)


# -- routing and metric rows over the whole log -----------------------------

def route_by_shape(spark, folder):
    return routing.route_by_shape(_responses(spark, folder))


def reject_records(spark, folder):
    return routing.reject_records(_responses(spark, folder))


def article_rejects_by_reason(spark, folder):
    return routing.article_rejects_by_reason(_responses(spark, folder))


def bookmark_time_rejects(spark, folder):
    return routing.bookmark_time_rejects(_responses(spark, folder))


def twitter_metrics(spark, folder):
    return metrics.twitter_metrics(_responses(spark, folder))


def pocket_metrics(spark, folder):
    return metrics.pocket_metrics(_responses(spark, folder))


def facebook_metrics(spark, folder):
    return metrics.facebook_metrics(_responses(spark, folder))


def bookmark_metrics(spark, folder):
    return metrics.bookmark_metrics(_responses(spark, folder))


def star_metrics(spark, folder):
    return metrics.star_metrics(_responses(spark, folder))


def flatten_pageview_report(spark, folder):
    return pageviews.flatten_pageview_report(_responses(spark, folder))


def pageviews_by_path(spark, folder):
    return pageviews.pageviews_by_path(pageviews.flatten_pageview_report(_responses(spark, folder)), DOMAIN)


def metric_rows(spark, folder):
    return metrics.metric_rows(_responses(spark, folder), DOMAIN)


def article_summary(spark, folder):
    return metrics.article_summary(_responses(spark, folder), DOMAIN)


def site_totals(spark, folder):
    return metrics.site_totals(article_summary(spark, folder))


def site_totals_by_host(spark, folder):
    return metrics.site_totals_by_host(article_summary(spark, folder))


def scheme_collisions(spark, folder):
    return metrics.scheme_collisions(metrics.metric_rows(_responses(spark, folder), DOMAIN))


def error_responses_by_service(spark, folder):
    return landing.error_responses_by_service(_responses(spark, folder))


# -- detail rows over the whole log -------------------------------------------

def bookmark_rows(spark, folder):
    return details.bookmark_rows(_responses(spark, folder))


def comment_rows(spark, folder):
    return details.comment_rows(bookmark_rows(spark, folder))


def tag_rows(spark, folder):
    return details.tag_rows(bookmark_rows(spark, folder))


def star_rows(spark, folder):
    return details.star_rows(_responses(spark, folder))


# -- reports over the store (latest response per object) ---------------------

def tag_popularity(spark, folder):
    return details.tag_popularity(details.tag_rows(details.bookmark_rows(_store(spark, folder))))


def top_bookmark_users(spark, folder):
    return details.top_bookmark_users(details.bookmark_rows(_store(spark, folder)))


def bookmarks_per_day(spark, folder):
    return details.bookmarks_per_day(details.bookmark_rows(_store(spark, folder)))


def star_givers(spark, folder):
    return details.star_givers(_store(spark, folder))


def approx_distinct_bookmarkers(spark, folder):
    return details.approx_distinct_bookmarkers(details.bookmark_rows(_store(spark, folder)))


def stale_latest_responses(spark, folder):
    return landing.stale_latest_responses(_ages(spark, folder), AS_OF_INSTANT)


def response_age_quantiles(spark, folder):
    return landing.response_age_quantiles(_ages(spark, folder), AS_OF_INSTANT)


# -- page hits ----------------------------------------------------------------

def trailing_pageviews(spark, folder):
    return pageviews.trailing_pageviews(tables.page_hits(spark, folder), AS_OF_DAY)


def cap_report_rows(spark, folder):
    return pageviews.cap_report_rows(trailing_pageviews(spark, folder))


def pageview_daily_counts(spark, folder):
    return pageviews.pageview_daily_counts(tables.page_hits(spark, folder))


def reader_visits_job(spark, folder):
    return readers.reader_visits(tables.page_hits(spark, folder))


def reader_retention(spark, folder):
    return readers.reader_retention(tables.page_hits(spark, folder))


def related_articles_job(spark, folder):
    return readers.related_articles(tables.page_hits(spark, folder))


def approx_trailing_visitors(spark, folder):
    """Distinct visitors over the trailing ranges, from daily state that is
    written first and answers any other range as well."""
    path = fresh_dir(spark, "daily-visitors") + "/state"
    readers.daily_visitors(tables.page_hits(spark, folder)).write.parquet(path)
    return readers.visitors_in_ranges(spark.read.schema(readers.VISITOR_STATE).parquet(path), readers.trailing_ranges(AS_OF_DAY))


def approx_daily_visitors(spark, folder):
    return pageviews.approx_daily_visitors(tables.page_hits(spark, folder))


def approx_pageview_quantiles(spark, folder):
    return pageviews.approx_pageview_quantiles(pageview_daily_counts(spark, folder))


def approx_top_paths(spark, folder):
    return pageviews.approx_top_paths(tables.page_hits(spark, folder))


# -- stored pages and listing -------------------------------------------------

def find_stale_objects(spark, folder):
    return landing.find_stale_objects(tables.object_listing(spark, folder), AS_OF_INSTANT)


def extract_site_status(spark, folder):
    return landing.extract_site_status(tables.rendered_pages(spark, folder))


def extract_widget_counts(spark, folder):
    return landing.extract_widget_counts(tables.rendered_pages(spark, folder))


# -- time series --------------------------------------------------------------

def daily_kpi(spark, folder):
    return timeseries.daily_kpi(tables.snapshot_lines(prepare(spark), folder))


def daily_kpi_by_site(spark, folder):
    return timeseries.daily_kpi_by_site(tables.snapshot_lines(prepare(spark), folder))


def snapshot_rejects(spark, folder):
    return timeseries.snapshot_rejects(tables.snapshot_lines(prepare(spark), folder))


def kpi_day_over_day(spark, folder):
    return timeseries.kpi_day_over_day(daily_kpi(spark, folder))


def snapshot_gaps(spark, folder):
    return timeseries.snapshot_gaps(daily_kpi_by_site(spark, folder))


def subscriber_growth(spark, folder):
    return timeseries.subscriber_growth(daily_kpi_by_site(spark, folder))


def totals_snapshot(spark, folder):
    """The totals snapshot, written to a fresh snapshot folder (replacing
    only its date) and read back."""
    snap = timeseries.totals_snapshot(article_summary(spark, folder), SNAPSHOT_DAY, SITE_URL)
    path = fresh_dir(spark, "totals-snapshot")
    timeseries.write_totals_snapshot(snap, path)
    return spark.read.parquet(path).select(*snap.columns)


def land_daily_snapshots(spark, folder):
    """Site-status readings per site and day, written partitioned by
    service and date to a fresh folder and read back."""
    snaps = landing.land_daily_snapshots(tables.rendered_pages(spark, folder))
    path = fresh_dir(spark, "daily-snapshots")
    landing.write_daily_snapshots(snaps, path)
    return spark.read.parquet(path).select(*snaps.columns)


# -- refresh planning -----------------------------------------------------------

def _articles(spark, folder):
    return refresh.scan_article_catalog(tables.article_catalog(prepare(spark), folder))


def scan_article_catalog(spark, folder):
    return _articles(spark, folder)


def catalog_rejects(spark, folder):
    return refresh.catalog_rejects(tables.article_catalog(prepare(spark), folder))


def filter_articles(spark, folder):
    return refresh.filter_articles(_articles(spark, folder))


def order_articles(spark, folder):
    return refresh.order_articles(filter_articles(spark, folder))


def assign_slots(spark, folder):
    return refresh.assign_slots(order_articles(spark, folder))


def select_slot(spark, folder):
    """The articles of every hourly slot, 0 to 23, in one table."""
    return refresh.select_slots(assign_slots(spark, folder), range(refresh.SLOTS))


def fan_out_tasks(spark, folder):
    """Tasks of every hourly slot, 0 to 23, in one table."""
    return refresh.fan_out_tasks(refresh.select_slots(assign_slots(spark, folder), range(refresh.SLOTS)))


def build_requests(spark, folder):
    tasks = refresh.fan_out_tasks(filter_articles(spark, folder))
    return refresh.build_requests(tasks, tables.request_templates(spark, folder)).select(
        "line_no", "url", "service", "request_url", "object_key")


def refresh_tasks_job(spark, folder):
    """The request tables of all 24 hourly slots of a day, in one run."""
    return refresh_plan.refresh_tasks_job(spark, folder, fresh_dir(spark, "refresh") + "/out",
                                          list(range(refresh.SLOTS)))


def catalog_duplicates(spark, folder):
    return refresh.catalog_duplicates(_articles(spark, folder))


def article_engagement_report(spark, folder):
    return refresh.article_engagement_report(_articles(spark, folder), article_summary(spark, folder))


def uncollected_articles(spark, folder):
    return refresh.uncollected_articles(filter_articles(spark, folder), tables.responses(spark, folder))


# -- history of counters --------------------------------------------------------

def daily_metric_levels(spark, folder):
    return history.daily_metric_levels(_responses(spark, folder), DOMAIN)


def engagement_growth(spark, folder):
    return history.engagement_growth(daily_metric_levels(spark, folder))


def erase_users_job(spark, folder):
    return erasure_plan.erase_users_job(spark, folder, fresh_dir(spark, "erasure") + "/out", USERS_TO_ERASE)


def bookmark_history_job(spark, folder):
    return history.bookmark_history(_responses(spark, folder))


def top_articles_per_counter(spark, folder):
    return history.top_articles_per_counter(article_summary(spark, folder))


def pageview_forecast(spark, folder):
    return forecast.pageview_forecast(pageview_daily_counts(spark, folder))


# -- messages ---------------------------------------------------------------------

def unanswered_tasks(spark, folder):
    decoded = messages.decoded_requests(tables.task_messages(prepare(spark), folder))
    return messages.unanswered_tasks(decoded, tables.responses(spark, folder))


# -- jobs -------------------------------------------------------------------------

def engagement_job(spark, folder):
    return engagement_plan.engagement_job(spark, folder, fresh_dir(spark, "engagement") + "/out", env="dev",
                                          domain=DOMAIN)


def engagement_refresh_job(spark, folder):
    """The summary kept up to date with the store: the older half of the log is
    landed and summarised, then the newer half, of which only the objects that
    changed are parsed."""
    responses, cut = _halves(spark, folder)
    root = fresh_dir(spark, "engagement-refresh")
    for part in (F.col("seq") < cut, F.col("seq") >= cut):
        landing.land_latest_responses(responses.filter(part), root + "/store")
        found = engagement_plan.refresh_engagement(spark, root + "/store", root + "/state", DOMAIN)
    return found["summary"]


def daily_kpi_job(spark, folder):
    return daily_kpi_plan.daily_kpi_job(spark, folder, fresh_dir(spark, "daily-kpi") + "/out", env="prod")


def response_history_job(spark, folder):
    return history_plan.response_history_job(spark, folder, fresh_dir(spark, "response-history") + "/versions")


def totals_history_job(spark, folder):
    return history_plan.totals_history_job(spark, folder, fresh_dir(spark, "totals-history") + "/totals", SITE_URL, DOMAIN)


def recollect_requests_job(spark, folder):
    return refresh_plan.recollect_requests_job(spark, folder, fresh_dir(spark, "recollect") + "/out", AS_OF_INSTANT)


def land_latest_responses(spark, folder):
    """The store built in two upserts (older and newer half of the log by
    seq), then a rerun of the second; equal to one run over everything."""
    responses, cut = _halves(spark, folder)
    root = fresh_dir(spark, "store")
    landing.land_latest_responses(responses.filter(F.col("seq") < cut), root)
    landing.land_latest_responses(responses.filter(F.col("seq") >= cut), root)
    return landing.land_latest_responses(responses.filter(F.col("seq") >= cut), root)


def last_good_store_job(spark, folder):
    """The newest successful response of each object, written partitioned by
    service to a new store and read back."""
    log = tables.read_table(spark, folder, "responses", *landing.STORE_COLUMNS)
    good = landing.last_good_responses(log, tables.read_table(spark, folder, "response_status", "seq", "status"))
    path = fresh_dir(spark, "last-good") + "/store"
    good.write.partitionBy("service").parquet(path)
    return spark.read.schema(good.schema).parquet(path).select(*good.columns)


def incremental_summary_merge(spark, folder):
    """Summary state folded from the older half of the log, then from the
    newer half.  The log lies in the order of ``seq``, so each half is dealt anew:
    else the tasks that read the other half would have nothing to parse."""
    responses, cut = _halves(spark, folder)
    root = fresh_dir(spark, "summary-state")
    for name, part in (("older", F.col("seq") < cut), ("newer", F.col("seq") >= cut)):
        stream_jobs.fold_summary(root, responses.filter(part).repartition("seq"), DOMAIN, name)
    return stream_jobs.read_summary(spark, root)


# -- streams, run to the end of the table -----------------------------------------

def _stream(spark, folder, name):
    path = tables.table_path(folder, name)
    return stream_common.read_stream(spark, path, spark.read.parquet(path).schema)


def stream_latest_responses(spark, folder):
    root = fresh_dir(spark, "stream-store")
    stream_jobs.stream_latest_responses(_stream(spark, folder, "responses"), root + "/store", root + "/_checkpoint")
    return landing.read_store(spark, root + "/store")


def stream_article_summary(spark, folder):
    prepare(spark)
    root = fresh_dir(spark, "stream-summary")
    stream_jobs.stream_article_summary(_stream(spark, folder, "responses"), DOMAIN, root + "/state",
                                       root + "/rejects", root + "/_checkpoint")
    return stream_jobs.read_summary(spark, root + "/state")


def stream_daily_kpi(spark, folder):
    prepare(spark)
    root = fresh_dir(spark, "stream-kpi")
    stream_jobs.stream_daily_kpi(_stream(spark, folder, "snapshot_lines"), root + "/state", root + "/rejects",
                                 root + "/_checkpoint")
    return stream_jobs.read_daily_kpi(spark, root + "/state")


def stream_task_requests(spark, folder):
    prepare(spark)
    root = fresh_dir(spark, "stream-requests")
    stream_jobs.stream_task_requests(_stream(spark, folder, "task_messages"), tables.request_templates(spark, folder),
                                     root + "/requests", root + "/rejects", root + "/_checkpoint")
    return spark.read.parquet(root + "/requests").select(*messages.REQUEST_COLUMNS)


def dedupe_task_messages(spark, folder):
    root = fresh_dir(spark, "stream-dedupe")
    stream_jobs.dedupe_task_messages(_stream(spark, folder, "task_messages"), root + "/messages", root + "/_checkpoint")
    return spark.read.parquet(root + "/messages").select(*stream_jobs.DEDUPED_SCHEMA.fieldNames())


def stream_daily_pageviews(spark, folder):
    root = fresh_dir(spark, "stream-pageviews")
    stream_jobs.stream_daily_pageviews(_stream(spark, folder, "page_hits"), root + "/state", root + "/_checkpoint")
    return stream_jobs.read_daily_pageviews(spark, root + "/state")
