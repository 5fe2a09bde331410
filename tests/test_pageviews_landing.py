"""Page-view ranges, the staleness cutoff and readings of stored pages."""

import datetime as dt

from sharetally.operators import landing, pageviews


def test_trailing_range_bounds(spark):
    as_of = dt.date(2024, 12, 1)
    days = [0, 1, 8, 9, 31, 32]
    hits = spark.createDataFrame(
        [(i, dt.datetime.combine(as_of - dt.timedelta(days=d), dt.time(12)), "/p", "c") for i, d in enumerate(days)]
        + [(0, dt.datetime.combine(as_of, dt.time(12)), "/p", "c")],
        "hit_id bigint, ts timestamp_ntz, path string, client_id string")
    got = {r.range: r.views for r in pageviews.trailing_pageviews(hits, as_of).collect()}
    assert got == {"last7days": 2, "last30days": 4, "total": 5}


def test_cap_keeps_most_viewed(spark):
    report = spark.createDataFrame([("total", f"/p{i}", i % 7) for i in range(40)] + [("last7days", "/x", 1)],
                                   "range string, path string, views bigint")
    capped = pageviews.cap_report_rows(report, limit=5).collect()
    tops = sorted((r.rank, r.path) for r in capped if r.range == "total")
    assert [p for _, p in tops] == ["/p13", "/p20", "/p27", "/p34", "/p6"]
    assert len([r for r in capped if r.range == "last7days"]) == 1


def test_stale_cutoff_to_the_second(spark):
    listing = spark.createDataFrame([
        ("a", 1, "2024-11-29T00:00:00Z"), ("b", 1, "2024-11-28T23:59:59Z"), ("c", 1, "2024-11-28T23:59:59.500Z"),
        ("d", 1, "2024-11-30T10:00:00Z"), ("e", 1, "garbled")], "object_key string, size_bytes bigint, updated string")
    stale = sorted(r.object_key for r in landing.find_stale_objects(listing, "2024-12-01T00:00:00Z").collect())
    assert stale == ["b", "c", "e"]


def test_site_status_reading(spark):
    pages = spark.createDataFrame([
        (1, "https://a.blogs.example/about", dt.datetime(2024, 11, 1, 3),
         '<html><span class="about-subscription-count">50人</span><div class="entry-content"><dl>'
         '<dt>x</dt><dd>2019</dd><dt>y</dt><dd>1,234 記事</dd></dl></div></html>'),
        (2, "https://b.blogs.example/about", dt.datetime(2024, 11, 1, 3),
         '<span class="x about-subscription-count">人50</span>'),
        (3, "https://w.example/button?url=https%3A%2F%2Fexample.com%2Fentry%2F1&s=1", dt.datetime(2024, 11, 1),
         "<div><span><b>１２</b></span><span>9</span></div>"),
    ], "capture_id bigint, url string, fetched_at timestamp, html string")
    status = {r.url: (r.subscribers, r.entries) for r in landing.extract_site_status(pages).collect()}
    assert status == {"https://a.blogs.example": (50, 1), "https://b.blogs.example": (None, None)}
    widget = landing.extract_widget_counts(pages).collect()
    assert [(r.count_text, r.value) for r in widget] == [("１２", 12)]


def test_latest_response_wins_by_fetch_time(spark):
    rows = spark.createDataFrame([
        (1, "twitter", "u", dt.datetime(2024, 11, 2), "k1", "new"),
        (2, "twitter", "u", dt.datetime(2024, 11, 1), "k1", "late"),
        (3, "twitter", "u", dt.datetime(2024, 11, 1), "k2", "a"),
        (3, "twitter", "u", dt.datetime(2024, 11, 1), "k2", "a"),
    ], "seq bigint, service string, url string, fetched_at timestamp, object_key string, body string")
    got = {r.object_key: r.body for r in landing.latest_responses(rows).collect()}
    assert got == {"k1": "new", "k2": "a"}
