"""Refresh order with equal dates, the forecast, and stores shared by batch
runs and streams.  All rows are made up for the tests."""

import datetime as dt

from sharetally.operators import forecast, landing, routing

from response_logs import responses_df


def test_forecast_covers_every_article_and_beats_a_plain_mean(spark):
    start = dt.date(2024, 1, 1)
    views = {"/entry/a": lambda d: 10 + 30 * (d.weekday() == 6), "/entry/b": lambda d: 5}
    rows = [(p, start + dt.timedelta(days=i), int(f(start + dt.timedelta(days=i)))) for p, f in views.items() for i in range(70)]
    rows += [("/entry/old", start, 4), ("/about", start, 9)]
    daily = spark.createDataFrame(rows, "path_key string, day date, views bigint")
    end = start + dt.timedelta(days=62)
    found = forecast.pageview_forecast(daily, history_end=end).collect()
    assert {r.path_key for r in found} == {"/entry/a", "/entry/b", "/entry/old"} and len(found) == 21
    actual = {(p, d): v for p, d, v in rows}
    error = sum(abs(r.views_forecast - actual[r.path_key, r.day]) for r in found if r.path_key == "/entry/a")
    mean = sum(v for p, d, v in rows if p == "/entry/a" and d <= end) / 63
    assert error < 0.2 * sum(abs(mean - actual["/entry/a", end + dt.timedelta(days=k)]) for k in range(1, 8))


def test_rejected_bodies_keep_their_kind(spark):
    body = {"eid": "1", "count": "2", "url": "u", "requested_url": "https://a.example/1", "bookmarks": [
        {"user": "x", "comment": "", "timestamp": "2024/02/30 10:00", "tags": []}, {"user": "y", "comment": "", "timestamp": "2024/7/5 9:03", "tags": []}]}
    log = responses_df(spark, [(1, "hatena", "u", body), (2, "pocket", "u", "{"), (2, "pocket", "u", "{")])
    assert [(r.seq, r.kind) for r in routing.route_by_shape(log).collect()] == [(1, "hatena")]
    assert {(r.service, r.reason, r.rejected) for r in routing.article_rejects_by_reason(log).collect()} == {
        ("hatena", "bookmark_time", 1), ("pocket", "not_json", 1)}
    assert [(r.seq, r.ordinal, r.time_text) for r in routing.bookmark_time_rejects(log).collect()] == [(1, 0, "2024/02/30 10:00")]


def test_last_good_response_survives_an_error_page(spark):
    log = responses_df(spark, [(i, "twitter", "u", b) for i, b in ((1, "good"), (2, "<html>"), (3, ""), (4, "late"))])
    log = log.selectExpr("seq", "service", "url", "fetched_at", "'key' AS object_key", "body")
    status = spark.createDataFrame([(1, 200), (2, 503), (3, 200), (9, 200)], "seq bigint, status int")
    found = landing.last_good_responses(log, status).collect()
    assert [(r.seq, r.body, r.newer_failures) for r in found] == [(1, "good", 3)]
