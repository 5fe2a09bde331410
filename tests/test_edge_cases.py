"""Decisions on bodies whose handling is easy to get wrong."""

from sharetally.operators import metrics, routing

from response_logs import responses_df

U = "https://example.com/entry/9"
K = "://example.com/entry/9"


def summary_of(spark, records):
    rows = metrics.article_summary(responses_df(spark, records), "example.com").collect()
    return {r.hier_part: r.asDict() for r in rows}


def test_routing_order(spark):
    log = responses_df(spark, [
        (1, "twitter", U, {"url": U, "count": 1, "likes": 2, "eid": "x"}),
        (2, "pocket", U, {"url": U, "count": "1", "extra": 1}),
        (3, "pocket", U, {"url": U, "count": "3"}),
        (4, "facebook", U, {"id": U, "og_object": None}),
        (5, "hatenastar", U, {"entries": [{"uri": U, "stars": []}], "count": 1}),
    ])
    assert {r.seq: r.kind for r in routing.route_by_shape(log).collect()} == {
        1: "twitter", 3: "pocket", 4: "facebook", 5: "hatenastar"}


def test_later_record_wins_even_null(spark):
    got = summary_of(spark, [
        (1, "twitter", "http://example.com/entry/9", {"url": "http://example.com/entry/9", "count": 5, "likes": 1}),
        (2, "twitter", U, {"url": U, "count": 7, "likes": 1}),
        (3, "pocket", U, {"url": U, "count": "5"}),
        (4, "pocket", U, {"url": U, "count": "n/a"}),
    ])
    assert got[K]["twitter_shared"] == 7
    assert got[K]["pocket_count"] is None


def test_pocket_count_text(spark):
    texts = ["007", "１２", "", "-5", " 5", "1,234"]
    log = responses_df(spark, [(i, "pocket", U + str(i), {"url": U + str(i), "count": t})
                               for i, t in enumerate(texts)])
    got = {r.seq: r.value for r in metrics.pocket_metrics(log).collect()}
    assert [got[i] for i in range(len(texts))] == [7, 12, None, None, None, None]


def test_pocket_numeric_count_is_rejected(spark):
    log = responses_df(spark, [(1, "pocket", U, {"url": U, "count": 5})])
    assert metrics.pocket_metrics(log).count() == 0
    assert [r.seq for r in routing.reject_records(log).collect()] == [1]


def test_facebook_null_and_absent(spark):
    log = responses_df(spark, [(1, "facebook", U, {"id": U, "og_object": None}),
                               (2, "facebook", U + "x", {"id": U + "x"})])
    assert [(r.seq, r.value) for r in metrics.facebook_metrics(log).collect()] == [(1, 0)]


def test_pageviews_summed_within_report_only(spark):
    def rep(n):
        return {"reports": [{"data": {"rows": [{"dimensions": ["/entry/9"], "metrics": [{"values": [str(n)]}]},
                                               {"dimensions": ["/entry/9?amp=1"],
                                                "metrics": [{"values": ["1"]}]}]}}]}
    log = responses_df(spark, [(1, "analytics", "v", {"last7days": rep(10), "last30days": {}, "total": rep(10)}),
                               (2, "analytics", "v", {"last7days": rep(20), "last30days": {}, "total": rep(20)})])
    rows = metrics.metric_rows(log, "example.com")
    assert sorted(r.value for r in rows.filter("metric = 'last7days'").collect()) == [11, 21]
    assert summary_of(spark, []) == {}
    got = {r.hier_part: r for r in metrics.article_summary(log, "example.com").collect()}
    assert got[K].analytics_last7days == 21 and got[K].analytics_last30days is None


def test_broken_bodies_are_rejected(spark):
    log = responses_df(spark, [
        (1, "twitter", U, '{"url": "x", "count": 1, "likes"'),
        (2, "hatena", U, {"eid": "1", "count": "1", "requested_url": U,
                          "bookmarks": [{"user": "u", "comment": "", "timestamp": "2022/02/30 07:45"}]}),
        (3, "twitter", U, "<html>502 Bad Gateway</html>"),
    ])
    assert {r.seq for r in routing.reject_records(log).collect()} == {1, 2, 3}
    assert metrics.metric_rows(log, "example.com").count() == 0


def test_replayed_rows_count_once(spark):
    rec = (1, "twitter", U, {"url": U, "count": 3, "likes": 1})
    assert metrics.twitter_metrics(responses_df(spark, [rec, rec])).count() == 2
