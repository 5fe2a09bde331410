"""The daily KPI merge over dated snapshot lines."""

import json

from sharetally.operators import timeseries

from response_logs import as_dicts

def lines_df(spark, records):
    rows = [(i + 1, f"timeseries/service=x/{i}.json", r if isinstance(r, str) else json.dumps(r))
            for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "seq bigint, object_key string, line string")


def test_any_record_may_revise_a_day(spark):
    """A day's fields come from different records, written in any order of days."""
    records = [{"date": "2018-12-31", "hatena_star": 4, "entries": 900},
               {"date": "2016-02-29", "url": "https://old.example", "analytics_last7days": "15"},
               {"date": "2018-12-31", "entries": "901", "service": "made up", "facebook_share": 0},
               {"date": "2016-02-29", "analytics_last7days": 14, "twitter_likes": 1.5}]
    found = as_dicts(timeseries.daily_kpi(lines_df(spark, records)), ["date"])
    assert [{k: str(v) for k, v in day.items() if v is not None} for day in found] == [
        {"date": "2016-02-29", "url": "https://old.example", "analytics_last7days": "14"},
        {"date": "2018-12-31", "hatena_star": "4", "entries": "901", "facebook_share": "0"}]


def test_absent_keeps_earlier_null_overrides(spark):
    records = [{"date": "2023-11-06", "twitter_shared": 1, "pocket_count": 2},
               {"date": "2023-11-06", "twitter_shared": None},
               {"date": "2023-11-07", "pocket_count": "3"},
               "null", "", '{"date": "2023-11-08", "pocket_count": 4',
               {"date": "2020-02-30", "pocket_count": 9}]
    got = {str(r["date"]): r for r in as_dicts(timeseries.daily_kpi(lines_df(spark, records)))}
    assert set(got) == {"2023-11-06", "2023-11-07"}
    assert got["2023-11-06"]["twitter_shared"] is None
    assert got["2023-11-06"]["pocket_count"] == 2
    assert got["2023-11-07"]["subscribers"] is None and got["2023-11-07"]["pocket_count"] == 3
    rejected = timeseries.snapshot_rejects(lines_df(spark, records)).count()
    assert rejected == 2


def test_by_site_keeps_sites_apart(spark):
    records = [{"date": "2023-11-06", "url": "https://a.blogs.example", "subscribers": 5},
               {"date": "2023-11-06", "url": "https://b.blogs.example", "subscribers": 7}]
    merged = timeseries.daily_kpi(lines_df(spark, records)).collect()
    assert len(merged) == 1 and merged[0].subscribers == 7
    by_site = {r.url: r.subscribers for r in timeseries.daily_kpi_by_site(lines_df(spark, records)).collect()}
    assert by_site == {"https://a.blogs.example": 5, "https://b.blogs.example": 7}


def test_reports_over_a_series_with_gaps(spark):
    """Two sites, one read on the 1st and the 4th, the other once."""
    a, b = "https://ash.example", "https://birch.example"
    records = [{"date": "2019-06-01", "url": a, "subscribers": 10, "entries": None},
               {"date": "2019-06-04", "url": a, "subscribers": None, "entries": 7},
               {"date": "2019-06-04", "pocket_count": 3}, {"date": "2019-06-06", "url": b, "subscribers": 4, "pocket_count": 1}]
    lines = lines_df(spark, records)
    by_site = timeseries.daily_kpi_by_site(lines)
    assert sorted((r.url, str(r.date)) for r in timeseries.snapshot_gaps(by_site).collect()) == [(a, "2019-06-02"), (a, "2019-06-03")]
    growth = {(r.url, r.field): (str(r.first_date), r.first_value, str(r.last_date), r.last_value, r.change)
              for r in timeseries.subscriber_growth(by_site).collect()}
    assert growth == {(a, "subscribers"): ("2019-06-01", 10, "2019-06-01", 10, 0), (a, "entries"): ("2019-06-04", 7, "2019-06-04", 7, 0),
                      (b, "subscribers"): ("2019-06-06", 4, "2019-06-06", 4, 0)}
    changes = timeseries.kpi_day_over_day(timeseries.daily_kpi(lines)).where("field = 'pocket_count'").collect()
    assert sorted((str(r.date), str(r.prev_date), r.value, r.prev_value, r.delta) for r in changes) == [
        ("2019-06-04", "2019-06-01", 3, None, None), ("2019-06-06", "2019-06-04", 1, 3, -2)]
