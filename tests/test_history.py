"""Versions of stored objects, past totals and requests to send again, each
against a plain reading of a small made-up log."""

import datetime as dt
import itertools
import json
import random

from response_logs import RESPONSE_SCHEMA

from sharetally.operators import history, metrics
from sharetally.schemas import COUNTERS

DOMAIN = "blog.example.net"
DAY = dt.datetime(2024, 11, 1)


def random_log(rng, size=120):
    rows = []
    for seq in range(size):
        service = rng.choice(["twitter", "pocket"])
        url = f"https://{DOMAIN}/entry/{rng.choice([1, 1, 1, 2, 3])}"
        body = rng.choice([{"url": url, "count": rng.randint(0, 2), "likes": 1}, {"url": url, "count": rng.randint(0, 2), "likes": 1}, "", "null"])
        if service == "pocket" and isinstance(body, dict):
            body = {"url": url, "count": str(body["count"])}
        at = DAY + dt.timedelta(hours=12 * rng.randint(0, 16))  # late rows and equal times
        rows.append((seq, service, url, at, f"{service}/{url}", body if isinstance(body, str) else json.dumps(body)))
    return rows


def test_versions_are_runs_of_equal_bodies(spark):
    rows = random_log(random.Random(3))
    expected = set()
    for key, group in itertools.groupby(sorted(rows, key=lambda r: (r[4], r[3], r[0])), key=lambda r: r[4]):
        runs = [list(run) for _, run in itertools.groupby(group, key=lambda r: r[5])]
        for run, after in itertools.zip_longest(runs, runs[1:]):
            first = run[0]
            expected.add((key, first[0], first[1], first[2], first[3], after[0][3] if after else None, len(run), first[5]))
    log = spark.createDataFrame(rows + rows[:30], RESPONSE_SCHEMA)  # the replayed rows count once
    found = [tuple(r) for r in history.response_versions(log).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert history.response_versions(log.limit(0)).count() == 0


def test_past_totals_are_the_totals_of_what_was_fetched_by_then(spark):
    rows = [r for r in random_log(random.Random(5), 60) if r[3].day not in (4, 5)]
    log = spark.createDataFrame(rows + rows[:10], RESPONSE_SCHEMA)
    found = {r["date"]: r for r in history.totals_history(log, DOMAIN, "https://site.example").collect()}
    first, last = min(r[3] for r in rows).date(), max(r[3] for r in rows).date()
    assert sorted(found) == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for day in (first, dt.date(2024, 11, 3), dt.date(2024, 11, 5), last):
        then = log.filter(log.fetched_at < dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
        totals = metrics.site_totals(metrics.article_summary(then, DOMAIN)).first()
        assert [found[day][c] for c in COUNTERS] == [totals[c] for c in COUNTERS]
    assert history.totals_history(log.limit(0), DOMAIN, "x").count() == 0


