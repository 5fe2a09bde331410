"""Visits, visitors over ranges of days and the history of bookmarks against
plain readings of small random tables.  All rows are made up for the tests."""

import datetime as dt
import itertools
import random

from sharetally.operators import history

from response_logs import RESPONSE_SCHEMA, body

START = dt.datetime(2023, 3, 4, 20)
HITS = "hit_id bigint, ts timestamp_ntz, path string, client_id string"


def test_bookmarks_through_all_fetches(spark):
    rng = random.Random(3)
    log = []
    for seq in range(60):
        url = f"https://notes.example/{rng.randrange(3)}"
        marks = [{"user": rng.choice(["ana", "ben", None]), "comment": str(seq), "timestamp": "2020/01/02 03:04", "tags": [str(seq)]}
                 for _ in range(rng.randrange(4))]
        content = {"eid": "1", "count": "1", "requested_url": url, "bookmarks": marks} if rng.random() < 0.8 else rng.choice(["null", "<html>"])
        log.append((seq, "hatena", url, START + dt.timedelta(hours=rng.randrange(30)), f"k{url}", content))
    expected = set()
    for url, records in itertools.groupby(sorted((r for r in log if isinstance(r[5], dict)), key=lambda r: (r[2], r[3], r[0])), key=lambda r: r[2]):
        records = list(records)
        for user in ("ana", "ben", None):
            holding = [(i, next(m for m in r[5]["bookmarks"] if m["user"] == user)) for i, r in enumerate(records)
                       if any(m["user"] == user for m in r[5]["bookmarks"])]
            if holding:
                (first, _), (last, mark) = holding[0], holding[-1]
                expected.add((url, user, dt.datetime(2020, 1, 2, 3, 4), mark["comment"], tuple(mark["tags"]), records[first][3], records[last][3],
                              records[last + 1][3] if last + 1 < len(records) else None))
    rows = [(*r[:5], body(r[5])) for r in log]
    found = history.bookmark_history(spark.createDataFrame(rows + rows[:20], RESPONSE_SCHEMA).repartition(3)).collect()
    assert {(*r[:4], tuple(r.tags), *r[5:]) for r in found} == expected and len(found) == len(expected)


def test_bookmarks_without_a_fetch_time_or_with_a_repeated_one(spark):
    def record(seq, at, *users):
        marks = [{"user": user, "comment": str(seq), "timestamp": "2020/01/02 03:04", "tags": []} for user in users]
        return (seq, "hatena", "u", at, "k", body({"eid": "1", "count": "1", "requested_url": "u", "bookmarks": marks}))

    later = START + dt.timedelta(hours=1)
    rows = [record(1, None, "ana"), record(2, START, "ben", "cleo"), record(3, START, "cleo"), record(4, later), record(4, later)]
    found = history.bookmark_history(spark.createDataFrame(rows, RESPONSE_SCHEMA)).collect()
    assert {(r.user, r.comment, r.first_seen, r.last_seen, r.withdrawn_at) for r in found} == {
        ("ana", "1", None, None, START), ("ben", "2", START, START, START), ("cleo", "3", START, START, later)} and len(found) == 3
