"""Reports over the bookmark and star tables of the store, checked against
a plain Python reading of the latest body per stored object (sf0.01)."""

import datetime as dt
import json

import pytest

from sharetally import reports

from test_summary_brute_force import key, kind_of, usable


@pytest.fixture(scope="module")
def store_bodies(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/responses.parquet").select(
        "object_key", "fetched_at", "seq", "body").collect()
    latest = {}
    for r in rows:
        cur = latest.get(r.object_key)
        if cur is None or (r.fetched_at, r.seq) > (cur.fetched_at, cur.seq):
            latest[r.object_key] = r
    out = []
    for r in latest.values():
        try:
            obj = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(obj, dict) and r.body.lstrip(" \t\r\n").startswith("{"):
            kind = kind_of(obj)
            if kind is not None and usable(kind, obj):
                out.append((kind, obj))
    return out


def bookmarks(bodies):
    for kind, obj in bodies:
        if kind == "hatena":
            for b in obj["bookmarks"]:
                yield key(obj["requested_url"]), b


def test_top_bookmark_users(spark, sf_small, store_bodies):
    per_user = {}
    for k, b in bookmarks(store_bodies):
        u = per_user.setdefault(b["user"], [0, set(), 0])
        u[0] += 1
        u[1].add(k)
        u[2] += 1 if isinstance(b.get("comment"), str) and b["comment"] != "" else 0
    ranked = sorted(per_user.items(), key=lambda kv: (-kv[1][0], kv[0]))[:100]
    want = [(u, n, len(arts), c, i + 1) for i, (u, (n, arts, c)) in enumerate(ranked)]
    got = sorted((r.user, r.bookmarks, r.articles, r.commented, r.rank)
                 for r in reports.top_bookmark_users(spark, sf_small).collect())
    assert got == sorted(want)


def test_tag_popularity(spark, sf_small, store_bodies):
    per_tag = {}
    for k, b in bookmarks(store_bodies):
        for t in b.get("tags") or []:
            e = per_tag.setdefault(t, [0, set(), set()])
            e[0] += 1
            e[1].add(k)
            e[2].add(b["user"])
    want = sorted((t, n, len(a), len(u)) for t, (n, a, u) in per_tag.items())
    got = sorted((r.tag, r.uses, r.articles, r.users) for r in reports.tag_popularity(spark, sf_small).collect())
    assert got == want


def test_star_givers(spark, sf_small, store_bodies):
    per_name = {}
    for kind, obj in store_bodies:
        if kind == "hatenastar":
            e = obj["entries"][0]
            for st in e.get("stars") or []:
                g = per_name.setdefault(st.get("name"), [0, set()])
                g[0] += 1
                g[1].add(key(e["uri"]))
    want = sorted((n, c, len(a)) for n, (c, a) in per_name.items())
    got = sorted((r.name, r.stars, r.articles) for r in reports.star_givers(spark, sf_small).collect())
    assert got == want


def test_error_responses_by_service(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/responses.parquet").select(
        "seq", "service", "fetched_at", "body").collect()
    seen, want = set(), {}
    for r in rows:
        if r.seq in seen:
            continue
        seen.add(r.seq)
        try:
            obj = json.loads(r.body)
            status = "dropped"
            if isinstance(obj, dict):
                kind = kind_of(obj)
                if kind is not None:
                    status = "ok" if usable(kind, obj) else "rejected"
        except ValueError:
            status = "rejected"
        day = r.fetched_at.astimezone(dt.timezone.utc).date()
        c = want.setdefault((r.service, day), {"ok": 0, "rejected": 0, "dropped": 0})
        c[status] += 1
    want_rows = sorted((s, d, sum(c.values()), c["ok"], c["rejected"], c["dropped"]) for (s, d), c in want.items())
    got = sorted((r.service, r.day, r.total, r.ok, r.rejected, r.dropped)
                 for r in reports.error_responses_by_service(spark, sf_small).collect())
    assert got == want_rows
