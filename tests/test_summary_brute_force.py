"""The per-article summary over the sf0.01 response log, checked against a
plain Python reading of the same bodies: route by keys, reject what cannot
be processed, take each counter from the greatest seq."""

import datetime as dt
import json
import os
import re

import pytest

from sharetally import reports
from sharetally.schemas import COUNTERS

DOMAIN = "blog.example.net"
INTEGER_TEXT = re.compile(r"\s*[+-]?[0-9]+\s*")
BOOKMARK_TIME = re.compile(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})")
LONG = range(-2**63, 2**63)


def json_int(x):
    return x if isinstance(x, int) and not isinstance(x, bool) and x in LONG else None


def int_or_text(x):
    if isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+", x):
        n = int(x)
        return n if n in LONG else None
    return json_int(x)


def decimal_text(x):
    if isinstance(x, str) and x and x.isdecimal():
        n = int(x)
        return n if n in LONG else None
    return None


def good_time(t):
    m = BOOKMARK_TIME.fullmatch(t) if isinstance(t, str) else None
    if not m:
        return False
    try:
        dt.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return False
    return True


def first(xs):
    return xs[0] if isinstance(xs, list) and xs else None


def report_rows(obj, rng):
    r = first((obj.get(rng) or {}).get("reports") if isinstance(obj.get(rng), dict) else None)
    data = r.get("data") if isinstance(r, dict) else None
    rows = data.get("rows") if isinstance(data, dict) else None
    return rows if isinstance(rows, list) else []


def value_text(row):
    metric = first(row.get("metrics")) if isinstance(row, dict) else None
    return first(metric.get("values")) if isinstance(metric, dict) else None


def kind_of(obj):
    entries = obj.get("entries")
    if "likes" in obj:
        return "twitter"
    if "eid" in obj:
        return "hatena"
    if isinstance(entries, list) and entries:
        return "hatenastar"
    if len(obj) == 2 and "count" in obj:
        return "pocket"
    if "og_object" in obj:
        return "facebook"
    if "last7days" in obj:
        return "analytics"
    return None


def usable(kind, obj):
    if kind == "pocket":
        return isinstance(obj["count"], str)
    if kind == "hatena":
        marks = obj.get("bookmarks")
        return (isinstance(obj.get("requested_url"), str) and isinstance(marks, list)
                and all(good_time(b.get("timestamp") if isinstance(b, dict) else None) for b in marks))
    if kind == "hatenastar":
        e = obj["entries"][0]
        return isinstance(e, dict) and isinstance(e.get("uri"), str)
    if kind == "facebook":
        og = obj["og_object"]
        return og is None or (isinstance(og, dict) and isinstance(og.get("engagement"), dict)
                              and "count" in og["engagement"])
    if kind == "analytics":
        return all(isinstance(value_text(r), str) and INTEGER_TEXT.fullmatch(value_text(r))
                   for rng in ("last7days", "last30days", "total") for r in report_rows(obj, rng))
    return True


def key(url):
    return re.sub(r"^https?", "", url) if isinstance(url, str) else None


def metric_cells(obj, kind):
    """(hier_part, counter, value) of one usable body."""
    if kind == "twitter":
        k = key(obj.get("url"))
        return [(k, "twitter_shared", json_int(obj.get("count"))), (k, "twitter_likes", json_int(obj.get("likes")))]
    if kind == "pocket":
        return [(key(obj.get("url")), "pocket_count", decimal_text(obj["count"]))]
    if kind == "facebook":
        og = obj["og_object"]
        return [(key(obj.get("id")), "facebook_share", 0 if og is None else json_int(og["engagement"]["count"]))]
    if kind == "hatena":
        marks = obj["bookmarks"]
        comments = sum(1 for b in marks if b.get("comment") != "" or not isinstance(b.get("comment"), str))
        k = key(obj["requested_url"])
        return [(k, "hatena_bookmark", int_or_text(obj.get("count"))), (k, "hatena_comments", comments)]
    if kind == "hatenastar":
        e = obj["entries"][0]
        k = key(e["uri"])
        stars, colored = e.get("stars"), e.get("colored_stars")
        return [(k, "hatena_star", len(stars) if isinstance(stars, list) else 0),
                (k, "hatena_colorstar", len(colored) if isinstance(colored, list) else 0)]
    out = {}
    for rng in ("last7days", "last30days", "total"):
        for r in report_rows(obj, rng):
            path = first(r.get("dimensions"))
            if isinstance(path, str):
                k = ("://" + DOMAIN + path.split("?")[0], "analytics_" + rng)
                out[k] = out.get(k, 0) + int(value_text(r).strip())
    return [(k, c, v) for (k, c), v in out.items()]


def plain_summary(records):
    best = {}
    for seq, text in records.items():
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not text.lstrip(" \t\r\n").startswith("{"):
            continue
        kind = kind_of(obj)
        if kind is None or not usable(kind, obj):
            continue
        for k, counter, value in metric_cells(obj, kind):
            if k is not None and (k not in best or counter not in best[k] or best[k][counter][0] < seq):
                best.setdefault(k, {})[counter] = (seq, value)
    return {k: tuple(cells.get(c, (None, None))[1] for c in COUNTERS) for k, cells in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_matches_plain_reading(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{path}/responses.parquet").select("seq", "body").collect()
    want = plain_summary({r.seq: r.body for r in rows})
    assert len(want) > 10
    got = {r.hier_part: tuple(r[c] for c in COUNTERS) for r in reports.article_summary(spark, path).collect()}
    assert set(got) == set(want)
    diffs = [k for k in want if got[k] != want[k]]
    assert diffs == []
