"""The daily KPI merges over the sf0.01 snapshot lines, checked against a
plain Python merge of the same lines."""

import datetime as dt
import json
import re

import pytest

from sharetally import reports
from sharetally.schemas import KPI_FIELDS

INTEGER_TEXT = re.compile(r"[+-]?[0-9]+")
ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def number(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if -2**63 <= x < 2**63 else None
    if isinstance(x, str) and INTEGER_TEXT.fullmatch(x):
        n = int(x)
        return n if -2**63 <= n < 2**63 else None
    return None


def records(lines):
    out = []
    for seq, line in lines:
        if line.strip(" \t\r\n") == "":
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if obj is None or not isinstance(obj, dict):
            continue
        day = obj.get("date")
        if not isinstance(day, str) or not ISO_DAY.fullmatch(day):
            continue
        try:
            day = dt.date.fromisoformat(day)
        except ValueError:
            continue
        out.append((seq, day, obj))
    return out


def order(row):
    return tuple((x is None, "" if x is None else x) for x in row)


def merge(recs, by_site):
    groups = {}
    for seq, day, obj in sorted(recs, key=lambda r: r[0]):
        url = obj.get("url") if isinstance(obj.get("url"), str) else None
        key = (day, url) if by_site else day
        row = groups.setdefault(key, {"date": day, "url": None, **{f: None for f in KPI_FIELDS}})
        if "url" in obj:
            row["url"] = url
        for f in KPI_FIELDS:
            if f in obj:
                row[f] = number(obj[f])
    return sorted((tuple(r[c] for c in ("date", "url") + KPI_FIELDS) for r in groups.values()), key=order)


@pytest.fixture(scope="module")
def lines(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/snapshot_lines.parquet").select("seq", "line").collect()
    return [(r.seq, r.line) for r in rows]


@pytest.mark.parametrize("name, by_site", [("daily_kpi", False), ("daily_kpi_by_site", True)])
def test_matches_plain_merge(spark, sf_small, lines, name, by_site):
    df = getattr(reports, name)(spark, sf_small)
    got = sorted((tuple(r[c] for c in ("date", "url") + KPI_FIELDS) for r in df.collect()), key=order)
    want = merge(records(lines), by_site)
    assert len(got) == len(want)
    assert got == want
