"""Small response logs for the tests."""

from __future__ import annotations

import datetime as dt
import json

RESPONSE_SCHEMA = "seq bigint, service string, url string, fetched_at timestamp, object_key string, body string"


def body(obj) -> str:
    return obj if isinstance(obj, str) else json.dumps(obj, ensure_ascii=False)


def responses_df(spark, records):
    """A response log from ``(seq, service, url, body)`` tuples, one minute
    apart in ``seq`` order."""
    base = dt.datetime(2024, 11, 1)
    rows = [(seq, service, url, base + dt.timedelta(minutes=seq), f"share-count/service={service}/{seq}",
             body(b)) for seq, service, url, b in records]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def as_dicts(df, order=None):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        rows.sort(key=lambda r: tuple("" if r[k] is None else str(r[k]) for k in order))
    return rows
