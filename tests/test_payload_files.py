"""Raw payload files under service folders read as a response log."""

import json
import os
import time

import pytest

from sharetally.operators import landing
from sharetally.plans import daily_kpi

U1, U2 = "https://example.com/entry/1", "https://example.com/entry/2"


def put(root, service, name, text):
    folder = os.path.join(root, f"service={service}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def written_lines(data: bytes) -> list[str]:
    """The lines of a file as its bytes say, read plainly."""
    lines = data.split(b"\n")
    last = lines.pop()
    return [line.removesuffix(b"\r").decode() for line in lines] + [last.decode()] * bool(last)


def test_freshness_of_a_folder(spark, tmp_path):
    root = str(tmp_path / "objects")
    put(root, "pocket", "old", "12345")
    put(root, "pocket", "new", "")
    os.utime(root + "/service=pocket/old", (1_700_000_000,) * 2)  # 2023-11-14T22:13:20Z
    os.utime(root + "/service=pocket/new", (1_700_300_000,) * 2)
    listing = landing.list_objects(spark, root)
    assert "content" not in listing._jdf.queryExecution().executedPlan().toString()
    landing.check_fresh(listing, "2023-11-16T22:13:20Z", str(tmp_path / "stale"))
    with pytest.raises(landing.StaleObjectsError):
        landing.check_fresh(listing, "2023-11-16T22:13:21Z", str(tmp_path / "stale"))
    stale, = spark.read.json(str(tmp_path / "stale")).collect()
    assert stale.object_key.endswith("/old") and (stale.size_bytes, stale.updated) == (5, "2023-11-14T22:13:20Z")
