"""Removing people from stored bodies.  All people and bodies are made up for the test."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sharetally.operators import erasure
from sharetally.plans import erasure as plan
from sharetally.plans.erasure import erase_users_job
from sharetally.session import work_root
from sharetally.sources.tables import read_table

from response_logs import responses_df

USERS = ("mika", "おと")
STARS = {"entries": [{"uri": "u", "stars": [{"name": "mika"}, {"name": "mikael"}, {"name": "mika", "quote": "]}"}],
                      "colored_stars": [{"color": "red", "stars": [{"name": "おと"}]}, {"stars": None}]}, 7, {"stars": "mika"}]}
CASES = {  # body: what is left of it, bookmarks and stars removed; None where it stays as it is
    '{"count": 1.50, "bookmarks" : [ {"user":"mika"} , {"user": "Mika", "comment": "ask mika"},{"tags":[]}, 3 ], "n": 1e999}':
        ('{"count": 1.50, "bookmarks" : [{"user": "Mika", "comment": "ask mika"},{"tags":[]},3], "n": 1e999}', 1, 0),
    json.dumps(STARS): (json.dumps({"entries": [{"uri": "u", "stars": [{"name": "mikael"}], "colored_stars": [
        {"color": "red", "stars": []}, {"stars": None}]}, 7, {"stars": "mika"}]}), 0, 3),
    '{"bookmarks": [{"user": "\\u006dika"}], "bookmarks": [{"user": "mika"}]}': ('{"bookmarks": [], "bookmarks": []}', 2, 0),
    '{"bookmarks": [{"user": "mika"}]} {}': ("", 0, 0),
    '{"bookmarks": [{"user": "\\u304a\\u3068"': ("", 0, 0),
    '{"bookmarks": [{"user": "mik"': None,
    '{"bookmarks": {"user": "mika"}, "stars": [{"name": "mika"}], "entries": {"stars": [{"name": "mika"}]}}': None,
    '[{"user": "mika"}]': None,
    '"mika"': None,
    "": None,
    "[" * 100_000 + "mika": ("", 0, 0),
    '{"n": ' + "9" * 5000 + ', "bookmarks": [{"user": ["mika"]}, {"user": "mika"}]}':
        ('{"n": ' + "9" * 5000 + ', "bookmarks": [{"user": ["mika"]}]}', 1, 0),
}


def squeezed(text):
    return text.replace(" ", "")


def test_only_the_people_named_go(spark, tmp_path):
    log = responses_df(spark, [(i, "hatena", "u", body) for i, body in enumerate(CASES)])
    log = log.unionByName(log.where("seq < 3")).selectExpr("*", "seq * 2 AS stars")
    first, second, third = (str(tmp_path / name) for name in ("old", "new", "again"))
    log.write.parquet(first + "/responses.parquet")
    changes = {r.seq: r for r in erase_users_job(spark, first, second, USERS).collect()}
    written = read_table(spark, second, "responses")
    assert written.schema == read_table(spark, first, "responses").schema and written.count() == len(CASES) + 3
    bodies = {r.seq: r.body for r in written.collect()}
    for seq, (old, expected) in enumerate(CASES.items()):
        if expected is None:
            assert seq not in changes and bodies[seq] == old
        else:
            row = changes[seq]
            assert (squeezed(row.body), row.bookmarks_removed, row.stars_removed) == (squeezed(expected[0]), *expected[1:])
            assert bodies[seq] == row.body
    assert erase_users_job(spark, second, third, USERS).count() == 0
    assert written.exceptAll(read_table(spark, third, "responses")).count() == 0


def test_the_log_is_edited_once_and_stored_once(spark, tmp_path, monkeypatch):
    edits = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(seq):
        edits.add(1)
        return seq

    monkeypatch.setattr(plan, "erase_users", lambda log, users: erasure.erase_users(log, users).withColumn("seq", counted("seq")))
    log = responses_df(spark, [(i, "hatena", "u", {"bookmarks": [{"user": "mika"}] * (i % 2)}) for i in range(20)])
    log = log.unionByName(log.where("seq = 1").withColumn("body", F.lit(None).cast("string")))
    log.write.parquet(str(tmp_path / "old/responses.parquet"))
    root, kept = work_root(spark), spark.sparkContext._jsc.getPersistentRDDs
    before = (sorted(os.listdir(root)) if os.path.isdir(root) else [], len(kept()))
    assert erase_users_job(spark, str(tmp_path / "old"), str(tmp_path / "new"), USERS).count() == 10
    assert read_table(spark, str(tmp_path / "new"), "responses").where("body IS NULL").count() == 1
    assert edits.value == 21
    assert before == (sorted(os.listdir(root)) if os.path.isdir(root) else [], len(kept()))


def test_empty_log_and_empty_names(spark):
    log = responses_df(spark, [(1, "hatena", "u", "{}")])
    assert erasure.erase_users(log.limit(0), USERS).count() == 0
    for users in ((), ("mika", "")):
        with pytest.raises(ValueError):
            erasure.erase_users(log, users)


def test_a_body_is_parsed_twice_at_most(monkeypatch):
    class Counting:
        parser, read = erasure._PARSER, 0

        def raw_decode(self, text, at):
            value, end = self.parser.raw_decode(text, at)
            self.read += end - at
            return value, end

    for people in ({"bookmarks": [{"user": f"reader{i}"} for i in range(100)] + [{"user": "mika"}]},
                   {"entries": [{"stars": [{"name": f"reader{i}"} for i in range(100)] + [{"name": "mika"}]}]}):
        monkeypatch.setattr(erasure, "_PARSER", counting := Counting())
        text = json.dumps(people)
        assert erasure.erase_from_body(text, USERS) is not None
        assert counting.read <= 2 * len(text)
        monkeypatch.undo()
