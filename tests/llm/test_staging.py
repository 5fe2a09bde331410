"""Filters by tables of ids, and the life of work tables."""

import os

import pytest

from sharetally.llm.staging import only_ids, passing_tables, staged


def test_only_ids_finds_exactly_the_wanted_rows(spark):
    own = [None, -65, -64, -1, 0, 1, 63, 64, 127, 128, 5_000_000_000, 5_000_000_001, 2**63 - 1, -2**63, 1]
    wanted = [None, -64, -1, 0, 63, 64, 64, 5_000_000_001, 2**63 - 1, -2**63, 12345]
    rows = spark.createDataFrame([(i, "made up") for i in own], "doc_id bigint, text string")
    ids = spark.createDataFrame([(i,) for i in wanted], "doc_id bigint")
    found = only_ids(rows, "doc_id", ids)
    assert found.columns == ["doc_id", "text"]
    assert sorted(map(str, (r.doc_id for r in found.collect()))) == sorted(str(i) for i in own if i in wanted)
    assert only_ids(rows, "doc_id", ids.limit(0)).count() == 0
    assert only_ids(rows.limit(0), "doc_id", ids).count() == 0


def test_few_ids_dont_make_texts_move(spark):
    rows = spark.range(1000).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    plan = only_ids(rows, "doc_id", rows.where("doc_id % 3 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_passing_tables_go_and_lasting_ones_stay(spark):
    def place(df):
        return df.inputFiles()[0].removeprefix("file://")
    before = staged(spark.range(5), "before")
    with passing_tables(spark):
        first = staged(spark.range(3), "first")
        result = staged(first.selectExpr("id + 1 AS id"), "result", lasting=True)
        gone = place(first)
        assert os.path.exists(gone)
    assert not os.path.exists(gone) and before.count() == 5 and result.count() == 3
    with pytest.raises(ZeroDivisionError), passing_tables(spark):
        gone = place(staged(spark.range(3), "failed"))
        1 / 0
    assert not os.path.exists(gone)
