"""Plans that must not send bodies or what they hold to every task, or move them more than needed."""

from response_logs import responses_df

from sharetally.operators import history, landing
from sharetally.plans import engagement

URL = "https://blog.example.net/entry/1"
# made up for the test
BOOKMARKS = {"eid": "1", "count": "1", "requested_url": URL,
             "bookmarks": [{"user": "a", "comment": "", "timestamp": "2024/1/2 3:04", "tags": ["x"]}]}


def _stored(spark, folder, records):
    """The log read back from files, whose size Spark goes by."""
    responses_df(spark, records).write.parquet(f"{folder}/log")
    return spark.read.parquet(f"{folder}/log")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bookmark_history_broadcasts_no_bookmarks(spark, tmp_path):
    assert "BroadcastHashJoin" not in _plan(history.bookmark_history(_stored(spark, tmp_path, [(1, "hatena", URL, BOOKMARKS)])))


def test_fetches_of_a_bookmark_are_merged_before_they_are_joined(spark, tmp_path):
    plan = _plan(history.bookmark_history(_stored(spark, tmp_path, [(1, "hatena", URL, BOOKMARKS)])))
    assert plan.index("SortMergeJoin") < plan.index("max_by")  # what runs first stands last


def test_refreshed_lists_are_not_broadcast(spark):
    table = spark.createDataFrame([(1, "x")], "seq bigint, value string")
    assert "BroadcastHashJoin" not in _plan(engagement._with_lists(table.select("seq"), {"row": table, "star": table}))


def test_last_good_responses_are_chosen_without_their_bodies(spark):
    statuses = spark.createDataFrame([(1, 200), (2, 500)], "seq bigint, status int")
    found = landing.last_good_responses(responses_df(spark, [(1, "hatena", URL, BOOKMARKS), (2, "hatena", URL, "")]), statuses)
    assert [r.seq for r in found.collect()] == [1]
    assert not any("max_by" in line and "body" in line for line in _plan(found).splitlines())


def test_versions_find_their_bodies_without_a_broadcast(spark, tmp_path):
    assert "SortMergeJoin [seq" in _plan(history.response_versions(_stored(spark, tmp_path, [(1, "hatena", URL, BOOKMARKS)])))
