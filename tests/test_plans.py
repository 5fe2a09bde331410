"""Plan shape: no Python evaluation, column pruning at the scan, and one
exchange for the article pivot."""

from sharetally import reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_core_reports(spark, sf_tiny):
    for name in ("article_summary", "bookmark_rows", "daily_kpi", "trailing_pageviews", "refresh_tasks_job",
                 "error_responses_by_service", "land_latest_responses"):
        text = plan(getattr(reports, name)(spark, sf_tiny))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    text = plan(reports.pageview_daily_counts(spark, sf_tiny))
    assert "ReadSchema: struct<hit_id:bigint,ts:timestamp_ntz,path:string,client_id:string>" in text


def test_summary_pivot_is_one_exchange_after_rows(spark, sf_tiny):
    df = reports.article_summary(spark, sf_tiny)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Aggregate [hier_part") == 1


def test_bookmarks_are_read_field_by_field(spark, sf_tiny):
    for name in ("bookmark_rows", "comment_rows", "tag_rows"):
        text = getattr(reports, name)(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
        generators = [line for line in text.splitlines() if "posexplode(" in line and "bookmarks" in line]
        assert generators and not any("VariantType" in line for line in generators), name
