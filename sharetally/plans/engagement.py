"""The engagement job: stored responses to metric, summary, bookmark,
comment, tag and star tables.

Input is the store (the latest response per object key).  Bodies are
parsed and classified once; the classified records are checkpointed so
the six outputs and the rejects share that work instead of re-reading and
re-parsing per output; so are the metric and bookmark rows, from which other
outputs are derived.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetally.operators import details, landing, metrics, routing
from sharetally.schemas import conform
from sharetally.session import prepare, work_root
from sharetally.sources import parted, payloads, sinks, tables

TEXT_SUFFIXES = {"bookmark": "-bookmarks", "comment": "-comments", "tag": "-tag",
                 "star": "-star", "row": "-row", "summary": "-summary"}


def _derive(store: DataFrame, domain: str) -> dict[str, DataFrame]:
    """The metric, bookmark and star rows of a store, and ``rejects``."""
    spark = store.sparkSession
    prepare(spark)
    work_root(spark)
    classified = routing.classify(store.select("seq", "service", "url", "fetched_at", "object_key", "body"))
    classified = classified.select("seq", "service", "body", "v", "kind", "status", "reason").checkpoint()
    return {"row": metrics.metric_rows(classified, domain).checkpoint(), "bookmark": details.bookmark_rows(classified).checkpoint(),
            "star": details.star_rows(classified),
            "rejects": classified.filter(F.col("status") == routing.REJECTED).select("seq", "service", "body", "reason")}


def _complete(derived: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six tables (declared columns only), ``rejects``, and in
    ``conform_rejects`` the rows without a required column."""
    bookmarks = derived["bookmark"]
    out = {"row": derived["row"], "summary": metrics.summary_from_metric_rows(derived["row"]), "bookmark": bookmarks,
           "comment": details.comment_rows(bookmarks), "tag": details.tag_rows(bookmarks), "star": derived["star"]}
    conformed, conform_rejects = {"rejects": derived["rejects"]}, []
    for name, df in out.items():
        conformed[name], bad = conform(df, name)
        conform_rejects.append(bad.select(F.lit(name).alias("table"), F.to_json(F.struct(
            *[c for c in bad.columns if c != "reason"])).alias("record"), "reason"))
    conformed["conform_rejects"] = reduce(DataFrame.unionByName, conform_rejects)
    return conformed


def engagement_tables(store: DataFrame, domain: str) -> dict[str, DataFrame]:
    """The six tables and their rejects for a store."""
    return _complete(_derive(store, domain))


def engagement_job(spark: SparkSession, input_folder: str, output_prefix: str, env: str = "dev",
                   domain: str = "blog.example.net", dataset: str | None = None) -> DataFrame:
    """Run the job over the responses under ``input_folder``.

    ``env == "prod"`` writes the six tables (as tables of ``dataset`` when
    given, else all at once under ``<output_prefix>-tables/``) and the
    summary as JSON-line text under the bare prefix; any other ``env``
    writes six JSON-line text outputs with suffixes ``-bookmarks -comments
    -tag -star -row -summary``.  Every write replaces earlier rows, so a
    rerun leaves each output unchanged.  Unusable bodies go to ``-rejects``
    and rows without a required column to ``-table-rejects``.  Returns the
    summary as written.
    """
    prepare(spark)
    store = landing.latest_responses(tables.responses(spark, input_folder))
    return _write_outputs(spark, engagement_tables(store, domain), output_prefix, env, dataset)


def raw_files_engagement_job(spark: SparkSession, pattern: str, output_prefix: str, env: str = "dev",
                             domain: str = "blog.example.net", dataset: str | None = None,
                             base_path: str | None = None, by_name: bool = False) -> DataFrame:
    """Run the job over the payload files that match ``pattern``, each line a
    record.  Outputs are those of :func:`engagement_job`; unusable lines also
    carry their file and line number."""
    prepare(spark)
    log = payloads.scan_raw_payloads(spark, pattern, base_path, by_name)
    out = engagement_tables(log, domain)
    out["rejects"] = out["rejects"].join(log.select("seq", "object_key", "line_no"), "seq").select(
        "object_key", "line_no", "body", "reason")
    return _write_outputs(spark, out, output_prefix, env, dataset)


# ---- keeping the tables up to date with a store ---------------------------------

_KEPT = ("row", "bookmark", "star", "rejects")
_FROM_STORE = "store-"  # and the number of the store's version


def refresh_engagement(spark: SparkSession, store_root: str, state_root: str, domain: str = "blog.example.net") -> dict[str, DataFrame]:
    """The tables of :func:`engagement_tables` for the newest version of the
    store at ``store_root``, of which only objects changed since the last call
    are parsed.

    What each object's body gave is kept at ``state_root``, one row an object, and
    all tables are read from there.  So one new version of this state brings all of
    them up to date at once, and a run that fails leaves the earlier ones."""
    prepare(spark)
    work_root(spark)
    newest = max(parted.versions(spark, store_root), default=0)
    done = [int(writer.removeprefix(_FROM_STORE)) for writer in parted.writers(spark, state_root)]
    if newest and newest not in done:
        old, new = parted.read_changed(spark, store_root, max(done, default=None), newest)
        parted.update(state_root, _changed_objects(old, new, domain), landing.STORE_KEY, _replace_objects, f"{_FROM_STORE}{newest}")
    state = parted.read(spark, state_root)
    if state is None:
        return engagement_tables(landing.read_store(spark, store_root), domain)
    return _complete({name: state.select(F.inline(name)) for name in _KEPT})


def _changed_objects(old: DataFrame | None, new: DataFrame | None, domain: str) -> DataFrame:
    """What the bodies of new and changed objects give, one row for each; a
    removed object has a row without ``seq``."""
    place = ["object_key", "seq"]
    changed = new if old is None else new.join(old.select(*place), place, "left_anti")
    changed = changed.checkpoint()
    rows = _with_lists(changed.select(*place), _derive(changed, domain))
    if old is not None:
        rows = rows.unionByName(old.join(new, "object_key", "left_anti").select("object_key"), allowMissingColumns=True)
    return rows.checkpoint()


def _with_lists(objects: DataFrame, derived: dict[str, DataFrame]) -> DataFrame:
    """The rows of each table as a list beside the object they come from.  Lists are
    merged: Spark takes them for small, whatever they hold, and would broadcast them."""
    for name, table in derived.items():
        lists = table.groupBy("seq").agg(F.collect_list(F.struct(*table.columns)).alias(name))
        objects = objects.join(lists.hint("merge"), "seq", "left")
    return objects


def _replace_objects(current: DataFrame | None, changed: DataFrame) -> DataFrame:
    now = changed.where("seq IS NOT NULL")
    return now if current is None else current.join(changed, "object_key", "left_anti").unionByName(now)


def _write_outputs(spark: SparkSession, out: dict[str, DataFrame], output_prefix: str, env: str,
                   dataset: str | None) -> DataFrame:
    sinks.write_json_lines(out["rejects"], output_prefix + "-rejects")
    sinks.write_json_lines(out["conform_rejects"], output_prefix + "-table-rejects")
    if env == "prod":
        sinks.write_tables({name: out[name] for name in TEXT_SUFFIXES}, dataset, output_prefix + "-tables")
        sinks.write_json_lines(out["summary"], output_prefix)
        return sinks.read_table(spark, "summary", dataset, output_prefix + "-tables")
    for name, suffix in TEXT_SUFFIXES.items():
        sinks.write_json_lines(out[name], output_prefix + suffix)
    return sinks.read_json_lines(spark, output_prefix + TEXT_SUFFIXES["summary"], "summary")
