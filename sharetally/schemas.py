"""Declared output tables: column names, order, types and required columns.

``conform`` applies a declaration to a DataFrame: it selects the columns
in order, casts them, and routes rows whose required columns are NULL to a
rejects output instead of letting them reach the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight social counters of an article, then the three page-view counters,
# in table order.  Names are <service>_<metric>.
SOCIAL_COUNTERS = (
    "twitter_shared", "twitter_likes", "pocket_count", "hatena_bookmark",
    "hatena_comments", "hatena_star", "hatena_colorstar", "facebook_share",
)
PAGEVIEW_COUNTERS = ("analytics_last7days", "analytics_last30days", "analytics_total")
COUNTERS = SOCIAL_COUNTERS + PAGEVIEW_COUNTERS

# Fields of the daily KPI series besides date and url.
KPI_FIELDS = SOCIAL_COUNTERS + ("subscribers", "entries") + PAGEVIEW_COUNTERS
KPI_NUMERIC_FIELDS = ("subscribers", "entries") + COUNTERS

# Services collected per article, in the default order of a refresh run.
DEFAULT_SERVICES = ("twitter", "pocket", "facebook", "hatena", "hatenastar")


def _f(name: str, dtype: T.DataType, required: bool = False) -> T.StructField:
    return T.StructField(name, dtype, not required)


S, L, TS, NTZ, D = T.StringType(), T.LongType(), T.TimestampType(), T.TimestampNTZType(), T.DateType()

TABLES: dict[str, T.StructType] = {
    "row": T.StructType([
        _f("url", S), _f("hier_part", S, True), _f("service", S, True),
        _f("metric", S, True), _f("value", L)]),
    "summary": T.StructType([_f("hier_part", S, True)] + [_f(c, L) for c in COUNTERS]),
    "bookmark": T.StructType([
        _f("url", S, True), _f("hier_part", S, True), _f("user", S, True), _f("comment", S),
        _f("timestamp", NTZ), _f("tags", T.ArrayType(S))]),
    "comment": T.StructType([
        _f("url", S, True), _f("hier_part", S, True), _f("user", S, True), _f("comment", S),
        _f("timestamp", NTZ)]),
    "tag": T.StructType([
        _f("url", S, True), _f("hier_part", S, True), _f("user", S, True), _f("tag", S)]),
    "star": T.StructType([
        _f("url", S, True), _f("hier_part", S, True), _f("name", S, True), _f("quote", S),
        _f("uniq_value", S)]),
    "daily_kpi": T.StructType([_f("date", D, True), _f("url", S)] + [_f(c, L) for c in KPI_FIELDS]),
}


def conform(df: DataFrame, table: str | T.StructType,
            keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Shape ``df`` as the declared table.

    Returns ``(rows, rejects)``.  ``rows`` has exactly the declared columns
    in order and type (plus ``keep`` columns first, for lineage), and only
    rows whose required columns are set.  ``rejects`` holds the other rows
    with a ``reason`` naming the missing columns.
    """
    schema = TABLES[table] if isinstance(table, str) else table
    cols: list[Column] = [F.col(k) for k in keep]
    for fld in schema.fields:
        if fld.name in df.columns:
            cols.append(F.col(fld.name).cast(fld.dataType).alias(fld.name))
        else:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
    shaped = df.select(*cols)
    required = [fld.name for fld in schema.fields if not fld.nullable]
    if not required:
        return shaped, shaped.limit(0).withColumn("reason", F.lit(None).cast("string"))
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    rows = shaped.filter(ok)
    rejects = shaped.filter(~ok).withColumn("reason", F.concat(F.lit("required column is null: "), missing))
    return rows, rejects
