"""Collection-request messages: decoding, requests and answers.

A message's ``data`` is base64 of a UTF-8 JSON object ``{url, service}``,
``{service: "analytics", viewId}`` or ``{url: <site root>, service:
"hatenastatus"}``.  Messages that do not decode to an object with a text
``service`` are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetally.functions import json as J
from sharetally.functions.urls import share_count_object_key
from sharetally.schemas import DEFAULT_SERVICES

REQUEST_COLUMNS = ("message_id", "delivery_attempt", "service", "url", "view_id", "request_url", "object_key")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds ``v`` (the decoded object), ``reason`` (NULL when usable)."""
    raw = F.try_to_binary(F.regexp_replace("data", r"[ \t\r\n]", ""), F.lit("base64"))
    text = F.when(F.try_validate_utf8(raw.cast("string")).isNotNull(), raw.cast("string"))
    decoded = messages.withColumn("_raw", raw).withColumn("_text", text)
    parsed = J.with_parsed(decoded, "_text", "v")
    is_obj = F.col("v").isNotNull() & F.col("_text").rlike(r"\A[ \t\r\n]*\{")
    reason = (F.when(F.col("_raw").isNull(), "data is not base64")
              .when(F.col("_text").isNull(), "data is not UTF-8 text")
              .when(F.col("v").isNull(), "data is not exactly one JSON value")
              .when(~is_obj, "data is not a JSON object")
              .when(~J.is_string(J.field(F.col("v"), "$.service")), "service is not text"))
    return parsed.withColumn("reason", reason).drop("_raw", "_text")


def decoded_requests(messages: DataFrame) -> DataFrame:
    """Usable messages as ``message_id, delivery_attempt, publish_time,
    service, url, view_id``."""
    ok = classify_messages(messages).filter(F.col("reason").isNull())
    v = F.col("v")
    return ok.select("message_id", "delivery_attempt", "publish_time",
                     F.variant_get(v, "$.service", "string").alias("service"),
                     F.variant_get(v, "$.url", "string").alias("url"),
                     F.variant_get(v, "$.viewId", "string").alias("view_id"))


def message_rejects(messages: DataFrame) -> DataFrame:
    return (classify_messages(messages).filter(F.col("reason").isNotNull())
            .select("message_id", "delivery_attempt", "publish_time", "data", "reason"))


def task_requests(decoded: DataFrame, templates: DataFrame) -> DataFrame:
    """Request URL and storage key of each decoded message.  Stateless:
    every delivered row gives its own row."""
    joined = decoded.join(templates.select("service", "template"), "service", "left")
    per_article = F.col("service").isin(*DEFAULT_SERVICES) & F.col("url").isNotNull()
    return joined.select(
        *decoded.columns,
        F.replace(F.col("template"), F.lit("{url}"), F.col("url")).alias("request_url"),
        F.when(per_article, share_count_object_key(F.col("service"), F.col("url"))).alias("object_key"))


def stream_requests_columns(df: DataFrame) -> DataFrame:
    return df.select(*REQUEST_COLUMNS)


def unanswered_tasks(decoded: DataFrame, responses: DataFrame) -> DataFrame:
    """Per-article requests with no response of the same service and exact
    URL fetched at or after the request.

    Responses are first reduced to the latest fetch per (service, url); a
    request is answered exactly when that latest fetch is not before it, so
    the join sees one row per pair even for the hottest article.
    """
    requests = (decoded.filter(F.col("service").isin(*DEFAULT_SERVICES) & F.col("url").isNotNull())
                .groupBy("message_id")
                .agg(F.first("service").alias("service"), F.first("url").alias("url"),
                     F.min("publish_time").alias("publish_time")))
    last_fetch = responses.groupBy("service", "url").agg(F.max("fetched_at").alias("_last"))
    joined = requests.join(last_fetch, ["service", "url"], "left")
    return (joined.filter(F.col("_last").isNull() | (F.col("_last") < F.col("publish_time")))
            .select("message_id", "service", "url", "publish_time"))
