"""Enrichment from an ID lookup service.

Two ways to call the service:

* ``enrich_from_replies`` treats the service's answers as a table of
  replies keyed by request (a reply log, or answers fetched once per
  distinct key and stored): enrichment is a left join plus the acceptance
  rule, fully distributed.
* ``driftline.operators.lookup`` calls a live service from the executors.

A reply is accepted when its status is 2xx, it arrived in under the timeout
and its body is not null; the body is kept exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_ID = "ERROR"


def accepted_body(status_code, elapsed_ms, body, timeout_ms: int = 10_000):
    """The reply body when the reply is accepted, else null (as a Column)."""
    ok = (status_code >= 200) & (status_code <= 299) & (elapsed_ms < timeout_ms) & body.isNotNull()
    return F.when(ok, body)


def reply_outcome(status_code, elapsed_ms, body, timeout_ms: int = 10_000):
    """Why a reply is or is not accepted: no_reply, bad_status, slow, null_body or ok."""
    return (
        F.when(status_code.isNull(), F.lit("no_reply"))
        .when((status_code < 200) | (status_code > 299), F.lit("bad_status"))
        .when(elapsed_ms >= timeout_ms, F.lit("slow"))
        .when(body.isNull(), F.lit("null_body"))
        .otherwise(F.lit("ok"))
    )


def enrich_from_replies(df: DataFrame, replies: DataFrame, key_col: str = "line", out_col: str = "UUID", timeout_ms: int = 10_000) -> DataFrame:
    """Add ``out_col``: the accepted reply body for the row's whole key, else ``ERROR``.

    ``replies`` has ``request_key, status_code, body, elapsed_ms`` with one
    row per key. The join is a plain equi-join; Spark picks broadcast or
    shuffle by the measured reply-table size.
    """
    r = replies.select(
        F.col("request_key").alias("_rk"),
        accepted_body(F.col("status_code"), F.col("elapsed_ms"), F.col("body"), timeout_ms).alias("_body"),
    )
    joined = df.join(r, df[key_col] == r["_rk"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_body"), F.lit(ERROR_ID))).drop("_rk", "_body")
