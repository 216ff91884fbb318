"""Publishing messages to a topic folder that message streams read.

A topic is a folder of Parquet files holding envelope rows
(``message_id, event_time, payload, attributes``); subscribers read it with
``read_message_stream(..., schema=ENVELOPE_SCHEMA)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftline.sources.messages import ENVELOPE_SCHEMA


def envelope(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Envelope columns with their declared types (text payloads are encoded as UTF-8).

    Attributes are kept as given, null included; rows without an attributes
    column get an empty map.
    """
    payload = F.col("payload")
    if dict(df.dtypes).get("payload") == "string":
        payload = F.encode(payload, "UTF-8")
    attrs = F.col("attributes") if "attributes" in df.columns else F.create_map()
    attrs = attrs.cast("map<string,string>")
    cols = [
        F.col("message_id").cast("string").alias("message_id"),
        F.col("event_time").cast("timestamp").alias("event_time"),
        payload.cast("binary").alias("payload"),
        attrs.alias("attributes"),
    ]
    return df.select(*cols, *extra)


def publish(df: DataFrame, topic_dir: str, extra: tuple[str, ...] = (), replace_folder: str | None = None) -> None:
    """Append envelope rows to a topic folder; with ``replace_folder`` replace that sub-folder instead."""
    rows = envelope(df, extra)
    if replace_folder is None:
        rows.write.mode("append").parquet(topic_dir)
    else:
        rows.write.mode("overwrite").parquet(f"{topic_dir.rstrip('/')}/{replace_folder}")


def publish_stream(df: DataFrame, topic_dir: str, checkpoint: str, extra: tuple[str, ...] = (), trigger: dict | None = None) -> StreamingQuery:
    """Continuously publish envelope rows to a topic folder (exactly-once file sink)."""
    writer = envelope(df, extra).writeStream.format("parquet").option("path", topic_dir).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


__all__ = ["ENVELOPE_SCHEMA", "envelope", "publish", "publish_stream"]
