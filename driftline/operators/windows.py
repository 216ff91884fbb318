"""Event-time windows: assignment, per-key counts and the formatted window row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.times import minus_millis, utc_text


def window_counts(
    df: DataFrame,
    time_col: str,
    size: str,
    slide: str | None = None,
    keys: Sequence[str] = ("key",),
    count_col: str = "n",
) -> DataFrame:
    """Rows per epoch-aligned half-open window ``[start, end)`` and key.

    Tumbling when ``slide`` is None; otherwise each row is expanded into
    size / slide overlapping windows. The count is computed partially on the
    map side, so a hot key does not concentrate raw rows in one task.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        df.groupBy(w.alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            count_col,
        )
    )


def format_window_row(
    df: DataFrame,
    processing_time: Column | None = None,
    key_col: str = "key",
    count_col: str = "n",
) -> DataFrame:
    """Add the text columns of a window row.

    ``message`` is the key followed directly by the count; times are UTC text
    with milliseconds; ``event_timestamp`` is the window's last millisecond.
    ``processing_time`` defaults to the clock at evaluation.
    """
    clock = processing_time if processing_time is not None else F.current_timestamp()
    return df.withColumns(
        {
            "event_timestamp": utc_text(minus_millis("window_end", 1)),
            "processing_timestamp": utc_text(clock),
            "start_window_timestamp": utc_text("window_start"),
            "end_window_timestamp": utc_text("window_end"),
            "message": F.concat(F.col(key_col), F.col(count_col).cast("string")),
        }
    )


WINDOW_ROW_COLUMNS = (
    "event_timestamp",
    "processing_timestamp",
    "start_window_timestamp",
    "end_window_timestamp",
    "message",
)


def watermarked_window_counts(
    stream: DataFrame,
    time_col: str,
    size: str,
    delay: str,
    slide: str | None = None,
    keys: Sequence[str] = ("key",),
    count_col: str = "n",
) -> DataFrame:
    """Window counts with Spark's own event-time watermark, for ``outputMode("append")``.

    Each window and key is emitted once, after the watermark (largest event
    time seen minus ``delay``) passes the window's end; state older than the
    watermark is dropped. Spark advances the watermark between micro-batches,
    so which rows count as late depends on how input is cut into batches; use
    ``driftline.streaming.windows.WindowCountProcessor`` when the arrival-minute
    rule must hold exactly.
    """
    return window_counts(stream.withWatermark(time_col, delay), time_col, size, slide, keys, count_col)
