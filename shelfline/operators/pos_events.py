"""Point-of-sale messages: parse, window and deduplicate.

The same functions serve the batch form (a table of delivered messages) and
the streaming form (``readStream``) of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.payload import parse_payload
from shelfline.operators.dedup import keep_first

EVENT_COLUMNS = ["transaction_id", "store_id", "sku", "qty", "price", "event_ts"]


def parse_events(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``accepted``, ``reason`` and the six parsed event fields to each message.

    Every message is either accepted or rejected; parsed fields are NULL when
    rejected. Other columns (msg_id, arrival_ts, the payload) are kept.
    """
    return parse_payload(messages, value)


def split_events(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted events, rejected messages with their original bytes and reason)."""
    good = parsed.where(F.col("accepted")).drop("accepted", "reason")
    bad = parsed.where(~F.col("accepted")).select("msg_id", "value", "reason")
    return good, bad


def assign_window(df: DataFrame, time_col: str = "arrival_ts",
                  size: str = "60 seconds") -> DataFrame:
    """Fixed, epoch-aligned windows ``[k*size, (k+1)*size)`` by ``time_col``.

    A row exactly on a boundary starts the new window.
    """
    w = F.window(time_col, size)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def dedup_in_window(df: DataFrame, key: str = "transaction_id",
                    delay: str = "1 minute", order_col: str = "msg_id") -> DataFrame:
    """Keep one event per (key, window).

    Streaming: a watermark on the window end bounds the state, which is evicted
    once a window is ``delay`` behind the newest one; a message for an already
    evicted window counts as late and is dropped.
    Batch: the first message by ``order_col`` survives, as it would in delivery order.
    """
    if df.isStreaming:
        return df.withWatermark("window_end", delay).dropDuplicates([key, "window_end"])
    return keep_first(df, [key, "window_end"], [F.col(order_col).asc()])


def accepted_events(messages: DataFrame, window_size: str = "60 seconds") -> DataFrame:
    """Batch form of the stream job's output: parsed, accepted, windowed and
    deduplicated events (the rows the raw stream table receives)."""
    good, _ = split_events(parse_events(messages))
    deduped = dedup_in_window(assign_window(good, size=window_size))
    return deduped.select("msg_id", "arrival_ts", *EVENT_COLUMNS)
