"""Deliver the messages of a named stream source to its own targets, unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.operators.pos_events import parse_events
from shelfline.session import configure

ROUTED = "target string, msg_id bigint, value binary, arrival_ts timestamp"


def routed(messages: DataFrame, source_name: str, dead_letters: str | None = None) -> DataFrame:
    """Messages with their ``target``: the source's name if they hold a valid sale, else
    ``dead_letters``, by default the source's name plus ``-dlq``."""
    rejected = dead_letters or f"{source_name}-dlq"
    return parse_events(messages).select(
        F.when(F.col("accepted"), source_name).otherwise(rejected).alias("target"),
        "msg_id", "value", "arrival_ts")


def start_routing(messages: DataFrame, source_name: str, path: str, checkpoint: str,
                  dead_letters: str | None = None) -> StreamingQuery:
    """Append every message below ``path``, one folder per target, and stop when caught up.

    Both targets belong to one checkpointed query, so that a restart neither loses a message
    nor delivers it twice.
    """
    configure(messages.sparkSession)
    return (
        routed(messages, source_name, dead_letters)
        .writeStream.format("parquet").partitionBy("target")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(path)
    )


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """All delivered messages with their target."""
    return spark.read.schema(ROUTED).parquet(path).select("msg_id", "target", "value", "arrival_ts")
