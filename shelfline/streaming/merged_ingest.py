"""One point-of-sale job over several message sources.

All sources are read as one stream, whatever their formats. The raw stream table itself tells
which sales it holds already: each micro-batch reads the keys of the days it touches and appends
only events of a transaction and window that are new. So nothing is kept in memory between
batches, a source may lag behind the others for any time without losing a message, and a batch
that is repeated after a failure adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from shelfline.operators.dedup import keep_first
from shelfline.operators.pos_events import assign_window, parse_events, split_events
from shelfline.schemas import DEAD_LETTERS, RAW_STREAM_EVENTS
from shelfline.session import configure
from shelfline.sources.messages import read_messages

KEY = ["transaction_id", "window_start"]
DAY = "window_date"
_STORED = StructType([*RAW_STREAM_EVENTS.fields, StructField(DAY, DateType())])


@dataclass(frozen=True)
class MessageSource:
    """A Spark stream source by format and options; file formats watch ``path``."""

    format: str
    path: str = ""
    options: Mapping[str, str] = field(default_factory=dict)


def read_events(spark: SparkSession, events: str) -> DataFrame:
    """The raw stream table that :func:`start_merged_ingest` appends to."""
    return spark.read.schema(_STORED).option("basePath", events).parquet(events).drop(DAY)


def read_dead_letters(spark: SparkSession, dead_letters: str) -> DataFrame:
    """Every rejected message, once per delivery."""
    return spark.read.schema(DEAD_LETTERS).parquet(dead_letters).drop("batch")


def _append_new(events: DataFrame, target: str) -> None:
    fresh = keep_first(events, KEY, [F.col("msg_id"), F.col("arrival_ts")])
    days = [r[0] for r in events.select(DAY).distinct().collect()]  # the days of one micro-batch
    spark = events.sparkSession
    held = spark.read.schema(_STORED).parquet(target).where(F.col(DAY).isin(days)).select(*KEY, DAY)
    fresh.join(held, [*KEY, DAY], "left_anti").select(*_STORED.fieldNames()).write.mode("append").partitionBy(
        DAY).parquet(target)


def start_merged_ingest(spark: SparkSession, sources: Sequence[MessageSource], events: str, dead_letters: str,
                        checkpoint: str, window: str = "60 seconds", max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append the accepted events of all sources to the table ``events``, one per transaction and
    window, and their rejected messages to ``dead_letters``.

    The checkpoint remembers the sources in the given order; add new ones at the end, with a new
    checkpoint. Messages that are then read again change nothing."""
    configure(spark)
    spark.createDataFrame([], _STORED).write.mode("append").partitionBy(DAY).parquet(events)
    streams = [read_messages(spark, s.path, max_files_per_trigger, s.format, **s.options) for s in sources]

    def take(batch: DataFrame, number: int) -> None:
        parsed = parse_events(batch).persist()
        try:
            good, bad = split_events(parsed)
            bad.write.mode("overwrite").parquet(f"{dead_letters}/batch={number:09d}")
            if not good.isEmpty():
                _append_new(assign_window(good, size=window).withColumn(DAY, F.to_date("window_start")), events)
        finally:
            parsed.unpersist()

    w = reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start()
