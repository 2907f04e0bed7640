"""Running stream revenue per store.

Reads the raw stream table as a stream and keeps per-store running totals in
checkpointed state. Revenue is summed as an exact decimal (qty x price, the
price rounded to nine fractional digits), so the totals do not depend on how
events are split into micro-batches or on a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.functions.money import exact_gross
from shelfline.schemas import PRICE, RAW_STREAM_EVENTS
from shelfline.session import configure


def store_totals(events: DataFrame) -> DataFrame:
    """events, units and revenue per store id exactly as sent; NULL products are ignored."""
    revenue = exact_gross("qty", F.col("price").try_cast(PRICE))
    return events.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("qty").alias("units"),
        F.sum(revenue).alias("revenue_exact"),
    )


def _publish(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole (small, one row per store) table each
        # batch; overwriting it is idempotent, so a replayed batch is harmless.
        batch.select("store_id", "events", "units",
                     F.col("revenue_exact").cast("double").alias("revenue")) \
            .write.mode("overwrite").parquet(target)
    return write


def start_live_revenue(spark: SparkSession, events_path: str, target: str, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Maintain per-store totals of the raw stream table at ``events_path`` in ``target``."""
    configure(spark)
    events = spark.readStream.schema(RAW_STREAM_EVENTS).parquet(events_path)
    w = (store_totals(events).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint).foreachBatch(_publish(target)))
    w = w.trigger(availableNow=True) if available_now else \
        w.trigger(processingTime=processing_time or "10 seconds")
    return w.start()
