"""Jobs that store tables or run streams, over a folder of raw tables.

Each takes ``(spark, data_dir)``, writes below a fresh folder under
``spark.checkpoint.dir`` and returns the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.pos_events import EVENT_COLUMNS
from shelfline.plans import build
from shelfline.plans.replay import (
    load_sales_days,
    replay_product_history,
    sales_fact_versions,
)
from shelfline.session import configure, new_run_dir
from shelfline.sources.landing import read_landing_all, write_landing
from shelfline.sources.tables import RawTables, read_table, table_path
from shelfline.streaming.live_revenue import start_live_revenue
from shelfline.streaming.pos_ingest import PosStreamPaths, await_all, run_pos_stream


def pos_stream_paths(run_dir: str, source: str) -> PosStreamPaths:
    return PosStreamPaths(
        source=source,
        events=f"{run_dir}/raw_stream_pos",
        dead_letters=f"{run_dir}/pos_dead_letters",
        checkpoint=f"{run_dir}/_checkpoints/pos",
    )


def ingest_pos_messages(spark: SparkSession, data_dir: str, run_dir: str) -> PosStreamPaths:
    """Run the stream job over the delivered messages until it has caught up."""
    paths = pos_stream_paths(run_dir, table_path(data_dir, "pos_messages"))
    await_all(run_pos_stream(spark, paths))
    return paths


def pos_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, window-deduplicated events appended to the raw stream table."""
    configure(spark)
    paths = ingest_pos_messages(spark, data_dir, new_run_dir(spark, "pos_stream"))
    return spark.read.parquet(paths.events).select(*EVENT_COLUMNS)


def pos_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with their original bytes and reason."""
    configure(spark)
    paths = ingest_pos_messages(spark, data_dir, new_run_dir(spark, "pos_stream"))
    return spark.read.parquet(paths.dead_letters).select("msg_id", "value", "reason")


def live_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running events, units and revenue per store over the raw stream table."""
    configure(spark)
    run_dir = new_run_dir(spark, "live_revenue")
    paths = ingest_pos_messages(spark, data_dir, run_dir)
    target = f"{run_dir}/live_revenue_by_store"
    q = start_live_revenue(spark, paths.events, target, f"{run_dir}/_checkpoints/live")
    await_all([q])
    return spark.read.parquet(target)


def product_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 product history from applying every product file in day order."""
    configure(spark)
    root = new_run_dir(spark, "product_history")
    return replay_product_history(spark, read_table(spark, data_dir, "raw_product_master"), root)


def fct_sales_incremental_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch sales fact after loading every landed day in turn into a stored fact."""
    configure(spark)
    return load_sales_days(spark, read_table(spark, data_dir, "raw_sales"),
                           read_table(spark, data_dir, "raw_product_master"),
                           new_run_dir(spark, "sales_loads"))


def fct_sales_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the batch sales fact's rows, as the daily loads wrote and replaced them."""
    configure(spark)
    root = new_run_dir(spark, "sales_loads")
    load_sales_days(spark, read_table(spark, data_dir, "raw_sales"),
                    read_table(spark, data_dir, "raw_product_master"), root)
    return sales_fact_versions(spark, f"{root}/fct_sales")


def landing_partition_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales written as headed CSV per day folder, then read back from all folders."""
    configure(spark)
    root = f"{new_run_dir(spark, 'landing')}/landing"
    write_landing(read_table(spark, data_dir, "raw_sales"), root, "sales")
    return read_landing_all(spark, root, "sales")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored marts of a new warehouse, with the row count of each."""
    return build_warehouse(spark, data_dir, new_run_dir(spark, "warehouse"))


def build_warehouse(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Stream ingest, product history replay, then the stored marts and their tests.

    A warehouse that ``root`` already holds is continued: the stream takes only new messages,
    the history only new catalog files, and the marts are stored anew. Returns the row count
    of each stored mart.
    """
    configure(spark)
    run_dir = root.rstrip("/")
    paths = pos_stream_paths(run_dir, table_path(data_dir, "pos_messages"))
    streams = run_pos_stream(spark, paths)
    raw = RawTables.load(spark, data_dir)
    # The product history replay runs while the stream queries catch up.
    history = replay_product_history(spark, raw.products, f"{run_dir}/product_history")
    await_all(streams)
    events = spark.read.parquet(paths.events)
    stored = build.build_marts(spark, raw, events, history, run_dir)
    build.run_quality(spark, stored, run_dir)
    return build.table_counts(spark, run_dir)
