"""The command line finds every job and documents it."""

from __future__ import annotations

from shelfline.__main__ import jobs


def test_every_job_is_listed_with_a_summary():
    found = jobs()
    for name in ("revenue_by_category", "warehouse_build", "pos_stream_ingest",
                 "fct_sales_incremental_replay", "stockout_risk_model", "quality_report"):
        assert name in found
    assert all((fn.__doc__ or "").strip() for fn in found.values())


def test_run_and_stream_commands(spark, scratch):
    from shelfline.__main__ import main
    from tests.conftest import data_dirs

    data_dir = data_dirs("sf0.001")[0]
    assert main(["run", "sales_summary", data_dir, "--out", f"{scratch}/summary"]) == 0
    assert spark.read.parquet(f"{scratch}/summary").count() == 1
    assert main(["stream", f"{data_dir}/pos_messages.parquet", f"{scratch}/stream"]) == 0
    events = spark.read.parquet(f"{scratch}/stream/raw_stream_pos").count()
    dead = spark.read.parquet(f"{scratch}/stream/pos_dead_letters").count()
    assert events > 0 and dead > 0
