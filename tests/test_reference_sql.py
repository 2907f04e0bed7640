"""Every batch job against its reference SQL in DuckDB, over whole tables."""

from __future__ import annotations

import duckdb
import pytest

from shelfline.plans import batch, stored
from shelfline.plans.reference_sql import BY_JOB
from tests.compare import assert_rows_equal
from tests.conftest import data_dirs

RAW = ("raw_sales", "raw_inventory", "raw_product_master", "raw_shipments", "pos_messages")

# Results whose row order is part of the answer.
ORDERED = {"revenue_trend", "revenue_by_category", "revenue_by_store", "category_share",
           "top_products", "inventory_risk", "daily_revenue_by_source"}

JOBS = {name: getattr(batch, name, None) or getattr(stored, name, None)
        for name in BY_JOB}
JOBS["surrogate_key"] = batch.surrogate_keys
JOBS = {k: v for k, v in JOBS.items() if v is not None}

SLOW = {"pos_stream_ingest", "pos_dead_letters", "live_revenue_by_store", "product_history_replay",
        "landing_partition_write", "warehouse_build", "fct_sales_incremental_replay",
        "fct_sales_daily_loads"}


def reference_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


CASES = [(d, name) for d in data_dirs("sf0.001", "odd", "sf0.01") for name in sorted(JOBS)
         if not (name in SLOW and not d.endswith("sf0.001"))]


@pytest.mark.parametrize("data_dir,name", CASES, ids=[f"{d.rsplit('/', 1)[-1]}-{n}"
                                                       for d, n in CASES])
def test_job_matches_reference(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).collect()
    expected = reference_rows(data_dir, BY_JOB[name])
    assert_rows_equal(actual, expected, ordered=name in ORDERED, label=name)
