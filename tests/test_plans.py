"""Plan checks: no Python UDFs, no cartesian products, dedups limited per task
before the shuffle, and staging filters pushed into the scan."""

from __future__ import annotations

import pytest

from shelfline.plans import batch, stored
from tests.conftest import data_dirs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [batch.stg_sales, batch.stg_inventory, batch.stg_stream_pos, batch.fct_sales,
        batch.fct_inventory, batch.fct_sales_unified, batch.revenue_by_category,
        batch.top_products, batch.inventory_risk, batch.category_share, batch.quality_report,
        batch.approx_distinct_baskets, batch.approx_top_skus, batch.stream_batch_overlap,
        batch.reconcile_batch_wins]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian(spark, job):
    data_dir = data_dirs("sf0.001")[0]
    plan = executed_plan(job(spark, data_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{job.__name__} plans {op}"


def test_dedup_limits_before_shuffle_and_pushes_filters(spark):
    data_dir = data_dirs("sf0.001")[0]
    plan = executed_plan(batch.stg_sales(spark, data_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(sku)]" in plan


def _collected_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [batch.fct_sales, batch.fct_inventory, batch.fct_sales_unified],
                         ids=lambda j: j.__name__)
def test_fact_reuses_the_staging_shuffle_of_its_store_dimension(spark, job):
    data_dir = data_dirs("sf0.001")[0]
    plan = _collected_plan(job(spark, data_dir))
    assert "Reused" in plan
