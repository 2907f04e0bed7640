"""Incremental sales loads: the one-pass backfill against day-by-day loading."""

from __future__ import annotations

import pytest

from shelfline.plans.replay import (
    backfill_sales_fact,
    load_sales_days,
)
from shelfline.session import configure
from tests.compare import assert_rows_equal
from tests.conftest import data_dirs


@pytest.mark.parametrize("data_dir", data_dirs("sf0.001", "odd"))
def test_backfill_equals_daily_loads(spark, scratch, data_dir):
    configure(spark)
    sales = spark.read.parquet(f"{data_dir}/raw_sales.parquet")
    products = spark.read.parquet(f"{data_dir}/raw_product_master.parquet")
    daily = load_sales_days(spark, sales, products, f"{scratch}/daily")
    bulk = backfill_sales_fact(spark, sales, products)
    assert_rows_equal(bulk.collect(), daily.collect(), label="fact")
    assert bulk.groupBy("sales_key").count().where("count > 1").count() == 0


@pytest.mark.parametrize("data_dir", data_dirs("sf0.001", "odd"))
def test_missed_rows_make_up_the_difference(spark, data_dir):
    from shelfline.operators.facts import COMPARED, keyed_sales
    from shelfline.plans import batch
    from shelfline.plans.star import Star

    columns = ["sales_key", *COMPARED]
    star = Star.load(spark, data_dir)
    missed = {r.sales_key: r.status for r in batch.fct_sales_missed_rows(spark, data_dir).collect()}
    full = {r.sales_key: r for r in keyed_sales(star.sales_enriched).select(columns).collect()}
    loaded = {r.sales_key: r for r in
              backfill_sales_fact(spark, star.raw.sales, star.raw.products).select(columns).collect()}
    want = {k: "missing" if k not in loaded else "extra" if k not in full else "outdated"
            for k in full.keys() | loaded.keys() if full.get(k) != loaded.get(k)}
    assert missed == want
