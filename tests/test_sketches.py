"""Approximate sketches against exact answers computed by brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from shelfline.operators import sketches, staging
from shelfline.plans.star import Star
from shelfline.session import configure
from tests.conftest import data_dirs


@pytest.mark.parametrize("data_dir", data_dirs("sf0.01", "odd"))
def test_distinct_baskets_within_error(spark, data_dir):
    configure(spark)
    cleaned = staging.clean_sales(spark.read.parquet(f"{data_dir}/raw_sales.parquet"))
    est = {(r.store_id, r.sale_date): r.est_baskets
           for r in sketches.approx_distinct_baskets(cleaned).collect()}
    exact = defaultdict(set)
    for r in cleaned.where("sold_at IS NOT NULL").collect():
        exact[(r.store_id, r.sold_at.date())].add(r.transaction_id)
    assert set(est) == set(exact)
    misses = 0
    for k, ids in exact.items():
        err = abs(est[k] - len(ids))
        assert err <= 0.15 * len(ids) + 1e-9 or err <= 2
        misses += err > max(0.05 * len(ids), 2)
    assert misses <= 0.01 * len(exact)


@pytest.mark.parametrize("data_dir", data_dirs("sf0.01", "odd"))
def test_quantiles_within_rank_error(spark, data_dir):
    configure(spark)
    enriched = Star.load(spark, data_dir).sales_enriched
    got = {r.store_id: (r.p50, r.p95) for r in sketches.approx_net_quantiles(enriched).collect()}
    groups = defaultdict(list)
    for r in enriched.where("net_amount IS NOT NULL").select("store_id", "net_amount").collect():
        groups[r.store_id].append(float(r.net_amount))
    assert set(got) == set(groups)
    for store, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.95), got[store]):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)
