"""A third of all rows on one key: results stay whole and exact, and dedups cut
the hot key down per task before the shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfline.operators import sketches, staging
from shelfline.session import configure


def _skewed_sales(spark, n: int = 3000):
    # Made-up sales: every third line is the same hot transaction at the hot store.
    base = dt.datetime(2024, 6, 1)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append(("HOT" if hot else f"T{i}", "S001" if hot or i % 2 else f"S{i % 7:03d}",
                     f"SKU{i % 50:06d}", 1 + i % 4, 2.5, 0.0,
                     base + dt.timedelta(seconds=i), dt.date(2024, 6, 1)))
    df = spark.createDataFrame(rows, "transaction_id string, store_id string, sku string, "
                               "qty bigint, unit_price double, discount double, "
                               "sold_at timestamp, file_date date")
    return df.select(*[F.col(c).cast("decimal(24,9)").alias(c) if c in ("unit_price", "discount")
                       else F.col(c) for c in df.columns]).repartition(8)


def test_hot_key_dedup_is_exact_and_limited_per_task(spark):
    configure(spark)
    raw = _skewed_sales(spark)
    stg = staging.stage_sales(raw)
    rows = stg.collect()
    assert len(rows) == 1 + 2000  # one line for the hot basket, one per other basket
    hot = [r for r in rows if r.transaction_id == "HOT"][0]
    assert hot.sold_at == dt.datetime(2024, 6, 1) + dt.timedelta(seconds=2997)
    stg.write.format("noop").mode("overwrite").save()
    plan = stg._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_hot_store_counts_stay_exact_enough(spark):
    configure(spark)
    cleaned = staging.clean_sales(_skewed_sales(spark))
    est = {r.store_id: r.est_baskets for r in sketches.approx_distinct_baskets(cleaned).collect()}
    exact = {r.store_id: r.n for r in cleaned.groupBy("store_id")
             .agg(F.countDistinct("transaction_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 2)
