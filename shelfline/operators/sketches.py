"""Approximate aggregates for dashboards at scale.

All of them aggregate map-side: each task reduces its rows to one sketch or
partial sum per group before the shuffle, so a hot store or sku costs one
partial row per task rather than all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_baskets(cleaned_sales: DataFrame, lg_k: int = 13) -> DataFrame:
    """Estimated distinct transaction ids per (store, UTC sale day), by HyperLogLog sketches
    whose size grows with the group up to 2^lg_k registers."""
    return (
        cleaned_sales.where(F.col("sold_at").isNotNull())
        .groupBy("store_id", F.to_date("sold_at").alias("sale_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("transaction_id", lg_k)).alias("est_baskets"))
    )


def approx_net_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of line net amount per store.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; the returned
    values occur in the group with a rank error of at most ``1/accuracy`` of its size.
    """
    q = F.percentile_approx("net_amount", [0.5, 0.95], accuracy)
    return (
        enriched.where(F.col("net_amount").isNotNull())
        .groupBy("store_id")
        .agg(q.alias("q"))
        .select("store_id", F.col("q")[0].cast("double").alias("p50"),
                F.col("q")[1].cast("double").alias("p95"))
    )


def heavy_skus(stg_sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Skus holding at least ``share`` of all units sold, with their units.

    The number of distinct skus is bounded by the catalog, so the per-sku totals
    are exact after a map-side partial aggregate; the total is a global sum of
    those totals. Exact totals satisfy any approximate-count contract.
    """
    qty = stg_sales.where(F.col("quantity").isNotNull() & F.col("sku").isNotNull())
    per_sku = qty.groupBy("sku").agg(F.sum("quantity").alias("est_units"))
    total = qty.agg(F.sum("quantity")).scalar()
    return per_sku.where(F.col("est_units") >= F.lit(share) * total).select(
        "sku", F.col("est_units").cast("bigint")
    )
