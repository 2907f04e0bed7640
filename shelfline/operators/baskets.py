"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_pairs(sales: DataFrame) -> DataFrame:
    """One row per pair of products that share a basket, with how often and the pair's lift.

    A basket is a transaction id and holds each of its products once, however many lines name
    it. ``lift`` compares the baskets holding both with what chance would give if the two were
    bought independently of each other. Lines with a blank sku are left out.

    Baskets join themselves on the transaction id, so the work follows the pairs that really
    occur together rather than all pairs of products.
    """
    lines = sales.where(F.col("sku") != "").select("transaction_id", "sku").distinct()
    baskets = lines.select(F.count_distinct("transaction_id")).scalar()
    holding = lines.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        lines.withColumnRenamed("sku", "sku_a")
        .join(lines.withColumnRenamed("sku", "sku_b"), "transaction_id")
        .where(F.col("sku_a") < F.col("sku_b"))
        .groupBy("sku_a", "sku_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        pairs.join(holding.select(F.col("sku").alias("sku_a"), F.col("n").alias("baskets_a")), "sku_a")
        .join(holding.select(F.col("sku").alias("sku_b"), F.col("n").alias("baskets_b")), "sku_b")
        .select("sku_a", "sku_b", "baskets", "baskets_a", "baskets_b",
                (F.col("baskets").cast("double") * baskets / chance).alias("lift"))
    )
