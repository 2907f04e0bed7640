"""Stock reconciliation: explain each count by what came in and went out since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_variance(stg_inventory: DataFrame, stg_shipments: DataFrame,
                   sales: DataFrame) -> DataFrame:
    """One row per stock count that has an earlier count of the same store and sku.

    ``variance`` is the count less what it should be: the previous count, plus goods received,
    less units sold, from the day after that count on. A negative one means missing stock.
    Movements without a store or a date explain no count, and missing quantities count as 0.

    Counts and movements become one row per store, sku and day before the shuffle by pair.
    Running totals then give the movements between two counts as a difference, so no movement
    is joined with the intervals it could fall into.
    """
    none = F.lit(None).cast("bigint")
    pair = ["store_id", "sku"]
    counts = stg_inventory.select(*pair, F.col("snapshot_date").alias("day"), "units_on_hand",
                                  none.alias("received"), none.alias("sold"))
    received = stg_shipments.select(*pair, F.col("received_date").alias("day"),
                                    none.alias("units_on_hand"),
                                    F.col("units_received").alias("received"), none.alias("sold"))
    sold = sales.select(*pair, F.to_date("sold_at").alias("day"), none.alias("units_on_hand"),
                        none.alias("received"), F.col("quantity").alias("sold"))
    days = (
        counts.unionByName(received).unionByName(sold)
        .where(F.col("store_id").isNotNull() & F.col("day").isNotNull())
        .groupBy(*pair, "day")
        # Staged stock has one count per day, so the maximum is that count.
        .agg(F.max("units_on_hand").alias("units_on_hand"),
             F.coalesce(F.sum("received"), F.lit(0)).alias("received"),
             F.coalesce(F.sum("sold"), F.lit(0)).alias("sold"))
    )
    in_order = Window.partitionBy(*pair).orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = lambda c: F.col(c) - F.lag(c).over(in_order)
    expected = F.col("previous_units") + F.col("units_received") - F.col("units_sold")
    return (
        days.withColumns({c: F.sum(c).over(so_far) for c in ("received", "sold")})
        .where(F.col("units_on_hand").isNotNull())
        .select(*pair, F.col("day").alias("snapshot_date"),
                F.lag("day").over(in_order).alias("previous_date"),
                F.lag("units_on_hand").over(in_order).alias("previous_units"),
                since("received").alias("units_received"), since("sold").alias("units_sold"),
                "units_on_hand")
        .where(F.col("previous_date").isNotNull())
        .select(*pair, "snapshot_date", "previous_date", "previous_units", "units_received",
                "units_sold", expected.alias("expected_units"), "units_on_hand",
                (F.col("units_on_hand") - expected).alias("variance"))
    )


def stockout_spells(stg_inventory: DataFrame, threshold: int = 20) -> DataFrame:
    """Every unbroken run of stock counts below ``threshold`` of a store and sku, one row each.

    Days without a count do not break a spell. ``recovered_on`` is the day of the next count at
    or above the threshold, NULL while the spell lasts. It is the same for all counts of a spell
    and differs between spells, so it also tells them apart.
    """
    pair = ["store_id", "sku"]
    low = F.col("units_on_hand") < threshold
    later = Window.partitionBy(*pair).orderBy(F.desc("snapshot_date"))
    return (
        stg_inventory.where(F.col("snapshot_date").isNotNull() & F.col("units_on_hand").isNotNull())
        # From the latest count backwards, the last recovery seen is the next one in time.
        .withColumn("recovered_on", F.last(F.when(~low, F.col("snapshot_date")), ignorenulls=True).over(later))
        .where(low)
        .groupBy(*pair, "recovered_on")
        .agg(F.min("snapshot_date").alias("started_on"), F.max("snapshot_date").alias("last_low_on"),
             F.count("*").alias("low_counts"), F.count_if(F.col("units_on_hand") <= 0).alias("empty_counts"),
             F.min("units_on_hand").alias("lowest_units"))
        .select(*pair, "started_on", "last_low_on", "recovered_on", "low_counts", "empty_counts", "lowest_units")
    )
