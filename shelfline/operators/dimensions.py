"""Dimensions: store, calendar and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.keys import surrogate_key, text_of_date, text_of_timestamp

CALENDAR_START = "2024-01-01"
CALENDAR_END = "2028-01-01"  # exclusive


def distinct_keys(column: str, *dfs: DataFrame) -> DataFrame:
    """Distinct values of ``column`` across the inputs (UNION DISTINCT).

    Each input is reduced to its distinct values before the union, so the
    map-side partial aggregate runs per input and only distinct values shuffle.

    Order matters for plan reuse, not for the result: the union takes its column
    ids from its first input, which Spark re-aliases when those ids also occur
    elsewhere in the query. That alias lands in the first input's lineage and
    stops the shuffle below it from being reused, so pass first the input the
    rest of the query does not share.
    """
    if not dfs:
        raise ValueError("distinct_keys needs at least one input")
    parts = [d.select(column).distinct() for d in dfs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def dim_store(stg_sales: DataFrame, stg_inventory: DataFrame | None = None,
              shared: str = "sales") -> DataFrame:
    """Every store id seen in staged sales or inventory, with its key.

    Stores seen only in the stream are absent. A NULL store id gives a row whose
    key no fact row will join to. ``shared`` names the input whose staging the
    calling query also uses for its fact ('sales' or 'inventory'); it is placed
    so that its shuffle is computed once and reused (see :func:`distinct_keys`).
    """
    if stg_inventory is None:
        sources = [stg_sales]
    elif shared == "inventory":
        sources = [stg_sales, stg_inventory]
    else:
        sources = [stg_inventory, stg_sales]
    return distinct_keys("store_id", *sources).select(
        surrogate_key("store_id").alias("store_key"), "store_id"
    )


def date_spine(spark: SparkSession, start: str = CALENDAR_START,
               end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` (exclusive)."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))
        ).alias("date")
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each day; Sunday is day 1, weekends are days 1 and 7."""
    dow = F.dayofweek("date")
    return spine.select(
        surrogate_key(text_of_date("date")).alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.date_format("date", "MMMM").alias("month_name"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def dim_product(history: DataFrame) -> DataFrame:
    """Each product version keyed by (sku, valid_from); current while still open."""
    return history.select(
        surrogate_key("sku", text_of_timestamp("valid_from")).alias("product_key"),
        "sku", "product_name", "brand", "category", "pack_size",
        "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
