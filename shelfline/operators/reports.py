"""Reports over the marts.

Sums are exact decimal sums over non-NULL values, cast to double at the end; a
group whose values are all NULL sums to NULL. Rows that match no dimension
form one NULL group.

Grouped reports aggregate the fact by its dimension key first and join the
dimension afterwards: the partial aggregate runs map-side, and the join sees
one row per key instead of one per sale. A key maps to one dimension row, so a
second, tiny aggregate by the dimension attribute gives the same totals as
joining first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.dedup import ascending_nulls_last, keep_first


def resolve_limit(n: int | None, default: int, cap: int) -> int:
    """Row limit of a top-k report: missing or 0 gives the default, above the cap
    gives the cap, negative is an error."""
    if n is None or n == 0:
        return default
    if n < 0:
        raise ValueError(f"limit must not be negative, got {n}")
    return min(int(n), cap)


def _sum_double(col: str) -> F.Column:
    return F.sum(col).cast("double")


def summary(fact: DataFrame) -> DataFrame:
    """One row: total_revenue, units_sold, avg_order_value (mean net per fact row)."""
    return fact.agg(
        _sum_double("net_amount").alias("total_revenue"),
        _sum_double("quantity").alias("units_sold"),
        F.avg("net_amount").cast("double").alias("avg_order_value"),
    )


def _by_key(fact: DataFrame, key: str, **sums: str) -> DataFrame:
    return fact.groupBy(key).agg(*[F.sum(src).alias(name) for name, src in sums.items()])


def trend(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net revenue per calendar day (text yyyy-MM-dd), ascending, the NULL day first."""
    per_key = _by_key(fact, "date_key", net="net_amount")
    cal = F.broadcast(dim_date.select("date_key", "date"))
    return (
        per_key.join(cal, "date_key", "left")
        .groupBy(F.date_format("date", "yyyy-MM-dd").alias("date"))
        .agg(_sum_double("net").alias("net_amount"))
        .orderBy(F.col("date").asc_nulls_first())
    )


def _ranked(df: DataFrame, group: list[str], measure: str = "net_amount") -> DataFrame:
    return df.orderBy(F.col(measure).desc_nulls_last(), *ascending_nulls_last(group))


def by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Net revenue per category, largest first (unknown categories are their own group)."""
    per_key = _by_key(fact, "product_key", net="net_amount")
    out = (
        per_key.join(dim_product.select("product_key", "category"), "product_key", "left")
        .groupBy("category")
        .agg(_sum_double("net").alias("net_amount"))
    )
    return _ranked(out, ["category"])


def by_store(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Net revenue per store id, largest first; stream-only and NULL stores form the NULL row."""
    per_key = _by_key(fact, "store_key", net="net_amount")
    out = (
        per_key.join(dim_store.select("store_key", "store_id"), "store_key", "left")
        .groupBy("store_id")
        .agg(_sum_double("net").alias("net_amount"))
    )
    return _ranked(out, ["store_id"])


def source_split(fact: DataFrame) -> DataFrame:
    """Net revenue and row count per source ('batch', 'stream')."""
    return fact.groupBy("source_type").agg(
        _sum_double("net_amount").alias("net_amount"), F.count(F.lit(1)).alias("row_count")
    )


def category_share(by_cat: DataFrame) -> DataFrame:
    """Each category's fraction of the total of the category report.

    The report has one row per category, so the un-partitioned window runs over a
    handful of rows.
    """
    total = F.sum("net_amount").over(Window.partitionBy())
    share = F.when((total != 0) & F.col("net_amount").isNotNull(), F.col("net_amount") / total)
    return _ranked(by_cat.select("category", "net_amount", share.alias("share")), ["category"])


def top_products(fact: DataFrame, dim_product: DataFrame, n: int | None = 10) -> DataFrame:
    """Best sellers by net revenue grouped by (product_name, sku, brand); at most 50 rows."""
    limit = resolve_limit(n, 10, 50)
    per_key = _by_key(fact, "product_key", qty="quantity", net="net_amount")
    group = ["product_name", "sku", "brand"]
    out = (
        per_key.join(dim_product.select("product_key", *group), "product_key", "left")
        .groupBy(*group)
        .agg(_sum_double("qty").alias("quantity"), _sum_double("net").alias("net_amount"))
    )
    return _ranked(out, group).limit(limit).select(*group, "quantity", "net_amount")


def inventory_risk(fct_inv: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                   n: int | None = 20) -> DataFrame:
    """Lowest stock positions over all snapshot days, with store and product details."""
    limit = resolve_limit(n, 20, 100)
    rows = (
        fct_inv.join(dim_store.select("store_key", "store_id"), "store_key", "left")
        .join(dim_product.select("product_key", "product_name", "sku", "category"),
              "product_key", "left")
        .select(
            "store_id", "product_name", "sku", "category",
            F.col("units_on_hand").cast("double").alias("units_on_hand"),
            F.col("units_in_transit").cast("double").alias("units_in_transit"),
        )
    )
    return rows.orderBy(
        F.col("units_on_hand").asc_nulls_first(),
        *ascending_nulls_last(["store_id", "product_name", "sku", "category", "units_in_transit"]),
    ).limit(limit)


def flag_stockout(stg_inventory: DataFrame, threshold: int = 20) -> DataFrame:
    """Flag rows whose stock on hand is strictly below ``threshold``; units in transit
    do not count, and a NULL count gives a NULL flag."""
    return stg_inventory.select(
        "store_id", "sku", "snapshot_date", "units_on_hand",
        (F.col("units_on_hand") < F.lit(threshold)).alias("at_risk"),
    )


def stockout_latest(stg_inventory: DataFrame, threshold: int = 20) -> DataFrame:
    """Latest snapshot per (store, sku), flagged when below ``threshold``.

    Pairs that stopped reporting keep their last snapshot.
    """
    dated = stg_inventory.where(F.col("snapshot_date").isNotNull())
    latest = keep_first(dated, ["store_id", "sku"], [F.col("snapshot_date").desc()])
    return latest.select(
        "store_id", "sku", "snapshot_date", "units_on_hand", "units_in_transit",
        (F.col("units_on_hand") < F.lit(threshold)).alias("at_risk"),
    )


def daily_by_source(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Net revenue and row count per (day, source), day ascending with the NULL day first."""
    per_key = fact.groupBy("date_key", "source_type").agg(
        F.sum("net_amount").alias("net"), F.count(F.lit(1)).alias("n")
    )
    cal = F.broadcast(dim_date.select("date_key", "date"))
    return (
        per_key.join(cal, "date_key", "left")
        .groupBy(F.date_format("date", "yyyy-MM-dd").alias("date"), "source_type")
        .agg(_sum_double("net").alias("net_amount"), F.sum("n").cast("bigint").alias("row_count"))
        .orderBy(F.col("date").asc_nulls_first(), F.col("source_type").asc_nulls_last())
    )


def overlap(stg_sales: DataFrame, stream_enriched: DataFrame) -> DataFrame:
    """Transactions present in both sources and the stream revenue counted twice.

    Both inputs hold one row per transaction id, so a semi join followed by a
    count gives the distinct overlap.
    """
    both = stream_enriched.join(stg_sales.select("transaction_id"), "transaction_id", "left_semi")
    return both.agg(
        F.count(F.lit(1)).alias("overlap_transactions"),
        F.coalesce(_sum_double("net_amount"), F.lit(0.0)).alias("double_counted_net"),
    )


def sell_through(stg_sales: DataFrame, stg_inventory: DataFrame, stg_shipments: DataFrame,
                 dim_product: DataFrame) -> DataFrame:
    """Units sold over units available per store and product.

    Available are the units of the pair's earliest stock count and all goods received after
    it; without a count, all goods received. Returned goods and negative counts are taken as
    they are, so the ratio may exceed 1; it is NULL unless units were available. Sales,
    counts and deliveries without a store form a store of their own. The category is that
    of the product's current version.
    """
    pair = ["store_id", "sku"]
    known = stg_inventory.where(F.col("snapshot_date").isNotNull()
                                & F.col("units_on_hand").isNotNull())
    opening = known.groupBy(*pair).agg(
        F.min("snapshot_date").alias("opened"),
        F.min_by("units_on_hand", "snapshot_date").alias("opening_units"))
    first, late = opening.select(F.struct(*pair).alias("_pair"), "opened"), F.col("received_date")
    # As a struct the pair also matches where the store is NULL.
    received = stg_shipments.withColumn("_pair", F.struct(*pair)).join(first, "_pair", "left").where(
        F.col("opened").isNull() | late.isNull() | (late > F.col("opened")))
    zero = F.lit(0).cast("bigint")
    moves = (
        stg_sales.select(*pair, F.col("quantity").alias("sold"), zero.alias("opening"),
                         zero.alias("received"))
        .unionByName(stg_inventory.select(*pair, zero.alias("sold"), zero.alias("opening"),
                                          zero.alias("received")))
        .unionByName(opening.select(*pair, zero.alias("sold"),
                                    F.col("opening_units").alias("opening"), zero.alias("received")))
        .unionByName(received.select(*pair, zero.alias("sold"), zero.alias("opening"),
                                     F.col("units_received").alias("received")))
        # A pair whose only deliveries came before its first count still has a row: the count's.
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    sums = moves.groupBy(*pair).agg(
        total("sold").alias("units_sold"), total("opening").alias("opening_units"),
        total("received").alias("units_received"))
    available = F.col("opening_units") + F.col("units_received")
    current = dim_product.where("is_current").select("sku", "category")
    return sums.join(current, "sku", "left").select(
        "store_id", "category", "sku", "units_sold", "opening_units", "units_received",
        available.alias("units_available"),
        F.when(available > 0, F.col("units_sold") / available).alias("sell_through"))



def by_product_version(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Number of sales, units and net amount of every product version, sold or not.

    A sale belongs to the version of its sku that was valid when it was sold; one at the moment
    of a change belongs to the new version. Sales that no version covers form one row per sku,
    with NULL in the version's columns.
    """
    details = ["valid_from", "valid_to", "product_name", "brand", "category", "pack_size"]
    versions = dim_product.select("sku", *details)
    at = F.col("sold_at")
    valid = (F.col("s.sku") == F.col("v.sku")) & (F.col("valid_from") <= at) & (
        F.col("valid_to").isNull() | (at < F.col("valid_to")))
    sold = sales.alias("s").join(versions.alias("v"), valid, "left").select(
        "s.sku", *details, F.lit(1).alias("sale"), "quantity", "net_amount")
    unsold = versions.withColumns({
        "sale": F.lit(0), "quantity": F.lit(None).cast("bigint"),
        "net_amount": F.lit(None).cast(sales.schema["net_amount"].dataType)})
    return sold.unionByName(unsold).groupBy("sku", *details).agg(
        F.sum("sale").alias("sales"), F.sum("quantity").alias("units_sold"),
        _sum_double("net_amount").alias("net_amount"))
