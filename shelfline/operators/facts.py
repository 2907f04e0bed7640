"""Fact tables and their dimension lookups.

Every lookup is a left outer equi-join, so an unmatched row stays with a NULL
key and no lookup multiplies rows: the product lookup joins current versions
only (one per sku), store and calendar keys are unique.

The calendar is bounded by its fixed date range (1,461 rows), so it is always
broadcast. Product and store dimensions grow with the catalog and store count;
adaptive execution broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.keys import surrogate_key, text_of_date
from shelfline.schemas import AMOUNT

FACT_SALES_COLUMNS = ["sales_key", "product_key", "store_key", "date_key", "sold_at",
                      "quantity", "gross_amount", "discount_amount", "net_amount"]
FACT_UNIFIED_COLUMNS = ["sales_key", "product_key", "store_key", "date_key", "source_type",
                        "sold_at", "quantity", "gross_amount", "discount_amount", "net_amount"]
FACT_INVENTORY_COLUMNS = ["inventory_key", "product_key", "store_key", "date_key",
                          "units_on_hand", "units_in_transit"]


def with_product_key(df: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Attach the key of the product's current version (not the one valid at sale time)."""
    current = dim_product.where(F.col("is_current")).select("sku", "product_key")
    return df.join(current, "sku", "left")


def with_store_key(df: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Attach the store key by exact store id; NULL ids never match."""
    return df.join(dim_store.select("store_id", "store_key"), "store_id", "left")


def with_date_key(df: DataFrame, dim_date: DataFrame, column: str = "sold_at") -> DataFrame:
    """Attach the calendar key of the (UTC) day of ``column``; days outside the calendar get NULL."""
    cal = F.broadcast(dim_date.select(F.col("date").alias("__day"), "date_key"))
    return df.join(cal, F.to_date(F.col(column)) == F.col("__day"), "left").drop("__day")


def lookup_keys(df: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                dim_date: DataFrame, date_column: str = "sold_at") -> DataFrame:
    return with_date_key(
        with_store_key(with_product_key(df, dim_product), dim_store), dim_date, date_column
    )


def fct_sales(enriched: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
              dim_date: DataFrame) -> DataFrame:
    """Batch sales fact keyed by (transaction_id, sku)."""
    return lookup_keys(enriched, dim_product, dim_store, dim_date).select(
        surrogate_key("transaction_id", "sku").alias("sales_key"),
        "product_key", "store_key", "date_key", "sold_at", "quantity",
        "gross_amount", F.col("discount_amount").cast(AMOUNT).alias("discount_amount"),
        "net_amount",
    )


def fct_inventory(stg_inventory: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                  dim_date: DataFrame) -> DataFrame:
    """Inventory fact keyed by (sku, store, snapshot day)."""
    return lookup_keys(stg_inventory, dim_product, dim_store, dim_date, "snapshot_date").select(
        surrogate_key("sku", "store_id", text_of_date("snapshot_date")).alias("inventory_key"),
        "product_key", "store_key", "date_key", "units_on_hand", "units_in_transit",
    )


def union_sources(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Stack enriched batch and stream sales, tagged 'batch' / 'stream'.

    No deduplication between the sources: a sale present in both appears twice.
    The stream rows go first in the union: the union's first input gets re-aliased
    when its columns also occur elsewhere in the query, and the batch staging is
    shared with the store dimension, whose shuffle should be reused.
    """
    tagged_batch = batch.withColumn("source_type", F.lit("batch"))
    return stream.withColumn("source_type", F.lit("stream")) \
        .unionByName(tagged_batch).select(*tagged_batch.columns)


def reconcile(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Like :func:`union_sources`, but a stream sale whose transaction id appears in
    batch is dropped, so each transaction is counted once and batch wins."""
    fresh = stream.join(batch.select("transaction_id"), "transaction_id", "left_anti")
    return union_sources(batch, fresh)


def fct_sales_unified(tagged: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                      dim_date: DataFrame) -> DataFrame:
    """Batch and stream sales fact keyed by (transaction_id, sku, source_type)."""
    return lookup_keys(tagged, dim_product, dim_store, dim_date).select(
        surrogate_key("transaction_id", "sku", "source_type").alias("sales_key"),
        "product_key", "store_key", "date_key", "source_type", "sold_at", "quantity",
        "gross_amount", F.col("discount_amount").cast(AMOUNT).alias("discount_amount"),
        "net_amount",
    )


def newer_than(df: DataFrame, target: DataFrame | None, column: str = "sold_at") -> DataFrame:
    """Rows strictly newer than the target's latest ``column``.

    With no target, or a target without any time (first load), every row passes.
    Later, rows at or before the high-water mark and rows without a time are skipped.
    """
    if target is None:
        return df
    mark = target.agg(F.max(column).alias("m")).scalar()
    return df.where(mark.isNull() | (F.col(column) > mark))


def upsert(target: DataFrame | None, updates: DataFrame, key: str = "sales_key") -> DataFrame:
    """Replace target rows whose key appears in ``updates`` and insert the rest."""
    if target is None:
        return updates
    return target.join(updates.select(key), key, "left_anti").unionByName(updates)


COMPARED = ["sold_at", "quantity", "gross_amount", "discount_amount", "net_amount"]


def keyed_sales(enriched: DataFrame) -> DataFrame:
    """The sales key and measures of the batch sales fact, without its dimension keys."""
    return enriched.select(
        surrogate_key("transaction_id", "sku").alias("sales_key"), "sold_at", "quantity",
        "gross_amount", F.col("discount_amount").cast(AMOUNT).alias("discount_amount"), "net_amount")


def differences(full: DataFrame, loaded: DataFrame) -> DataFrame:
    """Sales keys on which a loaded fact disagrees with a full build.

    ``status`` is 'missing' if only the full build has the key, 'extra' if only the loaded fact
    has it, and 'outdated' if a measure differs (NULL equals NULL). Dimension keys are not compared.
    """
    side = lambda df: df.select("sales_key", F.struct(*COMPARED).alias("row"))
    both = side(full).alias("f").join(side(loaded).alias("l"), "sales_key", "full")
    status = (F.when(F.col("l.row").isNull(), "missing").when(F.col("f.row").isNull(), "extra")
              .when(~F.col("f.row").eqNullSafe(F.col("l.row")), "outdated"))
    shown = [F.col(f"{s}.row.{c}").alias(f"{name}_{c}") for s, name in (("f", "full"), ("l", "loaded"))
             for c in ("sold_at", "quantity", "net_amount")]
    return both.select("sales_key", status.alias("status"), *shown).where("status is not null")
