"""Cleaning and staging of the raw tables.

``clean_*`` drop rows without their identifying columns, normalise product
codes and give the columns their staged names and types; duplicates are kept.
``stage_*`` then reduce each cleaned table to one row per key, with a total
tie-break so a rerun always keeps the same row.

NULL filters look at raw values: a blank sku survives and becomes ''.
store_id is never trimmed or case-folded; a trailing space makes another store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.money import exact_gross, exact_net
from shelfline.functions.text import norm_code, trim_ws
from shelfline.operators.dedup import ascending_nulls_last, keep_first
from shelfline.schemas import AMOUNT, PRICE

SALES_COLUMNS = ["transaction_id", "store_id", "sku", "quantity", "unit_price",
                 "discount_amount", "sold_at"]
STREAM_COLUMNS = ["transaction_id", "store_id", "sku", "quantity", "unit_price", "sold_at"]
INVENTORY_COLUMNS = ["store_id", "sku", "units_on_hand", "units_in_transit", "snapshot_date"]
PRODUCT_COLUMNS = ["sku", "product_name", "brand", "category", "pack_size"]


def clean_sales(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw sales lines with a transaction id and a sku, renamed and typed.

    ``keep`` names extra columns carried through unchanged (e.g. ``file_date``).
    """
    return raw.where(F.col("transaction_id").isNotNull() & F.col("sku").isNotNull()).select(
        *keep,
        F.col("transaction_id").cast("string"),
        F.col("store_id").cast("string"),
        norm_code("sku").alias("sku"),
        F.col("qty").cast("bigint").alias("quantity"),
        F.col("unit_price").cast(PRICE),
        F.col("discount").cast(PRICE).alias("discount_amount"),
        F.col("sold_at").cast("timestamp"),
    )


def stage_sales(raw: DataFrame, key: str | Sequence[str] = "transaction_id",
                within: Sequence[str] = ()) -> DataFrame:
    """One row per transaction id: the latest by sold_at (NULL lowest), then the
    remaining columns ascending, NULLs last.

    A basket of several lines keeps a single line, and a basket sent again later
    replaces the earlier copy. ``key`` can widen the grain, e.g. to include sku;
    ``within`` stages each group of those columns (e.g. each landed day) on its
    own and keeps them in the output.
    """
    cleaned = clean_sales(raw, keep=within)
    keys = [*within, *([key] if isinstance(key, str) else key)]
    rest = [c for c in SALES_COLUMNS if c not in keys and c != "sold_at"]
    order = [F.col("sold_at").desc_nulls_last(), *ascending_nulls_last(rest)]
    return keep_first(cleaned, keys, order).select(*within, *SALES_COLUMNS)


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Raw stock rows with a store and a sku; NULL and negative counts stay."""
    return raw.where(F.col("store_id").isNotNull() & F.col("sku").isNotNull()).select(
        F.col("store_id").cast("string"),
        norm_code("sku").alias("sku"),
        F.col("units_on_hand").cast("bigint"),
        F.col("units_in_transit").cast("bigint"),
        F.col("snapshot_date").cast("date"),
    )


def stage_inventory(raw: DataFrame) -> DataFrame:
    """One row per (store, sku, snapshot day); among conflicting counts the
    smallest units_on_hand, then units_in_transit (NULLs last)."""
    cleaned = clean_inventory(raw)
    keys = ["store_id", "sku", "snapshot_date"]
    return keep_first(
        cleaned, keys, ascending_nulls_last(["units_on_hand", "units_in_transit"])
    ).select(*INVENTORY_COLUMNS)


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Goods-received lines with a shipment id and a sku; returned goods are negative."""
    return raw.where(F.col("shipment_id").isNotNull() & F.col("sku").isNotNull()).withColumn(
        "sku", norm_code("sku"))


def stage_shipments(raw: DataFrame) -> DataFrame:
    """One row per (shipment, sku): the line of the latest file, so that corrections win."""
    order = [F.col("file_date").desc(),
             *ascending_nulls_last(["store_id", "units_received", "received_date"])]
    return keep_first(clean_shipments(raw), ["shipment_id", "sku"], order).drop("file_date")


def clean_product(raw: DataFrame) -> DataFrame:
    """Product master rows with a sku: sku normalised, name and brand trimmed,
    category trimmed and lower-cased. Unknown categories stay as they are."""
    cols = [
        norm_code("sku").alias("sku"),
        trim_ws("product_name").alias("product_name"),
        trim_ws("brand").alias("brand"),
        F.lower(trim_ws("category")).alias("category"),
        F.col("pack_size").cast("bigint"),
    ]
    if "file_date" in raw.columns:
        cols.append(F.col("file_date"))
    return raw.where(F.col("sku").isNotNull()).select(*cols)


def dedup_products(cleaned: DataFrame, keys: tuple[str, ...] = ("sku",)) -> DataFrame:
    """One row per sku (within ``keys``): the smallest by name, brand, category,
    pack size, NULLs last."""
    rest = [c for c in PRODUCT_COLUMNS if c not in keys]
    return keep_first(cleaned, list(keys), ascending_nulls_last(rest))


def stage_product(raw: DataFrame) -> DataFrame:
    """The current catalog (rows of the latest file), one row per normalised sku."""
    if "file_date" in raw.columns:
        latest = raw.agg(F.max("file_date")).scalar()
        raw = raw.where(F.col("file_date") == latest)
    return dedup_products(clean_product(raw).select(*PRODUCT_COLUMNS)).select(*PRODUCT_COLUMNS)


def clean_stream_pos(events: DataFrame) -> DataFrame:
    """Accepted stream events in the sales shape; the float price becomes an exact
    decimal rounded half away from zero to nine fractional digits."""
    return events.where(F.col("transaction_id").isNotNull() & F.col("sku").isNotNull()).select(
        F.col("transaction_id"),
        F.col("store_id"),
        norm_code("sku").alias("sku"),
        F.col("qty").cast("bigint").alias("quantity"),
        F.col("price").try_cast(PRICE).alias("unit_price"),
        F.col("event_ts").alias("sold_at"),
    )


def stage_stream_pos(events: DataFrame) -> DataFrame:
    """One row per transaction id: the latest by event time (NULL lowest), then the
    remaining columns ascending, NULLs last. Removes the copies that the windowed
    dedup lets through across window boundaries."""
    cleaned = clean_stream_pos(events)
    rest = ["store_id", "sku", "quantity", "unit_price"]
    order = [F.col("sold_at").desc_nulls_last(), *ascending_nulls_last(rest)]
    return keep_first(cleaned, ["transaction_id"], order).select(*STREAM_COLUMNS)


def enrich_sales(stg: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staged batch sales with exact gross and net amounts (net may be negative)."""
    return stg.select(
        *keep,
        "transaction_id", "store_id", "sku", "sold_at", "quantity", "unit_price",
        "discount_amount",
        exact_gross("quantity", "unit_price").cast(AMOUNT).alias("gross_amount"),
        exact_net("quantity", "unit_price", "discount_amount").alias("net_amount"),
    )


def enrich_stream(stg: DataFrame) -> DataFrame:
    """Staged stream sales in the batch shape: zero discount, net equal to gross."""
    gross = exact_gross("quantity", "unit_price").cast(AMOUNT)
    return stg.select(
        "transaction_id", "store_id", "sku", "sold_at", "quantity", "unit_price",
        F.lit(0).cast(PRICE).alias("discount_amount"),
        gross.alias("gross_amount"),
        gross.alias("net_amount"),
    )
