"""Declared schemas of the raw tables and the stream tables.

Landing CSV files are always read with these schemas, never inferred: inference
would turn identifiers such as ``007`` into numbers and drop text exactly as typed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(24, 9)
AMOUNT = DecimalType(38, 9)

RAW_SALES = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("store_id", StringType()),
        StructField("sku", StringType()),
        StructField("qty", LongType()),
        StructField("unit_price", PRICE),
        StructField("discount", PRICE),
        StructField("sold_at", TimestampType()),
    ]
)

RAW_INVENTORY = StructType(
    [
        StructField("store_id", StringType()),
        StructField("sku", StringType()),
        StructField("units_on_hand", LongType()),
        StructField("units_in_transit", LongType()),
        StructField("snapshot_date", DateType()),
    ]
)

RAW_PRODUCT_MASTER = StructType(
    [
        StructField("sku", StringType()),
        StructField("product_name", StringType()),
        StructField("brand", StringType()),
        StructField("category", StringType()),
        StructField("pack_size", LongType()),
    ]
)

# Landing domains: folder name -> declared schema of its CSV files.
LANDING_SCHEMAS = {
    "sales": RAW_SALES,
    "inventory": RAW_INVENTORY,
    "product_master": RAW_PRODUCT_MASTER,
}

def _with_file_date(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("file_date", DateType())])


RAW_SHIPMENTS = StructType(
    [
        StructField("shipment_id", StringType()),
        StructField("store_id", StringType()),
        StructField("sku", StringType()),
        StructField("units_received", LongType()),
        StructField("received_date", DateType()),
    ]
)

# Stored raw tables: the landed columns plus the day of the file they came in.
RAW_TABLE_SCHEMAS = {
    "raw_sales": _with_file_date(RAW_SALES),
    "raw_inventory": _with_file_date(RAW_INVENTORY),
    "raw_product_master": _with_file_date(RAW_PRODUCT_MASTER),
    "raw_shipments": _with_file_date(RAW_SHIPMENTS),
}

POS_MESSAGES = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("value", BinaryType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

RAW_TABLE_SCHEMAS["pos_messages"] = POS_MESSAGES

# The raw stream table: one accepted, windowed-deduplicated event per row.
RAW_STREAM_POS = StructType(
    [
        StructField("transaction_id", StringType(), False),
        StructField("store_id", StringType(), False),
        StructField("sku", StringType(), False),
        StructField("qty", LongType()),
        StructField("price", DoubleType()),
        StructField("event_ts", TimestampType()),
    ]
)

# The stored raw stream table: each event with its delivery id, arrival and window.
RAW_STREAM_EVENTS = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("window_start", TimestampType()),
        *[StructField(f.name, f.dataType, True) for f in RAW_STREAM_POS.fields],
    ]
)

DEAD_LETTERS = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("value", BinaryType()),
        StructField("reason", StringType()),
    ]
)

