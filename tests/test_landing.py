"""Landing CSV files and raw loads: exact round trips and idempotent reloads."""

from __future__ import annotations

import datetime as dt
import decimal

from shelfline.session import configure
from shelfline.sources.landing import read_landing, read_landing_all, write_landing, write_landing_day
from shelfline.sources.raw_load import load_landed_day
from shelfline.schemas import RAW_SALES
from tests.compare import assert_rows_equal

D = decimal.Decimal
UTC = dt.timezone.utc

# Made-up sales lines with awkward text: tabs, quotes, commas, blanks, line breaks, NULLs, Unicode.
ROWS = [
    ("t1", "S001", "SKU000001", 2, D("1.50"), D("0"), dt.datetime(2024, 6, 1, 9, 0, 0, 123456),
     dt.date(2024, 6, 1)),
    ("t1", "S001", "SKU000001", 2, D("1.50"), D("0"), dt.datetime(2024, 6, 1, 9, 0, 0, 123456),
     dt.date(2024, 6, 1)),
    ("t2", "S001 ", "\tsku000002 ", None, D("0.000000001"), None, None, dt.date(2024, 6, 1)),
    ("t3", None, "", 1, D("1234567890.12"), D("-0.5"), dt.datetime(1970, 1, 1),
     dt.date(2024, 6, 2)),
    ('t"4,', "Sé", "  ", 3, None, D("2"), dt.datetime(2023, 12, 31, 23, 59, 59),
     dt.date(2024, 6, 2)),
    ("two\nlines", "a\r\nb", '"\n', 1, D("1"), D("0"), dt.datetime(2024, 6, 2, 9), dt.date(2024, 6, 2)),
    ("007", "", "SKU薄", 0, D("9.99"), D("10.00"), dt.datetime(2024, 6, 2, 0, 0),
     dt.date(2024, 6, 3)),
]
SCHEMA = ("transaction_id string, store_id string, sku string, qty bigint, "
          "unit_price decimal(24,9), discount decimal(24,9), sold_at timestamp, file_date date")


def test_round_trip_keeps_every_value(spark, scratch):
    configure(spark)
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_landing(df, f"{scratch}/landing", "sales")
    back = read_landing_all(spark, f"{scratch}/landing", "sales")
    assert back.columns == [*RAW_SALES.fieldNames(), "file_date"]
    assert_rows_equal(back.collect(), df.collect(), label="round trip")
    one_day = read_landing(spark, f"{scratch}/landing", "sales", "2024-06-02").collect()
    assert len(one_day) == 3


def test_partition_load_replaces_only_its_day(spark, scratch):
    configure(spark)
    df = spark.createDataFrame(ROWS, SCHEMA)
    land, target = f"{scratch}/landing", f"{scratch}/raw"
    write_landing(df, land, "sales")
    for day in ["2024-06-02", "2024-06-01", "2024-06-03", "2024-06-01"]:
        load_landed_day(spark, land, "sales", day, target, partitioned=True)
    assert_rows_equal(spark.read.parquet(target).collect(), df.collect(), label="partitioned")
    # The day-1 file changes: reloading it replaces exactly that day.
    changed = spark.createDataFrame([ROWS[0]], SCHEMA)
    write_landing(changed, land, "sales")
    load_landed_day(spark, land, "sales", "2024-06-01", target, partitioned=True)
    got = spark.read.parquet(target)
    assert got.where("file_date = '2024-06-01'").count() == 1
    assert got.where("file_date <> '2024-06-01'").count() == 4
    # A file without rows leaves the day empty, and the day can fill again.
    write_landing_day(changed.limit(0).drop("file_date"), land, "sales", "2024-06-01")
    load_landed_day(spark, land, "sales", "2024-06-01", target, partitioned=True)
    assert spark.read.parquet(target).where("file_date = '2024-06-01'").count() == 0
    assert spark.read.parquet(target).count() == 4
    write_landing(changed, land, "sales")
    load_landed_day(spark, land, "sales", "2024-06-01", target, partitioned=True)
    assert spark.read.parquet(target).count() == 5


def test_full_refresh_keeps_only_last_load(spark, scratch):
    configure(spark)
    df = spark.createDataFrame(ROWS, SCHEMA)
    land, target = f"{scratch}/landing", f"{scratch}/raw"
    write_landing(df, land, "sales")
    for day in ["2024-06-01", "2024-06-02", "2024-06-02"]:
        load_landed_day(spark, land, "sales", day, target)
    got = spark.read.parquet(target).collect()
    want = [r[:7] for r in ROWS if r[7] == dt.date(2024, 6, 2)]
    assert_rows_equal(got, want, label="full refresh")
