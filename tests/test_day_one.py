"""A hand-sized day: made-up files and messages with dirty rows, and the report
figures they must give."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest

from shelfline.operators import reports
from shelfline.operators.facts import reconcile
from shelfline.plans.star import Star
from shelfline.session import configure
from shelfline.sources.tables import RawTables

D = decimal.Decimal
DAY = dt.date(2024, 3, 1)


@pytest.fixture()
def star(spark):
    configure(spark)
    # Made-up catalog, sales, stock and POS messages for one day.
    products = spark.createDataFrame([
        (" sku0001 ", " Mint Paste ", "Alder", " ORAL_CARE ", 2, DAY),
        ("SKU0002", "Floor Soap", "Birch", "home_care", 1, DAY),
        ("SKU0002", "Floor Soap", "Birch", "home_care", 1, DAY),
        ("SKU0003", "Hand Cream", "Cedar", "personal_care", 4, DAY),
        (None, "No Key", "Alder", "oral_care", 1, DAY),
    ], "sku string, product_name string, brand string, category string, pack_size bigint, "
       "file_date date")
    t = dt.datetime
    sales = spark.createDataFrame([
        ("TX1", "S001", "SKU0001", 2, D("10.00"), D("1.00"), t(2024, 3, 1, 9, 0), DAY),
        ("TX1", "S001", "sku0001", 3, D("10.00"), D("1.00"), t(2024, 3, 1, 9, 5), DAY),
        ("TX2", "S002", "SKU0002", 1, D("4.50"), D("0"), t(2024, 3, 1, 10, 0), DAY),
        ("TX3", "S001", "SKU0009", 1, D("2.00"), D("3.00"), t(2024, 3, 1, 11, 0), DAY),
        (None, "S001", "SKU0001", 1, D("1.00"), D("0"), t(2024, 3, 1, 11, 30), DAY),
        ("TX4", "S002", None, 1, D("1.00"), D("0"), t(2024, 3, 1, 11, 45), DAY),
    ], "transaction_id string, store_id string, sku string, qty bigint, "
       "unit_price decimal(24,9), discount decimal(24,9), sold_at timestamp, file_date date")
    inventory = spark.createDataFrame([
        ("S001", "SKU0001", 19, 5, DAY, DAY), ("S001", "SKU0001", 19, 5, DAY, DAY),
        ("S002", "SKU0002", 20, 0, DAY, DAY), ("S003", "SKU0003", 0, 40, DAY, DAY),
    ], "store_id string, sku string, units_on_hand bigint, units_in_transit bigint, "
       "snapshot_date date, file_date date")
    events = [
        {"transaction_id": "TX2", "store_id": "S002", "sku": "SKU0002", "qty": 1, "price": 4.5,
         "event_ts": "2024-03-01T10:00:00"},
        {"transaction_id": "E1", "store_id": "S099", "sku": "SKU0003", "qty": 2, "price": 3.25,
         "event_ts": "2024-03-01T12:00:00"},
    ]
    messages = spark.createDataFrame(
        [(i, json.dumps(e).encode(), t(2024, 3, 1, 12, i)) for i, e in enumerate(events)],
        "msg_id bigint, value binary, arrival_ts timestamp")
    raw = RawTables(spark, raw_sales=sales, raw_inventory=inventory,
                    raw_product_master=products, pos_messages=messages)
    return Star(spark, raw)


def _money(rows, key, value):
    return {r[key]: round(r[value], 2) for r in rows}


def test_facts_and_dimensions(star):
    fct = {r.sales_key: r for r in star.fct_sales.collect()}
    nets = sorted(float(r.net_amount) for r in fct.values())
    assert nets == [-1.0, 4.5, 29.0]
    assert sum(r.product_key is None for r in fct.values()) == 1
    assert sorted(r.store_id for r in star.dim_store.collect()) == ["S001", "S002", "S003"]


def test_reports(star):
    fact = star.fct_sales_unified
    s = reports.summary(fact).collect()[0]
    assert (round(s.total_revenue, 2), s.units_sold, round(s.avg_order_value, 2)) == \
        (43.5, 8.0, 8.7)
    assert _money(reports.by_category(fact, star.dim_product).collect(), "category",
                  "net_amount") == {"oral_care": 29.0, "home_care": 9.0,
                                    "personal_care": 6.5, None: -1.0}
    assert _money(reports.by_store(fact, star.dim_store).collect(), "store_id",
                  "net_amount") == {"S001": 28.0, "S002": 9.0, None: 6.5}
    split = {r.source_type: (round(r.net_amount, 2), r.row_count)
             for r in reports.source_split(fact).collect()}
    assert split == {"batch": (32.5, 3), "stream": (11.0, 2)}
    rec = reconcile(star.sales_enriched, star.stream_enriched).collect()
    assert len(rec) == 4 and float(sum(r.net_amount for r in rec)) == 39.0
