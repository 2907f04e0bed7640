"""Reports and checks on hand-sized inputs with odd rows."""

from __future__ import annotations

import decimal

import pytest

from shelfline.operators import reports
from shelfline.operators.reports import resolve_limit

D = decimal.Decimal


def test_limits():
    assert resolve_limit(None, 10, 50) == 10
    assert resolve_limit(0, 10, 50) == 10
    assert resolve_limit(7, 10, 50) == 7
    assert resolve_limit(500, 10, 50) == 50
    with pytest.raises(ValueError):
        resolve_limit(-1, 10, 50)


FACT = ("sales_key string, product_key string, store_key string, date_key string, "
        "source_type string, quantity bigint, net_amount decimal(38,9)")


def test_grouped_reports_keep_null_groups(spark):
    fact = spark.createDataFrame([
        ("s1", "p1", "k1", "d1", "batch", 2, D("10.5")),
        ("s2", "p1", None, "d1", "stream", 1, D("1.25")),
        ("s3", None, "k1", None, "batch", 1, D("-1")),
        ("s4", "p2", "k2", "d2", "batch", None, None),
    ], FACT)
    dim_product = spark.createDataFrame(
        [("p1", "oral_care", "Paste", "SKU1", "B"), ("p2", "pet_care", "Soap", "SKU2", "B")],
        "product_key string, category string, product_name string, sku string, brand string")
    by_cat = reports.by_category(fact, dim_product).collect()
    assert [(r.category, r.net_amount) for r in by_cat] == [
        ("oral_care", 11.75), (None, -1.0), ("pet_care", None)]
    share = reports.category_share(reports.by_category(fact, dim_product)).collect()
    assert share[0].share == pytest.approx(11.75 / 10.75)
    assert share[2].share is None
    summary = reports.summary(fact).collect()[0]
    assert summary.total_revenue == pytest.approx(10.75)
    assert summary.units_sold == 4.0
    split = {r.source_type: (r.net_amount, r.row_count) for r in reports.source_split(fact).collect()}
    assert split == {"batch": (9.5, 3), "stream": (1.25, 1)}
    empty = reports.summary(fact.limit(0)).collect()
    assert len(empty) == 1 and empty[0].total_revenue is None


def test_stockout_threshold(spark):
    inv = spark.createDataFrame(
        [("S1", "A", None, 19, 5), ("S1", "B", None, 20, 0), ("S1", "C", None, -3, 0),
         ("S1", "D", None, None, 1)],
        "store_id string, sku string, snapshot_date date, units_on_hand bigint, "
        "units_in_transit bigint")
    flags = {r.sku: r.at_risk for r in reports.flag_stockout(inv).collect()}
    assert flags == {"A": True, "B": False, "C": True, "D": None}


def test_sell_through_by_brute_force(spark):
    import datetime as dt
    sales = spark.createDataFrame([
        ("t1", "S1", "A", 3, dt.datetime(2024, 6, 1, 10)),
        ("t2", "S1", "A", 2, dt.datetime(2024, 6, 2, 10)),
        ("t3", "S2", "B", 5, dt.datetime(2024, 6, 2, 10)),
        ("t4", None, "A", 9, dt.datetime(2024, 6, 2, 10)),
    ], "transaction_id string, store_id string, sku string, quantity bigint, sold_at timestamp")
    inv = spark.createDataFrame([
        ("S1", "A", dt.date(2024, 6, 1), 10, 0), ("S1", "A", dt.date(2024, 6, 2), 5, 0),
        ("S3", "C", dt.date(2024, 6, 2), 0, 4), ("S2", "B", dt.date(2024, 6, 1), -2, 0),
    ], "store_id string, sku string, snapshot_date date, units_on_hand bigint, "
       "units_in_transit bigint")
    d = dt.date
    shipments = spark.createDataFrame([
        ("d1", "S1", "A", 4, d(2024, 6, 1)), ("d2", "S1", "A", 8, d(2024, 6, 2)),
        ("d3", "S1", "A", 2, None), ("d4", None, "A", 3, d(2024, 6, 2)),
        ("d5", "S4", "A", -1, d(2024, 6, 1)),
    ], "shipment_id string, store_id string, sku string, units_received bigint, "
       "received_date date")
    products = spark.createDataFrame([("A", "oral_care", True), ("A", "old", False)],
                                     "sku string, category string, is_current boolean")
    got = {(r.store_id, r.sku): tuple(r)[1:2] + tuple(r)[3:]
           for r in reports.sell_through(sales, inv, shipments, products).collect()}
    assert got == {
        ("S1", "A"): ("oral_care", 5, 10, 10, 20, 5 / 20), ("S2", "B"): (None, 5, -2, 0, -2, None),
        ("S3", "C"): (None, 0, 0, 0, 0, None), (None, "A"): ("oral_care", 9, 0, 3, 3, 3.0),
        ("S4", "A"): ("oral_care", 0, 0, -1, -1, None)}


def test_newer_than_and_upsert(spark):
    import datetime as dt

    from shelfline.operators.facts import newer_than, upsert

    t = dt.datetime
    schema = "sales_key string, sold_at timestamp, v bigint"
    target = spark.createDataFrame([("a", t(2024, 1, 1), 1), ("b", t(2024, 1, 2), 1)], schema)
    updates = spark.createDataFrame(
        [("b", t(2024, 1, 3), 2), ("c", t(2024, 1, 2), 2), ("d", None, 2), ("e", t(2024, 1, 4), 2)],
        schema)
    fresh = newer_than(updates, target)
    assert sorted(r.sales_key for r in fresh.collect()) == ["b", "e"]
    merged = {r.sales_key: r.v for r in upsert(target, fresh).collect()}
    assert merged == {"a": 1, "b": 2, "e": 2}
    # With no target, or one without any sale time, everything loads.
    assert newer_than(updates, None).count() == 4
    assert newer_than(updates, target.limit(0)).count() == 4
