"""Type 2 product history: one-pass rebuild against the file-by-file replay,
and hand-sized snapshots."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfline.operators.history import apply_snapshot, history_from_files, stage_file
from shelfline.plans.replay import replay_product_history
from shelfline.session import configure
from tests.compare import assert_rows_equal
from tests.conftest import data_dirs

COLS = ["sku", "product_name", "brand", "category", "pack_size", "valid_from", "valid_to"]
SCHEMA = "sku string, product_name string, brand string, category string, pack_size bigint"


@pytest.mark.parametrize("data_dir", data_dirs("sf0.001", "odd"))
def test_one_pass_equals_replay(spark, scratch, data_dir):
    configure(spark)
    raw = spark.read.parquet(f"{data_dir}/raw_product_master.parquet")
    replayed = replay_product_history(spark, raw, f"{scratch}/history").select(*COLS)
    bulk = history_from_files(raw).select(*COLS)
    assert_rows_equal(bulk.collect(), replayed.collect(), label="history")
    # Exactly one open version per sku.
    assert bulk.where("valid_to IS NULL").groupBy("sku").count().where("count > 1").count() == 0


def _file(spark, rows):
    return stage_file(spark.createDataFrame(rows, SCHEMA))


def test_snapshot_days(spark):
    configure(spark)
    # Day 1 (made-up catalog): padded, lower-case and duplicate rows, a NULL sku.
    day1 = _file(spark, [
        (" sku0001 ", " Mint Paste ", "Alder", " ORAL_CARE ", 2),
        ("SKU0002", "Floor Soap", "Birch", "home_care", 1),
        ("SKU0002", "Floor Soap", "Birch", "home_care", 1),
        ("SKU0003", "Hand Cream", "Cedar", "personal_care", 4),
        (None, "No Key", "Alder", "oral_care", 1),
    ])
    h1 = apply_snapshot(None, day1, "2024-03-01 00:00:00")
    assert h1.count() == 3
    # Day 2: SKU0001 changes pack size, SKU0002 unchanged, SKU0003 missing, SKU0004 new.
    day2 = _file(spark, [
        ("SKU0001", "Mint Paste", "Alder", "oral_care", 4),
        ("SKU0002", "Floor Soap", "Birch", "home_care", 1),
        ("SKU0004", "Dog Shampoo", "Alder", "pet_care", 1),
    ])
    h2 = apply_snapshot(h1, day2, "2024-03-02 00:00:00").cache()
    rows = {(r.sku, r.valid_from, r.valid_to) for r in h2.collect()}
    d1, d2 = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    assert rows == {("SKU0001", d1, d2), ("SKU0001", d2, None), ("SKU0002", d1, None),
                    ("SKU0003", d1, None), ("SKU0004", d2, None)}
    # Re-applying the same file at the same time changes nothing.
    h3 = apply_snapshot(h2, day2, "2024-03-02 00:00:00")
    assert_rows_equal(h3.collect(), h2.collect(), label="rerun")
    # A NULL brand equals a NULL brand: no new version.
    n1 = apply_snapshot(None, _file(spark, [("A", "x", None, "c", 1)]), "2024-01-01 00:00:00")
    n2 = apply_snapshot(n1, _file(spark, [("A", "x", None, "c", 1)]), "2024-01-02 00:00:00")
    assert n2.count() == 1


def test_history_continues_across_runs(spark, scratch):
    from shelfline.plans.replay import ProductHistory

    schema = "sku string, product_name string, brand string, category string, pack_size bigint"
    file = lambda pack: spark.createDataFrame([("SKU1", "Soap", "Alder", "home_care", pack)], schema)
    ProductHistory(spark, f"{scratch}/h").apply(file(1), "2024-03-01 00:00:00")
    again = ProductHistory(spark, f"{scratch}/h")
    assert again.apply(file(9), "2024-03-01 00:00:00").count() == 1
    assert again.apply(file(2), "2024-03-08 00:00:00").count() == 2
    rows = ProductHistory(spark, f"{scratch}/h").current.orderBy("valid_from").collect()
    assert [(r.pack_size, r.valid_to is None) for r in rows] == [(1, False), (2, True)]
    # Closed versions stay in the files that first held them.
    history = ProductHistory(spark, f"{scratch}/h")
    closed = {p: f["folder"] for p, f in history.journal.latest().parts("product_snapshot").items() if "closed" in p}
    assert history.apply(file(3), "2024-03-15 00:00:00").count() == 3
    assert closed.items() <= {p: f["folder"] for p, f in history.journal.latest().parts("product_snapshot").items()}.items()
