"""Stock-out risk model: labels from the future, and held-out accuracy."""

from __future__ import annotations

import pytest

from shelfline.operators import risk_model
from shelfline.plans.star import Star
from shelfline.session import configure
from tests.conftest import data_dirs


@pytest.mark.parametrize("data_dir", data_dirs("sf0.01"))
def test_model_beats_chance_on_later_days(spark, data_dir):
    configure(spark)
    star = Star.load(spark, data_dir)
    features = risk_model.risk_features(star.stg_inventory, star.stg_sales).cache()
    fitted = risk_model.fit_risk_model(features)
    assert fitted.holdout_auc is not None and fitted.holdout_auc > 0.6
    scored = risk_model.score_latest(fitted, features).collect()
    pairs = {(r.store_id, r.sku) for r in scored}
    assert len(pairs) == len(scored)
    assert all(0.0 <= r.risk_probability <= 1.0 for r in scored)


def test_label_looks_ahead(spark):
    inv = spark.createDataFrame(
        [("S1", "A", f"2024-06-0{d}", u, 0) for d, u in [(1, 50), (2, 40), (3, 10), (4, 60),
                                                          (5, 60), (6, 60), (7, 60)]],
        "store_id string, sku string, snapshot_date string, units_on_hand bigint, "
        "units_in_transit bigint").selectExpr("store_id", "sku", "cast(snapshot_date as date) "
                                              "as snapshot_date", "units_on_hand",
                                              "units_in_transit")
    sales = spark.createDataFrame([], "store_id string, sku string, sold_at timestamp, "
                                      "quantity bigint")
    rows = {r.snapshot_date.day: r.label
            for r in risk_model.risk_features(inv, sales, horizon=2).collect()}
    assert rows[1] == 1.0 and rows[2] == 1.0 and rows[3] == 0.0 and rows[6] is None
