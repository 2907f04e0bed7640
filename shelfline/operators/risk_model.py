"""Stock-out risk: the chance that a store's product falls below the risk
threshold within the next few days, learned from inventory history and sales.

Features per (store, sku, snapshot day), all computed with range windows over
the pair's own history (one shuffle by store and sku):

* units on hand and in transit at the snapshot;
* units sold on the day and over the trailing week;
* days of cover: on-hand units over the trailing daily sales rate;
* the change in on-hand units since the previous snapshot.

The label is whether any snapshot in the next ``horizon`` days is below the
threshold. A logistic regression (MLlib, trained with distributed gradient
aggregation) is fitted on days before a cutoff and scored on the days after
it; the latest snapshot of each pair gets a risk probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["units_on_hand", "units_in_transit", "sold_day", "sold_week", "change"]


def daily_units(stg_sales: DataFrame) -> DataFrame:
    """Units sold per (store, sku, UTC day); map-side partial sums before the shuffle."""
    return (
        stg_sales.where(F.col("sold_at").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id", "sku", F.to_date("sold_at").alias("snapshot_date"))
        .agg(F.sum("quantity").alias("sold_day"))
    )


def risk_features(stg_inventory: DataFrame, stg_sales: DataFrame, threshold: int = 20,
                  horizon: int = 3) -> DataFrame:
    """One row per stock snapshot with features and a label, which is NULL where
    no later snapshot within the horizon tells."""
    inv = stg_inventory.where(F.col("snapshot_date").isNotNull()
                              & F.col("units_on_hand").isNotNull())
    rows = inv.join(daily_units(stg_sales), ["store_id", "sku", "snapshot_date"], "left") \
        .withColumn("day", F.unix_date("snapshot_date")) \
        .fillna(0, ["sold_day", "units_in_transit"])
    pair = Window.partitionBy("store_id", "sku").orderBy("day")
    week = pair.rangeBetween(-6, 0)
    ahead = pair.rangeBetween(1, horizon)
    last_day = F.max("day").over(Window.partitionBy("store_id", "sku"))
    future_min = F.min("units_on_hand").over(ahead)
    out = rows.select(
        "store_id", "sku", "snapshot_date",
        F.col("units_on_hand").cast("double").alias("units_on_hand"),
        F.col("units_in_transit").cast("double").alias("units_in_transit"),
        F.col("sold_day").cast("double").alias("sold_day"),
        F.sum("sold_day").over(week).cast("double").alias("sold_week"),
        (F.col("units_on_hand") - F.lag("units_on_hand").over(pair)).cast("double")
        .alias("change"),
        F.when(last_day - F.col("day") >= horizon,
               (future_min < threshold).cast("double")).alias("label"),
    )
    # NULL where nothing was sold in the week: the stock then lasts for no known time.
    cover = F.when(F.col("sold_week") > 0, F.col("units_on_hand") * 7.0 / F.col("sold_week"))
    return out.withColumn("days_of_cover", cover).fillna(0.0, ["change"])


@dataclass
class RiskModel:
    model: PipelineModel
    holdout_auc: float | None


def fit_risk_model(features: DataFrame, cutoff: str | None = None, horizon: int = 3) -> RiskModel:
    """Fit on labelled days whose label looks no further than ``cutoff`` (default: the last
    fifth of days is held out). With too few days to hold any out, all are learned from."""
    labelled = features.where(F.col("label").isNotNull())
    if cutoff is None:
        bounds = labelled.agg(F.min("snapshot_date").alias("lo"),
                              F.max("snapshot_date").alias("hi")).first()
        if bounds.lo is None:
            raise ValueError("no labelled snapshots to learn from")
        span = (bounds.hi - bounds.lo).days
        cutoff = (bounds.lo + (bounds.hi - bounds.lo) * 0.8).isoformat() if span else \
            bounds.hi.isoformat()
    until = F.date_sub(F.lit(cutoff).cast("date"), horizon)
    train = labelled.where(F.col("snapshot_date") < until)
    test = labelled.where(F.col("snapshot_date") >= F.lit(cutoff).cast("date"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    if not train.limit(1).count():
        return RiskModel(pipeline.fit(labelled), None)
    model = pipeline.fit(train)
    auc = None
    if test.limit(1).count():
        scored = model.transform(test)
        if scored.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    return RiskModel(model, auc)


def score_latest(model: RiskModel, features: DataFrame) -> DataFrame:
    """Risk probability for each pair's latest snapshot."""
    latest = features.withColumn(
        "_last", F.max("snapshot_date").over(Window.partitionBy("store_id", "sku"))
    ).where(F.col("snapshot_date") == F.col("_last")).drop("_last")
    scored = model.model.transform(latest)
    return scored.select(
        "store_id", "sku", "snapshot_date", "units_on_hand", "days_of_cover",
        vector_to_array("probability")[1].alias("risk_probability"),
    )
