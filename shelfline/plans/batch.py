"""Batch jobs over a folder of raw tables: staging, star schema, reports,
data tests and sketches. Each takes ``(spark, data_dir)`` and returns a lazy
DataFrame over the whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.keys import surrogate_key
from shelfline.operators import dimensions as dims
from shelfline.operators import baskets, facts, quality, reports, revisions, risk_model, sketches, staging, stock
from shelfline.operators.pos_events import assign_window, parse_events
from shelfline.plans.replay import backfill_sales_fact
from shelfline.plans.star import Star
from shelfline.session import configure
from shelfline.sources.tables import read_table, spread


def _star(spark: SparkSession, data_dir: str) -> Star:
    configure(spark)
    return Star.load(spark, data_dir)


# ---- cleaning and staging -------------------------------------------------

def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines with an id and a sku, normalised and typed (duplicates kept)."""
    configure(spark)
    return staging.clean_sales(read_table(spark, data_dir, "raw_sales"))


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stock rows with a store and a sku, sku normalised (duplicates kept)."""
    configure(spark)
    return staging.clean_inventory(read_table(spark, data_dir, "raw_inventory"))


def clean_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product master rows with a sku; sku, category, name and brand cleaned."""
    configure(spark)
    return staging.clean_product(read_table(spark, data_dir, "raw_product_master"))


def clean_stream_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted stream events in the sales shape with an exact price."""
    return staging.clean_stream_pos(_star(spark, data_dir).events)


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sales line per transaction id, the latest by sale time."""
    return _star(spark, data_dir).stg_sales


def stg_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stock row per store, sku and snapshot day."""
    return _star(spark, data_dir).stg_inventory


def stg_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest product catalog file, one row per sku."""
    return _star(spark, data_dir).stg_product


def stg_stream_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream sale per transaction id, the latest by event time."""
    return _star(spark, data_dir).stg_stream_pos


def int_sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged batch sales with exact gross and net amounts."""
    return _star(spark, data_dir).sales_enriched


def int_stream_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged stream sales with zero discount and net equal to gross."""
    return _star(spark, data_dir).stream_enriched


# ---- messages -------------------------------------------------------------

def parse_pos_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message, accepted or rejected, with its parsed fields."""
    configure(spark)
    parsed = parse_events(spread(read_table(spark, data_dir, "pos_messages")))
    return parsed.select("msg_id", "accepted", "transaction_id", "store_id", "sku", "qty",
                         "price", "event_ts")


def tumbling_window(spark: SparkSession, data_dir: str, size: str = "60 seconds") -> DataFrame:
    """The fixed arrival-time window of each accepted message."""
    configure(spark)
    parsed = parse_events(spread(read_table(spark, data_dir, "pos_messages")))
    return assign_window(parsed.where("accepted"), size=size).select(
        "msg_id", "window_start", "window_end"
    )


# ---- keys, dimensions and facts -------------------------------------------

def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales key of every distinct (transaction_id, sku) pair of cleaned sales."""
    configure(spark)
    pairs = staging.clean_sales(read_table(spark, data_dir, "raw_sales")) \
        .select("transaction_id", "sku").distinct()
    return pairs.select("transaction_id", "sku",
                        surrogate_key("transaction_id", "sku").alias("sales_key"))


def store_id_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct store ids of staged sales and staged inventory."""
    s = _star(spark, data_dir)
    return dims.distinct_keys("store_id", s.stg_sales, s.stg_inventory)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension."""
    return _star(spark, data_dir).dim_store


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension, 2024-01-01 to 2027-12-31."""
    return _star(spark, data_dir).dim_date


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: every version of the product history."""
    return _star(spark, data_dir).dim_product


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched batch and stream sales stacked and tagged by source."""
    return _star(spark, data_dir).tagged


def reconcile_batch_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and stream sales where batch wins on a shared transaction id."""
    return _star(spark, data_dir).reconciled


def lookup_current_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current product version key of each enriched sale."""
    s = _star(spark, data_dir)
    return facts.with_product_key(s.sales_enriched, s.dim_product).select(
        "transaction_id", "sku", "product_key"
    )


def lookup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store key of each enriched sale."""
    s = _star(spark, data_dir)
    return facts.with_store_key(s.sales_enriched, s.dim_store).select(
        "transaction_id", "store_id", "store_key"
    )


def lookup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar key of each enriched sale's UTC day."""
    s = _star(spark, data_dir)
    return facts.with_date_key(s.sales_enriched, s.dim_date).select(
        "transaction_id", F.to_date("sold_at").alias("sale_date"), "date_key"
    )


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch sales fact (full build)."""
    return _star(spark, data_dir).fct_sales


def fct_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory fact."""
    return _star(spark, data_dir).fct_inventory


def fct_sales_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and stream sales fact."""
    return _star(spark, data_dir).fct_sales_unified


def fct_sales_unified_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and stream sales fact without double counting."""
    return _star(spark, data_dir).fct_sales_unified_reconciled


# ---- reports --------------------------------------------------------------

def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, units sold and mean net amount per fact row."""
    return reports.summary(_star(spark, data_dir).fct_sales_unified)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net revenue in date order."""
    s = _star(spark, data_dir)
    return reports.trend(s.fct_sales_unified, s.dim_date)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per category, largest first."""
    s = _star(spark, data_dir)
    return reports.by_category(s.fct_sales_unified, s.dim_product)


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per store, largest first."""
    s = _star(spark, data_dir)
    return reports.by_store(s.fct_sales_unified, s.dim_store)


def source_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue and rows per source."""
    return reports.source_split(_star(spark, data_dir).fct_sales_unified)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's fraction of net revenue."""
    s = _star(spark, data_dir)
    return reports.category_share(reports.by_category(s.fct_sales_unified, s.dim_product))


def top_products(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """Best-selling products by net revenue (default 10, at most 50)."""
    s = _star(spark, data_dir)
    return reports.top_products(s.fct_sales_unified, s.dim_product, n)


def inventory_risk(spark: SparkSession, data_dir: str, n: int | None = 20) -> DataFrame:
    """Lowest stock positions across all snapshot days (default 20, at most 100)."""
    s = _star(spark, data_dir)
    return reports.inventory_risk(s.fct_inventory, s.dim_store_for_inventory, s.dim_product, n)


def stockout_flag(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Staged stock rows flagged when on-hand units are below the threshold."""
    return reports.flag_stockout(_star(spark, data_dir).stg_inventory, threshold)


def stockout_risk_latest(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Latest stock position per store and sku, flagged when below the threshold."""
    return reports.stockout_latest(_star(spark, data_dir).stg_inventory, threshold)


def daily_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net revenue and rows per source."""
    s = _star(spark, data_dir)
    return reports.daily_by_source(s.fct_sales_unified, s.dim_date)


def stream_batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions in both sources and the stream revenue counted twice."""
    s = _star(spark, data_dir)
    return reports.overlap(s.stg_sales, s.stream_enriched)


def sell_through_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold over units available per store and product, with category."""
    s = _star(spark, data_dir)
    return reports.sell_through(s.stg_sales, s.stg_inventory, s.stg_shipments, s.dim_product)


def stock_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock count against the one before it, goods received and units sold."""
    s = _star(spark, data_dir)
    return stock.stock_variance(s.stg_inventory, s.stg_shipments, s.reconciled)


def stockout_spells(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """When, how long and how deeply each store ran low on a product."""
    return stock.stockout_spells(_star(spark, data_dir).stg_inventory, threshold)


def daily_revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's batch revenue changed as late and corrected files landed."""
    return revisions.daily_revenue_revisions(_star(spark, data_dir).raw.sales)


def sales_by_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of every product version, each sale credited to the version valid at its time."""
    s = _star(spark, data_dir)
    return reports.by_product_version(s.reconciled, s.dim_product)


def fct_sales_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch sales that the daily loads skipped or left outdated, against a full build."""
    s = _star(spark, data_dir)
    loaded = backfill_sales_fact(spark, s.raw.sales, s.raw.products)
    return facts.differences(facts.keyed_sales(s.sales_enriched), loaded)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together: shared baskets and lift of every pair."""
    return baskets.basket_pairs(clean_sales(spark, data_dir))


def stg_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged shipments: one row per shipment and sku, the latest correction winning."""
    return _star(spark, data_dir).stg_shipments


def stockout_risk_model(spark: SparkSession, data_dir: str, threshold: int = 20,
                        horizon: int = 3) -> DataFrame:
    """Learned chance that each store's product drops below the threshold within
    ``horizon`` days, scored on its latest snapshot."""
    s = _star(spark, data_dir)
    features = risk_model.risk_features(s.stg_inventory, s.stg_sales, threshold, horizon)
    features = features.checkpoint()  # fitted several times over; cut the lineage once
    fitted = risk_model.fit_risk_model(features, horizon=horizon)
    return risk_model.score_latest(fitted, features)


# ---- data tests -----------------------------------------------------------

def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate values in the star schema's unique columns."""
    return quality.unique_violations(_star(spark, data_dir).stored_marts())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every required column."""
    return quality.null_counts(_star(spark, data_dir).stored_marts())


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan foreign-key counts of both batch facts."""
    return quality.orphan_counts(_star(spark, data_dir).stored_marts())


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories outside the accepted set."""
    return quality.check_accepted_values(_star(spark, data_dir).dim_product, "category")


def check_net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch sales with a negative net amount."""
    return quality.check_net_amount(_star(spark, data_dir).fct_sales)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All thirty data tests with failures and pass or fail."""
    return quality.run_checks(_star(spark, data_dir).stored_marts())


# ---- sketches -------------------------------------------------------------

def approx_distinct_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct baskets per store and sale day."""
    configure(spark)
    return sketches.approx_distinct_baskets(
        staging.clean_sales(read_table(spark, data_dir, "raw_sales")))


def approx_net_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of line net amount per store."""
    return sketches.approx_net_quantiles(_star(spark, data_dir).sales_enriched)


def approx_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skus holding at least one percent of all units sold."""
    return sketches.heavy_skus(_star(spark, data_dir).stg_sales)
