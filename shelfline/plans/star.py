"""The star schema built lazily from the raw tables.

Each attribute is a DataFrame whose plan starts at the raw scans; nothing is
stored. Staging, product history, dimensions and facts follow the lineage

    raw_sales          -> stg_sales      -> sales_enriched  -> fct_sales, fct_sales_unified
    pos_messages       -> stream events  -> stg_stream_pos -> stream_enriched -> fct_sales_unified
    raw_inventory      -> stg_inventory  -> fct_inventory
    raw_product_master -> product history -> dim_product -> all facts
    stg_sales + stg_inventory -> dim_store;  calendar -> dim_date
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import dimensions as dims
from shelfline.operators import facts, staging
from shelfline.operators.history import history_from_files
from shelfline.operators.pos_events import accepted_events
from shelfline.sources.tables import RawTables, spread


class Star:
    """Lazy staging, dimensions and facts over one set of raw tables.

    ``events`` overrides the accepted stream events (by default derived from the
    raw messages in batch form); ``history`` overrides the product history (by
    default rebuilt from all product files in one pass).
    """

    def __init__(self, spark: SparkSession, raw: RawTables, events: DataFrame | None = None,
                 history: DataFrame | None = None):
        self.spark = spark
        self.raw = raw
        self._events = events
        self._history = history

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Star:
        return cls(spark, RawTables.load(spark, data_dir))

    # staging
    @cached_property
    def stg_sales(self) -> DataFrame:
        return staging.stage_sales(self.raw.sales)

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return staging.stage_inventory(self.raw.inventory)

    @cached_property
    def stg_shipments(self) -> DataFrame:
        return staging.stage_shipments(self.raw.shipments)

    @cached_property
    def stg_product(self) -> DataFrame:
        return staging.stage_product(self.raw.products)

    @cached_property
    def events(self) -> DataFrame:
        if self._events is not None:
            return self._events
        return accepted_events(spread(self.raw.messages))

    @cached_property
    def stg_stream_pos(self) -> DataFrame:
        return staging.stage_stream_pos(self.events)

    @cached_property
    def sales_enriched(self) -> DataFrame:
        return staging.enrich_sales(self.stg_sales)

    @cached_property
    def stream_enriched(self) -> DataFrame:
        return staging.enrich_stream(self.stg_stream_pos)

    # history and dimensions
    @cached_property
    def product_history(self) -> DataFrame:
        return self._history if self._history is not None else history_from_files(self.raw.products)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.product_history)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dims.dim_store(self.stg_sales, self.stg_inventory)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(dims.date_spine(self.spark))

    # facts
    @cached_property
    def tagged(self) -> DataFrame:
        return facts.union_sources(self.sales_enriched, self.stream_enriched)

    @cached_property
    def reconciled(self) -> DataFrame:
        return facts.reconcile(self.sales_enriched, self.stream_enriched)

    @cached_property
    def fct_sales(self) -> DataFrame:
        return facts.fct_sales(self.sales_enriched, self.dim_product, self.dim_store, self.dim_date)

    @cached_property
    def dim_store_for_inventory(self) -> DataFrame:
        """The stores that inventory rows refer to, with the keys of ``dim_store``: a key
        depends on the store id alone, so no sale needs to be read."""
        return dims.dim_store(self.stg_inventory)

    @cached_property
    def fct_inventory(self) -> DataFrame:
        return facts.fct_inventory(self.stg_inventory, self.dim_product,
                                   self.dim_store_for_inventory, self.dim_date)

    @cached_property
    def fct_sales_unified(self) -> DataFrame:
        return facts.fct_sales_unified(self.tagged, self.dim_product, self.dim_store,
                                       self.dim_date)

    @cached_property
    def fct_sales_unified_reconciled(self) -> DataFrame:
        return facts.fct_sales_unified(self.reconciled, self.dim_product, self.dim_store,
                                       self.dim_date)

    def materialize(self, store: Callable[[str, DataFrame], DataFrame],
                    unified: bool = True) -> dict[str, DataFrame]:
        """Compute each mart once, in dependency order, through ``store``.

        ``store(name, df)`` persists a table and returns it read back (a Parquet
        write, or a checkpoint). The product history and dimensions are stored
        before the facts, so the facts look their keys up in the stored dimensions
        and never recompute them. Staged sales and inventory feed several marts, so
        they are cached (memory, spilling to disk) for the duration; a lost cached
        block is recomputed from its lineage.
        """
        cached = [self.stg_sales.persist(StorageLevel.MEMORY_AND_DISK),
                  self.stg_inventory.persist(StorageLevel.MEMORY_AND_DISK)]
        try:
            out = {"product_snapshot": store("product_snapshot", self.product_history)}
            out["dim_product"] = store("dim_product", dims.dim_product(out["product_snapshot"]))
            out["dim_store"] = store("dim_store", self.dim_store)
            out["dim_date"] = store("dim_date", self.dim_date)
            keyed = (out["dim_product"], out["dim_store"], out["dim_date"])
            out["fct_sales"] = store("fct_sales", facts.fct_sales(self.sales_enriched, *keyed))
            out["fct_inventory"] = store("fct_inventory",
                                         facts.fct_inventory(self.stg_inventory, *keyed))
            if unified:
                out["fct_sales_unified"] = store("fct_sales_unified",
                                                 facts.fct_sales_unified(self.tagged, *keyed))
            return out
        finally:
            for df in cached:
                df.unpersist()

    def stored_marts(self) -> dict[str, DataFrame]:
        """The marts checkpointed to the shared checkpoint folder, for jobs that read
        them many times (the data tests, none of which reads the combined fact)."""
        def store(name: str, df: DataFrame) -> DataFrame:
            # The tests read dim_product, not the history it is built from.
            return df if name == "product_snapshot" else df.checkpoint()

        return self.materialize(store, unified=False)

    def marts(self) -> dict[str, DataFrame]:
        return {
            "dim_product": self.dim_product,
            "dim_store": self.dim_store,
            "dim_date": self.dim_date,
            "fct_sales": self.fct_sales,
            "fct_inventory": self.fct_inventory,
            "fct_sales_unified": self.fct_sales_unified,
        }
