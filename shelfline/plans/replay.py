"""Day-by-day loads that keep state across runs: product history and the
incremental batch sales fact.

Both are tables of a journal. A load only adds what it changes: the history
gains the versions that a file closes beside its open ones, and the sales fact
gains one numbered part per load, whose latest sale time is kept with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators import dimensions as dims
from shelfline.operators import facts, staging
from shelfline.functions.keys import surrogate_key
from shelfline.operators.dedup import keep_first
from shelfline.operators.history import apply_snapshot, history_from_files, stage_file
from shelfline.sources.journal import Journal, Run, Tables


def file_days(df: DataFrame, column: str = "file_date") -> list[str]:
    """The distinct load days of a raw table, ascending (one value per landed file)."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()
    return [r[0].strftime("%Y-%m-%d") for r in rows]


def _midnight(day: str) -> str:
    return f"{day} 00:00:00"


SNAPSHOT = "product_snapshot"
_OPEN, _CLOSED = "open-", "closed-"


def apply_catalog(run: Run, raw_file: DataFrame, run_ts: str) -> None:
    """Apply one product file at ``run_ts`` ('yyyy-MM-dd HH:mm:ss', UTC) to the stored history.

    Only open versions are read and written anew; those that the file closes are added to
    the closed ones. A file of a run time that the history already covers changes nothing."""
    stamp = "".join(c for c in run_ts if c.isdigit())
    opened = next((p for p in run.parts(SNAPSHOT) if p.startswith(_OPEN)), None)
    if opened is None:
        run.put(SNAPSHOT, apply_snapshot(None, stage_file(raw_file), run_ts), _OPEN + stamp)
    elif stamp > opened.removeprefix(_OPEN):
        new = apply_snapshot(run.read(SNAPSHOT, opened), stage_file(raw_file), run_ts)
        run.put(SNAPSHOT, new.where("valid_to is not null"), _CLOSED + stamp)
        if run.parts(SNAPSHOT)[_CLOSED + stamp]["rows"] == "0":
            run.drop(SNAPSHOT, _CLOSED + stamp)
        run.put(SNAPSHOT, new.where("valid_to is null"), _OPEN + stamp)
        run.drop(SNAPSHOT, opened)


class ProductHistory:
    """Type 2 product history stored under ``root``. Opening a folder that holds one continues it."""

    def __init__(self, spark: SparkSession, root: str):
        self.journal = Journal(spark, root)

    @property
    def current(self) -> DataFrame | None:
        tables = self.journal.latest()
        return tables.read(SNAPSHOT) if SNAPSHOT in tables else None

    def apply(self, raw_file: DataFrame, run_ts: str) -> DataFrame:
        """Apply one product file as :func:`apply_catalog` does, and return the whole history."""
        with self.journal.run(run_ts) as run:
            apply_catalog(run, raw_file, run_ts)
        return self.current


def _no_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "sku string, product_name string, brand string, category string, pack_size bigint, "
            "valid_from timestamp, valid_to timestamp")


def replay_product_history(spark: SparkSession, raw_products: DataFrame, root: str) -> DataFrame:
    """Apply every product file in ``file_date`` order, run time = the file's midnight UTC."""
    history = ProductHistory(spark, root)
    for day in file_days(raw_products):
        history.apply(raw_products.where(F.col("file_date") == F.lit(day).cast("date")),
                      _midnight(day))
    if history.current is None:
        raise ValueError("no product files to apply")
    return history.current


FACT = "fct_sales"
LOAD_DAY, LOAD = "load_date", "load_number"


def current_sales(tables: Tables) -> DataFrame:
    """The batch sales fact: per sales key, the row that the latest load wrote."""
    order = [F.col(LOAD).desc(), F.col("sold_at").desc_nulls_last()]
    return keep_first(tables.read(FACT), ["sales_key"], order).drop(LOAD_DAY, LOAD)


def read_sales_fact(spark: SparkSession, fact_root: str) -> DataFrame:
    """The batch sales fact stored below ``fact_root``."""
    return current_sales(Journal(spark, fact_root).latest())


def sales_fact_versions(spark: SparkSession, fact_root: str) -> DataFrame:
    """Every version of every fact row: the day of the load that wrote it (``loaded_on``) and of
    the one that replaced it (``replaced_on``, NULL while it stands). The fact after day D holds
    the rows loaded up to D and not replaced by then. Compacting forgets replaced versions."""
    loads = Journal(spark, fact_root).latest().read(FACT)
    versions = keep_first(loads, ["sales_key", LOAD_DAY],
                          [F.col(LOAD).desc(), F.col("sold_at").desc_nulls_last()])
    next_load = F.lead(LOAD_DAY).over(Window.partitionBy("sales_key").orderBy(LOAD))
    return versions.select(
        "sales_key", F.col(LOAD_DAY).alias("loaded_on"), next_load.alias("replaced_on"),
        *[c for c in loads.columns if c not in ("sales_key", LOAD_DAY, LOAD)])


def high_water_mark(tables: Tables) -> int | None:
    """Latest sale time in the fact in microseconds since 1970, or None while it holds none.

    Every load has noted its own, so no data is read."""
    return max((int(p["high"]) for p in tables.parts(FACT).values() if p["high"]), default=None)


def _put_load(run: Run, rows: DataFrame, number: int) -> None:
    run.put(FACT, rows, f"{number:09d}", high=F.max(F.unix_micros("sold_at")))


def load_sales(run: Run, day: str, day_rows: DataFrame, history: DataFrame | None) -> None:
    """One daily load of the batch sales fact, adding one numbered part.

    The day's landed rows are staged alone and their keys looked up against the
    product history as it stands at load time. Only sales strictly newer than the
    fact's high-water mark are kept (all of them on the first load, or while the
    fact holds no sale time). A key loaded again supersedes its earlier copy when the
    fact is read (:func:`current_sales`), which is the upsert on the sales key. Days may be
    loaded in any order and more than once; a load without new sales changes nothing.
    """
    mark = high_water_mark(run)
    stg = staging.stage_sales(day_rows)
    versions = history if history is not None else _no_history(run.spark)
    keyed = facts.fct_sales(staging.enrich_sales(stg), dims.dim_product(versions),
                            dims.dim_store(stg), dims.dim_date(dims.date_spine(run.spark)))
    if mark is not None:
        keyed = keyed.where(F.col("sold_at") > F.timestamp_micros(F.lit(mark)))
    earlier = run.parts(FACT)
    number = max(map(int, earlier), default=0) + 1
    _put_load(run, keyed.withColumn(LOAD_DAY, F.lit(day).cast("date")).withColumn(LOAD, F.lit(number)), number)
    if number > 1 and run.parts(FACT)[f"{number:09d}"]["rows"] == "0":
        run.drop(FACT, f"{number:09d}")


def compact_sales(run: Run) -> None:
    """Fold all loads of the fact into one part that holds only the rows that stand.

    The fact reads the same afterwards, and faster: each later read has fewer rows to compare."""
    loads = list(run.parts(FACT))
    if len(loads) > 1:
        order = [F.col(LOAD).desc(), F.col("sold_at").desc_nulls_last()]
        _put_load(run, keep_first(run.read(FACT), ["sales_key"], order), max(map(int, loads)) + 1)
        run.drop(FACT, *loads)


def load_sales_day(spark: SparkSession, fact_root: str, day: str, day_rows: DataFrame,
                   history: DataFrame | None) -> DataFrame:
    """Load one day into the fact stored below ``fact_root`` (:func:`load_sales`) and return the fact."""
    journal = Journal(spark, fact_root)
    with journal.run(day) as run:
        load_sales(run, day, day_rows, history)
    return current_sales(journal.latest())


def load_sales_days(spark: SparkSession, raw_sales: DataFrame, raw_products: DataFrame,
                    root: str) -> DataFrame:
    """Replay the daily loads over every landed day in order, applying each product
    file before the sales of its day, as the daily jobs would have run."""
    history = ProductHistory(spark, f"{root}/product_history")
    product_days = file_days(raw_products)
    applied = 0
    fact_root = f"{root}/fct_sales"
    days = file_days(raw_sales)
    if not days:
        raise ValueError("no sales files to load")
    for day in days:
        while applied < len(product_days) and product_days[applied] <= day:
            d = product_days[applied]
            history.apply(raw_products.where(F.col("file_date") == F.lit(d).cast("date")),
                          _midnight(d))
            applied += 1
        day_rows = raw_sales.where(F.col("file_date") == F.lit(day).cast("date"))
        load_sales_day(spark, fact_root, day, day_rows, history.current)
    return read_sales_fact(spark, fact_root)


def backfill_sales_fact(spark: SparkSession, raw_sales: DataFrame,
                        raw_products: DataFrame) -> DataFrame:
    """The fact that :func:`load_sales_days` leaves behind, computed in one pass.

    * Each landed day is staged alone: the dedup window is partitioned by
      ``(file_date, transaction_id)``.
    * The high-water mark before day d is the running maximum of the latest sale
      time of all earlier days (a load only ever adds rows newer than the mark, so
      the mark after a load is the larger of the old mark and the day's latest
      sale). Day d keeps rows strictly newer than it; while the mark is still NULL
      (first load) every row is kept.
    * Upserting in day order leaves, per sales key, the row of the latest day that
      loaded it.
    * A day's rows take the product version open at that day's midnight, i.e. the
      version current after applying all product files up to that day.

    Everything is a window or a join over the whole table: no per-day jobs and no
    driver loop, so it scales with the cluster rather than with the number of days.
    The per-day marks are one row per landed day and are broadcast.
    """
    stg = staging.stage_sales(raw_sales, within=["file_date"])
    marks = stg.groupBy("file_date").agg(F.max("sold_at").alias("day_max")).select(
        "file_date",
        F.max("day_max").over(
            Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("mark"),
    )
    loaded = stg.join(F.broadcast(marks), "file_date").where(
        F.col("mark").isNull() | (F.col("sold_at") > F.col("mark")))
    enriched = staging.enrich_sales(loaded, keep=["file_date"])

    versions = dims.dim_product(history_from_files(raw_products)).select(
        F.col("sku").alias("v_sku"), "product_key", "valid_from", "valid_to")
    at = F.col("file_date").cast("timestamp")
    as_of = (
        (F.col("sku") == F.col("v_sku")) & (F.col("valid_from") <= at)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    )
    calendar = F.broadcast(dims.dim_date(dims.date_spine(spark)).select(
        F.col("date").alias("__day"), "date_key"))
    fact = (
        enriched.join(versions, as_of, "left")
        .join(calendar, F.to_date("sold_at") == F.col("__day"), "left")
        .select(
            "file_date",
            surrogate_key("transaction_id", "sku").alias("sales_key"),
            "product_key",
            F.when(F.col("store_id").isNotNull(), surrogate_key("store_id")).alias("store_key"),
            "date_key", "sold_at", "quantity", "gross_amount",
            F.col("discount_amount").cast("decimal(38,9)").alias("discount_amount"),
            "net_amount",
        )
    )
    return keep_first(fact, ["sales_key"], [F.col("file_date").desc()]).drop("file_date")
