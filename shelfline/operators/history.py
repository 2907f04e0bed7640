"""Type 2 product history.

A version is closed when any tracked column (name, brand, category, pack
size) changes, compared NULL-safely; a product missing from a file keeps its
open version. ``valid_to`` of a closed version equals ``valid_from`` of its
successor, both the run time of the file that changed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.staging import PRODUCT_COLUMNS, clean_product, dedup_products

TRACKED = ("product_name", "brand", "category", "pack_size")
HISTORY_COLUMNS = [*PRODUCT_COLUMNS, "valid_from", "valid_to"]


def stage_file(raw_file: DataFrame) -> DataFrame:
    """One product file staged alone: cleaned, one row per sku."""
    return dedup_products(clean_product(raw_file).select(*PRODUCT_COLUMNS)).select(*PRODUCT_COLUMNS)


def _differs(a: str, b: str, cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return out


def apply_snapshot(history: DataFrame | None, staged: DataFrame, run_ts,
                   key: str = "sku", tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Apply one staged file to the history at ``run_ts`` (a timestamp literal).

    * new key: open a version;
    * open version differs: close it at ``run_ts`` and open a new one;
    * otherwise nothing. Re-applying the same file at the same time changes nothing;
      a different file at the same time replaces the version that time opened.
    """
    ts = F.lit(run_ts).cast("timestamp")
    opened = staged.select(*[F.col(c) for c in staged.columns if c in HISTORY_COLUMNS]) \
        .withColumn("valid_from", ts).withColumn("valid_to", F.lit(None).cast("timestamp"))
    if history is None:
        return opened.select(*HISTORY_COLUMNS)

    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    j = open_.alias("o").join(staged.alias("s"), F.col(f"o.{key}") == F.col(f"s.{key}"), "full")
    has_o = F.col(f"o.{key}").isNotNull()
    has_s = F.col(f"s.{key}").isNotNull()
    changed = has_o & has_s & _differs("o", "s", tracked)
    same_time = F.col("o.valid_from") == ts

    # Versions that stay as they are, or are closed by this file.
    kept = j.where(has_o & ~(changed & same_time)).select(
        *[F.col(f"o.{c}") for c in PRODUCT_COLUMNS],
        F.col("o.valid_from"),
        F.when(changed, ts).otherwise(F.col("o.valid_to")).alias("valid_to"),
    )
    # New versions: unseen keys, and changed keys.
    new = j.where(has_s & (~has_o | changed)).select(
        *[F.col(f"s.{c}") for c in PRODUCT_COLUMNS],
        ts.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    return closed.select(*HISTORY_COLUMNS).unionByName(kept).unionByName(new)


def history_from_files(raw: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """The whole history from all product files at once, in one shuffle by sku.

    Equivalent to applying the files one by one in ``file_date`` order with run
    time ``file_date 00:00:00 UTC``, starting from no history: a file opens a
    version exactly when its staged row differs from the row of the previous file
    in which the sku appeared, and a version ends where the next one starts.
    """
    run_ts = run_ts if run_ts is not None else F.col("file_date").cast("timestamp")
    staged = dedup_products(clean_product(raw), keys=("sku", "file_date")) \
        .withColumn("run_ts", run_ts)
    by_time = Window.partitionBy("sku").orderBy("run_ts")
    prev = {c: F.lag(c).over(by_time) for c in TRACKED}
    first = F.lag("run_ts").over(by_time).isNull()
    change = first
    for c in TRACKED:
        change = change | ~F.col(c).eqNullSafe(prev[c])
    versions = staged.withColumn("_opens", change).where("_opens")
    return versions.select(
        *PRODUCT_COLUMNS,
        F.col("run_ts").alias("valid_from"),
        F.lead("run_ts").over(by_time).alias("valid_to"),
    )
