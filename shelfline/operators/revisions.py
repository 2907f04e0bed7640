"""How figures changed as late and corrected files landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.dedup import ascending_nulls_last
from shelfline.operators.staging import SALES_COLUMNS, enrich_sales, stage_sales
from shelfline.schemas import AMOUNT


def sale_versions(raw_sales: DataFrame) -> DataFrame:
    """Each version of a sale that stood after some file: ``file_date`` brought it, and
    ``replaced_on`` is the file that brought a better one, NULL while it stands.

    A file brings a new version when its best row of a transaction comes before those of all
    earlier files in staging order. All files are compared in one shuffle by transaction.
    """
    staged = stage_sales(raw_sales, within=["file_date"])
    rest = [c for c in SALES_COLUMNS if c not in ("transaction_id", "sold_at")]
    best_first = Window.partitionBy("transaction_id").orderBy(
        F.col("sold_at").desc_nulls_last(), *ascending_nulls_last(rest), "file_date")
    by_file = Window.partitionBy("transaction_id").orderBy("file_date")
    best_before = F.min("_place").over(by_file.rowsBetween(Window.unboundedPreceding, -1))
    return (
        staged.withColumn("_place", F.row_number().over(best_first))
        .withColumn("_before", best_before)
        .where(F.col("_before").isNull() | (F.col("_place") < F.col("_before")))
        .withColumn("replaced_on", F.lead("file_date").over(by_file))
        .drop("_place", "_before")
    )


def daily_revenue_revisions(raw_sales: DataFrame) -> DataFrame:
    """The batch sales of each day as known after each file that changed them.

    One row per ``sale_date`` (UTC; NULL is a group of its own) and ``file_date`` after which the
    number of sales, units or net amount differ from before; ``net_change`` is the step in net
    amount. A version adds its figures with the file that brings it and takes them back with
    the one that replaces it, so no state of the table is ever rebuilt.
    """
    versions = enrich_sales(sale_versions(raw_sales), keep=["file_date", "replaced_on"]).select(
        F.to_date("sold_at").alias("sale_date"), "file_date", "replaced_on", "quantity", "net_amount")
    steps = versions.select("sale_date", F.inline(F.array(
        F.struct(F.col("file_date").alias("file_date"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_on").alias("file_date"), F.lit(-1).alias("sign")),
    )), "quantity", "net_amount").where("file_date is not null")
    changes = steps.groupBy("sale_date", "file_date").agg(
        F.sum("sign").alias("sales"),
        F.coalesce(F.sum(F.col("sign") * F.col("quantity")), F.lit(0)).alias("units_sold"),
        F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col("net_amount")).otherwise(-F.col("net_amount"))),
                   F.lit(0)).cast(AMOUNT).alias("net_change"),
    ).where("sales <> 0 or units_sold <> 0 or net_change <> 0")
    so_far = Window.partitionBy("sale_date").orderBy("file_date")
    return changes.select(
        "sale_date", "file_date", F.sum("sales").over(so_far).alias("sales"),
        F.sum("units_sold").over(so_far).alias("units_sold"),
        F.sum("net_change").over(so_far).cast(AMOUNT).alias("net_amount"), "net_change")
