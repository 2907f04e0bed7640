"""Loading landed files into raw tables.

* Full refresh: each load replaces the whole raw table with one day's file, so
  a rerun of a day adds no rows, and the table holds only the latest day.
* Partitioned: the raw table is partitioned by ``file_date`` and a load
  replaces only its own day, keeping history and staying idempotent; a file
  without rows leaves its day empty. Reports and filters on a day prune to its folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfline.sources.landing import read_landing


def load_raw(df: DataFrame, target: str) -> None:
    """Replace the whole raw table at ``target`` with ``df``."""
    df.write.mode("overwrite").parquet(target)


def load_raw_partition(df: DataFrame, target: str, day: str,
                       partition_col: str = "file_date") -> None:
    """Replace only the ``day`` partition of the raw table at ``target``."""
    load_raw_days(df.withColumn(partition_col, F.lit(day).cast("date")), target, [day], partition_col)


def load_raw_days(df: DataFrame, target: str, days: Sequence[str],
                  partition_col: str = "file_date") -> None:
    """Replace the partitions of ``days`` by the rows of ``df``, which hold no other days.

    Days with rows are replaced together when the write commits. That leaves the other
    partitions alone, so a day without rows is then written as an empty one."""
    seen = Observation()
    day = F.date_format(partition_col, "yyyy-MM-dd")
    (
        df.observe(seen, F.collect_set(day).alias("days"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(target)
    )
    for empty in sorted(set(days) - set(seen.get["days"])):
        none = df.sparkSession.createDataFrame([], df.drop(partition_col).schema)
        none.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{partition_col}={empty}")


def load_landed_day(spark: SparkSession, landing_root: str, domain: str, day: str,
                    target: str, partitioned: bool = False) -> None:
    """Read one landed day of a domain with its declared schema and load it."""
    rows = read_landing(spark, landing_root, domain, day)
    if partitioned:
        load_raw_partition(rows, target, day)
    else:
        load_raw(rows, target)
