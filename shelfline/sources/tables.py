"""Raw tables stored as Parquet under one folder.

The folder holds ``raw_sales``, ``raw_inventory``, ``raw_product_master``,
``raw_shipments`` and ``pos_messages``, each a Parquet file or folder named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.schemas import RAW_TABLE_SCHEMAS

RAW_TABLES = ("raw_sales", "raw_inventory", "raw_product_master", "raw_shipments", "pos_messages")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema (no footer inference on the driver)."""
    reader = spark.read
    if name in RAW_TABLE_SCHEMAS:
        reader = reader.schema(RAW_TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that has fewer partitions than the cluster has cores.

    Used before CPU-heavy per-row work such as payload parsing: a small table held
    in one row group would otherwise be parsed by a single task. Large inputs
    already have many partitions and are left as they are (no shuffle).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # sessions without an RDD view (e.g. Spark Connect): leave as is
        return df
    return df.repartition(cores) if parts < cores else df


class RawTables:
    """The raw tables of one folder, each opened on first use."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, **frames: DataFrame):
        self._spark = spark
        self._dir = data_dir
        self._frames = dict(frames)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> RawTables:
        return cls(spark, data_dir)

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._dir is None:
                raise ValueError(f"no {name} table given")
            self._frames[name] = read_table(self._spark, self._dir, name)
        return self._frames[name]

    @property
    def sales(self) -> DataFrame:
        return self._get("raw_sales")

    @property
    def inventory(self) -> DataFrame:
        return self._get("raw_inventory")

    @property
    def products(self) -> DataFrame:
        return self._get("raw_product_master")

    @property
    def shipments(self) -> DataFrame:
        return self._get("raw_shipments")

    @property
    def messages(self) -> DataFrame:
        return self._get("pos_messages")
