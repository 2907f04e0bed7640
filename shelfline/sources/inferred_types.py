"""Column types found from the contents of landing files, to notice files whose layout drifts."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfline.sources.landing import READ_OPTIONS, day_path, read_landing_days


def _fits(value: Column) -> dict[str, Column]:
    """Whether a field fits each type; a column gets the first that all its fields fit."""
    day = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time = r"T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?"
    return {
        "bigint": value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"),
        "date": value.rlike(rf"\A{day}\z") & value.try_cast("date").isNotNull(),
        "timestamp": value.rlike(rf"\A{day}{time}\z") & value.try_cast("timestamp").isNotNull(),
        "boolean": value.rlike(r"\A(?i:true|false)\z"),
    }


def column_types(rows: DataFrame, columns: list[str], by: str) -> DataFrame:
    """``(by, column_name, inferred_type)`` for text ``columns``, for each value of ``by``.

    Empty fields fit every type; a column with nothing else is a string. Fields are not trimmed.
    """
    found = []
    for at, name in enumerate(columns):
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        found += [F.bool_and(F.when(value.isNotNull(), fits)).alias(f"{kind}_{at}") for kind, fits in _fits(value).items()]
    kinds = list(_fits(F.lit("")))
    typed = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(*[F.when(F.col(f"{kind}_{at}"), kind) for kind in kinds],
                       F.lit("string")).alias("inferred_type"),
        )
        for at, name in enumerate(columns)
    ]
    return rows.groupBy(by).agg(*found).select(by, F.inline(F.array(*typed)))


def landing_types(spark: SparkSession, root: str, domain: str, days: list[str]) -> DataFrame:
    """``(domain, file_date, column_name, inferred_type)`` of the landed files of these days.

    Column names come from each day's header. Days with the same header are read in one scan.
    """
    layouts = defaultdict(list)
    for day in days:
        header = spark.read.options(**READ_OPTIONS).csv(day_path(root, domain, day)).columns
        layouts[tuple(header)].append(day)
    out = None
    for header, alike in layouts.items():
        schema = StructType([StructField(name, StringType()) for name in header])
        rows = read_landing_days(spark, root, domain, alike, schema)
        types = column_types(rows, list(header), "file_date")
        out = types if out is None else out.unionByName(types)
    if out is None:
        raise ValueError(f"no landed days of {domain} to read")
    return out.select(F.lit(domain).alias("domain"), "file_date", "column_name", "inferred_type")
