"""Landing files: one headed CSV folder per domain and day, ``<root>/<domain>/<yyyy-MM-dd>/``.

Files are standard CSV: double-quote quoting with doubled quotes inside
values, an empty field for NULL and ``""`` for an empty string, text written
and read exactly as it is (no trimming, line breaks kept in quotes), timestamps as ISO 8601 in UTC with
microseconds, decimals in plain notation. They are always read with a
declared schema, never inferred.

As values may hold line breaks, one task reads a file from its start to its end; large days
are therefore written as several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, TimestampType

from shelfline.schemas import LANDING_SCHEMAS
from shelfline.session import run_dir

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The parser hands an unquoted empty field over as ``nullValue`` and a quoted one
# (``""``) as ``emptyValue``; a sentinel that never occurs in data keeps them apart,
# so the first reads as NULL and the second as an empty string.
_NULL_SENTINEL = "\u0000"
READ_OPTIONS = {**_COMMON, "multiLine": "true", "mode": "FAILFAST", "nullValue": _NULL_SENTINEL,
                "emptyValue": ""}
WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""'}

#: Rows after which a task begins another file.
ROWS_PER_FILE = 1_000_000

DAY_IN_PATH = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"


def domain_schema(domain: str, schema: StructType | None = None) -> StructType:
    if schema is not None:
        return schema
    try:
        return LANDING_SCHEMAS[domain]
    except KeyError:
        raise ValueError(f"no declared schema for landing domain {domain!r}") from None


def day_path(root: str, domain: str, day: str) -> str:
    return f"{root.rstrip('/')}/{domain}/{day}"


def domain_glob(root: str, domain: str) -> str:
    return f"{root.rstrip('/')}/{domain}/*/"


def read_landing(spark: SparkSession, root: str, domain: str, day: str,
                 schema: StructType | None = None) -> DataFrame:
    """One domain's landed CSV rows for one day, with the declared schema."""
    return (
        spark.read.options(**READ_OPTIONS)
        .schema(domain_schema(domain, schema))
        .csv(day_path(root, domain, day))
    )


def with_file_date(df: DataFrame) -> DataFrame:
    """Add ``file_date``, the day folder each row was read from."""
    day = F.regexp_extract(F.col("_metadata.file_path"), DAY_IN_PATH, 1)
    return df.withColumn("file_date", F.to_date(day))


def read_landing_all(spark: SparkSession, root: str, domain: str,
                     schema: StructType | None = None) -> DataFrame:
    """All landed days of a domain, with ``file_date`` taken from the folder name."""
    df = (
        spark.read.options(**READ_OPTIONS)
        .schema(domain_schema(domain, schema))
        .csv(domain_glob(root, domain))
    )
    return with_file_date(df)


def read_landing_days(spark: SparkSession, root: str, domain: str, days: list[str],
                      schema: StructType | None = None) -> DataFrame:
    """The given landed days of a domain in one read, with ``file_date``."""
    df = (
        spark.read.options(**READ_OPTIONS)
        .schema(domain_schema(domain, schema))
        .csv([day_path(root, domain, day) for day in days])
    )
    return with_file_date(df)


def _as_text(df: DataFrame) -> DataFrame:
    """Render decimals in plain notation and timestamps as ISO 8601 UTC text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DecimalType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        elif isinstance(f.dataType, TimestampType):
            cols.append(F.date_format(f.name, TIMESTAMP_FORMAT).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_landing_day(df: DataFrame, root: str, domain: str, day: str,
                      single_file: bool = False) -> str:
    """Write rows as headed CSV into the domain's folder for ``day``, replacing it."""
    out = _as_text(df)
    if single_file:
        out = out.coalesce(1)
    path = day_path(root, domain, day)
    limit = 0 if single_file else ROWS_PER_FILE
    out.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=limit).csv(path)
    return path


def write_landing(df: DataFrame, root: str, domain: str, day_col: str = "file_date",
                  single_file: bool = False) -> list[str]:
    """Write every row under ``<root>/<domain>/<day>/`` by ``day_col``.

    Rows are first dealt into one folder per day in a single pass, so that writing a day reads
    that day alone (the day list is one value per landed file). Writing a day again replaces
    that folder's contents.
    """
    spark = df.sparkSession
    days = [r[0] for r in df.select(day_col).distinct().orderBy(day_col).collect()]
    if None in days:
        raise ValueError(f"rows without {day_col} cannot be landed")
    paths = []
    with run_dir(spark, "landing-days") as folder:
        df.write.partitionBy(day_col).parquet(f"{folder}/days")
        rows = df.drop(day_col)
        for day in days:
            text = day.strftime("%Y-%m-%d")
            part = spark.read.schema(rows.schema).parquet(f"{folder}/days/{day_col}={text}")
            paths.append(write_landing_day(part, root, domain, text, single_file))
    return paths
