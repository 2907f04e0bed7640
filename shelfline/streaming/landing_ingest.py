"""Loading landing files as they arrive.

A file stream over ``<root>/<domain>/*/`` notices newly landed files; the days they belong to
are then loaded as a whole, each replacing its partition of the raw table. A day that lands
again therefore replaces its earlier rows, also when it lands without any, and a run that is stopped part way and restarted
neither loses nor repeats a row: the checkpoint names the files that are still to be taken, and
loading a day twice gives the same partition. Run it with an available-now trigger from a
scheduler, or continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfline.session import configure
from shelfline.sources.landing import DAY_IN_PATH, domain_glob, read_landing_days
from shelfline.sources.raw_load import load_raw_days

_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def start_arrival_ingest(spark: SparkSession, landing_root: str, domain: str, target: str,
                         checkpoint: str, schema: StructType | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Load every day of ``domain`` with newly landed files into the raw table at ``target``,
    partitioned by the file's day."""
    configure(spark)
    # Only the paths are read here; a file replaced in the meantime comes again under its new name.
    reader = spark.readStream.format("binaryFile").schema(_FILE).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    landed = reader.load(domain_glob(landing_root, domain)).select(
        F.regexp_extract("path", DAY_IN_PATH, 1).alias("day"))

    def load(files: DataFrame, batch: int) -> None:
        days = sorted(row.day for row in files.distinct().collect())  # one value per landed day
        if days:
            load_raw_days(read_landing_days(files.sparkSession, landing_root, domain, days, schema),
                          target, days)

    w = landed.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else \
        w.trigger(processingTime=processing_time or "1 minute")
    return w.start()
