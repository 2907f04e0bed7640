"""Session settings and shared work folders.

Every job sets the session time zone to UTC (sale days and calendar keys are
UTC days) and enables last-key-wins JSON parsing for message payloads.

Jobs that persist intermediate or output tables write them below the shared
folder the cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

VARIANT_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every shelfline job relies on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A repeated JSON key takes its last value, as most JSON readers do.
    spark.conf.set(VARIANT_DUPLICATE_KEYS, "true")
    if STATE_PROVIDER not in dict(spark.sparkContext.getConf().getAll()):
        # Stream state lies on the executors' disks; a checkpoint stores only what changed.
        spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when the cluster names none: a job must not fall back to a folder
    that only one machine can see.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/shelfline/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def run_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder like :func:`new_run_dir` that goes when the block ends."""
    folder = new_run_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
