"""Session helpers: building a session and cutting lineage safely."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "cohortwise",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    ``checkpoint_dir`` is only applied when the session does not already name
    one in ``spark.checkpoint.dir``; on a cluster that setting points at shared
    storage and must win.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not current_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def current_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later stages neither recompute nor lose it.

    With a checkpoint folder configured the rows are written there as a
    Parquet table (in a new folder named for this call) and read back, which
    cuts the lineage. There is no second copy in the executors' memory: it would
    drive out what is read again and again, and end on their disks. Without a
    checkpoint folder the rows are persisted memory-and-disk and a lost block is
    recomputed from lineage.
    """
    spark = df.sparkSession
    folder = current_checkpoint_dir(spark)
    if folder:
        path = f"{folder.rstrip('/')}/tables/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df
