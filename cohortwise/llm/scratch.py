"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortwise.session import current_checkpoint_dir


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's shared checkpoint folder.

    Without such a folder, a local session gets a temporary one; on a cluster
    that is an error, because executors do not share local disks.
    """
    root = current_checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="text-scratch-"))
        root = current_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table that outlives lost executors; cuts its lineage."""
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
