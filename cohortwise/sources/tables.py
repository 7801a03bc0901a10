"""Publishing result tables so readers never see a half-written table.

Every write goes to a fresh version folder. Only after Spark reports success
is an empty commit marker created; readers resolve the newest committed
version. A failed run therefore leaves the previous version current, and a
rerun publishes an identical newer version. Older versions stay on storage
for the operator's retention policy; the library never deletes them.

Layout::

    <root>/<table>/publish_version=<version>/part-*.parquet
    <root>/<table>/_committed/<version>                 (whole-table versions)
    <root>/<table>/_committed/<part_col>=<value>/<version>   (per-partition versions)
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.session import current_checkpoint_dir
from cohortwise.sources.csv import read_exact, write_exact

OUTPUT_DIR_CONF = "cohortwise.output.dir"
# Folder key of a published version; read back as a partition column and dropped.
VERSION_KEY = "publish_version"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version() -> str:
    """Sortable, unique version name: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def output_root(spark: SparkSession, default: str | None = None) -> str:
    """Where jobs write result tables.

    Order: an explicit ``default``; the session setting ``cohortwise.output.dir``;
    ``results`` in the folder that ``spark.checkpoint.dir`` names, where the next
    session finds it again; a folder beside the session's own checkpoints; and
    only in local mode a fresh temporary folder.
    """
    if default:
        return default
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return os.path.join(shared, "results")
    ckpt = current_checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "-results"
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="cohortwise-results-")
        spark.conf.set(OUTPUT_DIR_CONF, path)
        return path
    raise ValueError(f"Set {OUTPUT_DIR_CONF} to a shared folder for result tables.")


def job_root(spark: SparkSession, out_dir: str | None, job: str, source: str) -> str:
    """State folder of a job over one input: jobs that resume or merge keep
    separate state for separate inputs, whatever folder the session starts in."""
    fs, path = _fs(spark, source)
    key = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:12]
    return os.path.join(output_root(spark, out_dir), job, key)


def _mark(spark: SparkSession, marker: str) -> None:
    fs, p = _fs(spark, marker)
    fs.mkdirs(p.getParent())
    fs.create(p, True).close()


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet",
            partition_by: str | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and commit it.

    With ``partition_by`` the version holds one folder per partition value and
    each value present is committed separately, so republishing some values
    replaces only those partitions.
    """
    spark = df.sparkSession
    version = new_version()
    base = os.path.join(root, name)
    target = os.path.join(base, f"{VERSION_KEY}={version}")
    if fmt == "csv":
        if partition_by:
            raise ValueError("Comma-separated tables have no partitions.")
        write_exact(df, target)
    else:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.format(fmt).save(target)
    if partition_by:
        fs, p = _fs(spark, target)
        for status in fs.listStatus(p):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith(f"{partition_by}="):
                _mark(spark, os.path.join(base, "_committed", leaf, version))
    else:
        _mark(spark, os.path.join(base, "_committed", version))
    return target


def _latest(spark: SparkSession, folder: str) -> str | None:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return max(names) if names else None


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the newest committed version of a whole-table publish."""
    version = _latest(spark, os.path.join(root, name, "_committed"))
    if version is None:
        raise FileNotFoundError(f"No committed version of table {name!r} under {root}")
    return os.path.join(root, name, f"{VERSION_KEY}={version}")


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                   partition_by: str | None = None, values: list | None = None) -> DataFrame:
    """Read the current content of a published table.

    For a table published by partition, ``values`` restricts the read to those
    partition values (only their folders are listed and read).
    """
    if not partition_by:
        path = current_path(spark, root, name)
        if fmt == "csv":
            return read_exact(spark, path)
        return spark.read.format(fmt).load(path)
    base = os.path.join(root, name)
    fs, p = _fs(spark, os.path.join(base, "_committed"))
    if not fs.exists(p):
        raise FileNotFoundError(f"No committed partition of table {name!r} under {root}")
    wanted = None if values is None else {f"{partition_by}={v}" for v in values}
    paths = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            leaf = status.getPath().getName()
            if wanted is not None and leaf not in wanted:
                continue
            version = _latest(spark, os.path.join(base, "_committed", leaf))
            if version:
                paths.append(os.path.join(base, f"{VERSION_KEY}={version}", leaf))
    if not paths:
        raise FileNotFoundError(f"No committed partition of table {name!r} matches {values}")
    return spark.read.format(fmt).option("basePath", base).load(paths).drop(VERSION_KEY)


class UpdateLog:
    """An append-only log of keyed updates, one committed folder per batch.

    A streaming job appends the rows its micro-batch changed; a batch that is
    replayed after a failure is written again under a new attempt and the
    newest committed attempt of each batch wins, so replays are harmless.
    Readers take, per key, the row of the highest batch.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.base = spark, os.path.join(root, name)

    def append(self, df: DataFrame, batch_id: int) -> None:
        attempt = new_version()
        batch = f"{batch_id:012d}"
        df.write.mode("errorifexists").parquet(
            os.path.join(self.base, f"batch={batch}", f"attempt={attempt}"))
        _mark(self.spark, os.path.join(self.base, "_committed", batch, attempt))

    def rows(self) -> DataFrame | None:
        """Every committed update with its ``batch`` number (latest attempt per batch)."""
        fs, p = _fs(self.spark, os.path.join(self.base, "_committed"))
        if not fs.exists(p):
            return None
        paths = []
        for status in fs.listStatus(p):
            batch = status.getPath().getName()
            attempt = _latest(self.spark, os.path.join(self.base, "_committed", batch))
            if attempt:
                paths.append(os.path.join(self.base, f"batch={batch}", f"attempt={attempt}"))
        if not paths:
            return None
        return (self.spark.read.option("basePath", self.base).parquet(*paths)
                .drop("attempt").withColumn("batch", F.col("batch").cast("long")))

    def latest(self, keys: list[str]) -> DataFrame | None:
        """The newest update of every key."""
        rows = self.rows()
        if rows is None:
            return None
        rest = [c for c in rows.columns if c not in keys and c != "batch"]
        best = F.max(F.struct("batch", *rest)).alias("__u")
        return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__u.{c}").alias(c)
                                                             for c in rest])
