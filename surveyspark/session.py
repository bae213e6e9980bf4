"""Session construction and the shared folder for materialised intermediates."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "surveyspark", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  initial_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators rely on.

    UTC session time zone (landing timestamps compare across sources), AQE with partition
    coalescing and skew-join splitting, and the web UI off.

    ``initial_partitions`` sets how many partitions every shuffle starts with before AQE merges
    them to its advisory size. Range partitioning (the distributed rank) is never split by AQE,
    so on large inputs this must be about input bytes / 128 MB (e.g. 800,000 for 100 TB).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if initial_partitions:
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(initial_partitions)
        conf.setdefault("spark.sql.shuffle.partitions", str(initial_partitions))
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written intermediate tables (current tables, snapshots, bundles when no path is given) and
    checkpoints go below it, so a lost executor never loses them.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        # single-machine session: a fresh local folder is shared by every task
        d = tempfile.mkdtemp(prefix="surveyspark-")
        spark.conf.set(CHECKPOINT_CONF, d)
    if not d:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: configure a shared folder (HDFS/S3/NFS) for "
            "checkpoints and written intermediate tables")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` has a checkpoint folder, taking it from the session config."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never reused location below the shared folder."""
    return "/".join([shared_dir(spark), "surveyspark", *parts, uuid.uuid4().hex])


class Workspace:
    """Written intermediate tables of one operator run, below the shared folder.

    ``table`` writes a DataFrame and reads it back, which cuts its lineage: a lost executor costs a
    re-read, never a recomputation. Leaving the ``with`` block deletes these tables. ``result``
    does the same for a table that the caller still reads lazily; it lasts until the session's JVM
    ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = scratch_path(spark, "work")
        self._made = False

    def __enter__(self) -> Workspace:
        return self

    def table(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{uuid.uuid4().hex}"
        self._made = True
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        path = self.folder()
        df.write.mode("append").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def folder(self) -> str:
        """A new, empty folder that lasts until the session's JVM ends."""
        path = scratch_path(self._spark, "results")
        fs, jpath = self._fs(path)
        fs.mkdirs(jpath)
        fs.deleteOnExit(jpath)
        return path

    def _fs(self, path: str):
        jpath = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self._spark._jsc.hadoopConfiguration()), jpath

    def __exit__(self, *exc) -> None:
        if self._made:
            fs, jpath = self._fs(self._root)
            fs.delete(jpath, True)
