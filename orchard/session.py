"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Keeps streaming state on local disk instead of in executor heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "orchard", checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time: it turns a join into a
    broadcast only after measuring the small side, splits skewed shuffle
    partitions (the hot item and the walk-in member card) and coalesces small
    ones. Timestamps are zoneless, so the session zone is pinned to UTC.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (a
    startup setting) and every executor can reach it; without that setting
    this fails. A local session without it gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    path = sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if sc.master.split("[")[0] != "local":
            raise ValueError(f"Set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="orchard-work-")
    sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one job's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its own terms."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark reads."""
    system, at = _file_system(spark, path)
    return system.exists(at)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    system, at = _file_system(spark, path)
    return [x.getPath().getName() for x in system.listStatus(at)] if system.exists(at) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    system, at = _file_system(spark, path)
    return system.exists(at) and system.getFileStatus(at).isDirectory()


def checkpoint(df):
    """Reliably checkpoint ``df`` to the work folder, computing it only once.

    ``DataFrame.checkpoint`` alone computes the plan twice (once to count,
    once to write the checkpoint files); persisting first lets the write read
    the cached partitions. The cache is released once the files exist.
    """
    from pyspark import StorageLevel
    work_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved
