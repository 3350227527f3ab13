"""Session settings shared by every job.

All calendar fields in this package are UTC, so a job pins the session time
zone before it builds a plan.  Jobs that need a durable folder (stream
checkpoints, lineage cuts, staged tables) take it from ``spark.checkpoint.dir``,
which a cluster points at shared storage; only a local session without that
setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
CHECKPOINT_FILES_CONF = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_CHECKPOINT_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def build_session(master: str = "local[*]", app: str = "orderlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured for these jobs: UTC, no UI, and Spark's own number of shuffle partitions unless given."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; calendar parts are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """List files with a few tasks per core; by itself Spark starts a task for every file or folder, up to 10,000."""
    before = spark.conf.get(LISTING_TASKS_CONF)
    spark.conf.set(LISTING_TASKS_CONF, 2 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS_CONF, before)


@contextmanager
def quick_checkpoints(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Streaming queries started meanwhile write a checkpoint on a local or mounted disk without starting other programs.

    By default Spark runs a shell command there for every file, only to set its permissions, and each micro-batch writes
    some files for every part of its state.  Other file systems, and a class that the session names itself, stay as they are.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    scheme = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    if scheme != "file" or spark.conf.get(CHECKPOINT_FILES_CONF, None):
        yield
        return
    # A query keeps the settings that its session had at the start.
    spark.conf.set(CHECKPOINT_FILES_CONF, PLAIN_CHECKPOINT_FILES)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_FILES_CONF)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    private folder is created once per application, so later calls agree.
    A non-local session without the setting is an error: executors must not
    write to a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="orderlake-")
        root = _LOCAL_ROOTS[app]
    return root.rstrip("/")


_LOCAL_ROOTS: dict[str, str] = {}


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
