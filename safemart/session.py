"""Session helpers: a shared work folder for published tables, checkpoints and state.

Jobs never use a machine-local temporary folder on a cluster. The work folder is
taken from the session's ``spark.checkpoint.dir`` (or ``safemart.work.dir``); only
a local-mode session that names neither gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "safemart.work.dir"
SALT_CONF = "safemart.token.salt"
# Salt used for the bundled example extracts. It is not a secret; production runs
# set safemart.token.salt (and redact it with spark.sql.redaction.string.regex).
EXAMPLE_SALT = "test-salt"

SKEW_CONF = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
PARTITION_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
HASH_JOIN_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
SCAN_CONF = "spark.sql.files.maxPartitionBytes"


def _context(spark: SparkSession):
    """The classic SparkContext, or None on a session without one (such as Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = _context(spark)
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir()
    return spark.conf.get("spark.checkpoint.dir", None) or None


def _set_checkpoint_dir(spark: SparkSession, path: str) -> None:
    sc = _context(spark)
    if sc is not None:
        sc.setCheckpointDir(path)
    else:
        spark.conf.set("spark.checkpoint.dir", path)


def work_root(spark: SparkSession) -> str:
    """The shared folder this session writes under."""
    conf = spark.conf
    root = conf.get(WORK_DIR_CONF, None) or _checkpoint_dir(spark)
    if not root:
        master = conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="safemart-")
        _set_checkpoint_dir(spark, root + "/checkpoints")
    conf.set(WORK_DIR_CONF, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it inside the work folder if unset."""
    if not _checkpoint_dir(spark):
        _set_checkpoint_dir(spark, work_root(spark) + "/checkpoints")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of job ``label`` inside the shared work folder."""
    return f"{work_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def split_hot_keys(spark: SparkSession) -> None:
    """Keep what a task holds small however many lines a member has, unless the session says otherwise.

    Joins split a member's lines from 64 MB on. Spark's own limit of 256 MB is for shuffled data;
    sorted in memory it is over 1 GB a task.

    A hot member's lines are much alike and shrink so far when shuffled that no limit on bytes
    finds them all. So joins whose smaller side fits in memory look its rows up there, and the lines
    pass by one at a time; sorted, they would all be in memory at once. Other steps that must
    sort or group what they read get it in pieces of 32 MB, which take about 500 MB in memory.
    Files are read in such pieces too: Spark's own 128 MB hold up to 8 million claim lines, and a
    task that groups them by content keeps nearly all of them.
    """
    for name, size in ((SKEW_CONF, "64m"), (HASH_JOIN_CONF, "64m"), (PARTITION_CONF, "32m"), (SCAN_CONF, "32m")):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)


def salt(spark: SparkSession) -> str:
    """Token salt configured on the session, or the example salt for the bundled extracts."""
    return spark.conf.get(SALT_CONF, EXAMPLE_SALT)


def cluster_settings(executors: int, cores_per_executor: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Session settings suggested for large runs of these jobs.

    Adaptive execution picks join strategies from run-time sizes (broadcasting only what
    turns out small), splits skewed join partitions and coalesces small shuffle
    partitions; the initial shuffle width is a few waves of the cluster's cores.
    """
    cores = executors * cores_per_executor
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        PARTITION_CONF: f"{target_partition_mb}m",
        HASH_JOIN_CONF: f"{target_partition_mb}m",  # Spark ignores it if it is less than the size above
        "spark.sql.shuffle.partitions": str(cores * 3),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
