"""Session settings and shared storage for jobs that write tables or checkpoints.

Every job that stores something (tables, stream checkpoints, topic folders,
models) writes below one storage root. On a cluster that root is the shared
folder named by ``spark.checkpoint.dir``; it is read from the session and
never replaced. Only when a session has no such setting (a local run or a
test) does :func:`storage_root` pick a folder of its own and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "frostline",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join splitting, no web UI,
    the RocksDB state store so that streaming state lives on disk rather than
    on the JVM heap, and Spark's own clean-up of checkpoint files once nothing
    references them. Explicit ``extra`` settings win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored state: the session's ``spark.checkpoint.dir``.

    When a session on a single machine names none, a local folder is created
    and registered as the checkpoint directory. On a cluster that is an error,
    since executors would not see each other's files.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="frostline-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the storage root for one run of one job."""
    return f"{storage_root(spark)}/frostline-runs/{label}-{uuid.uuid4().hex[:12]}"


def create_database(spark: SparkSession, location: str, prefix: str = "frostline") -> str:
    """Create a new, uniquely named database whose tables live under ``location``."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
