"""Session helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# JVM option for drivers and executors.  The job's single map stage generates
# methods above HotSpot's 8000-byte limit for JIT compilation; without this
# option they stay interpreted and the stage runs about twice as slowly.
JIT_HUGE_METHODS = "-XX:-DontCompileHugeMethods"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since executors on other hosts
    must see what is written there.  Only a local-mode session without it gets
    a private temporary folder, which then becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="brewline-"))
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a folder that does not exist yet, under the shared work folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def local_session(app_name: str = "brewline", cores: str = "*") -> SparkSession:
    """A local session tuned for small runs: few shuffle partitions, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.extraJavaOptions", JIT_HUGE_METHODS)
        .config("spark.executor.extraJavaOptions", JIT_HUGE_METHODS)
        .getOrCreate()
    )
