"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every session of this library should carry.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

#: Rows with whole texts that a Python worker gets at once.
TEXTS_AT_ONCE = 2000
#: Rows with whole texts, or with arrays as long, that an executor reads from a file at once.
TEXTS_READ_AT_ONCE = 256


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "salesledger") -> SparkSession:
    """A local session for development and tests (web UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        # Local folders are listed at once, without a Spark job for it.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; it
    must be set, because an executor-local folder would not survive the
    loss of an executor. Only a local-mode session, where driver and
    executors share one machine, may fall back to a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="salesledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def let_workers_import(spark: SparkSession) -> None:
    """Let Python workers import this library from where the calling process found it.

    That works where both share a machine (a local master). On a cluster,
    install the library on the executors or ship it with ``--py-files``.
    """
    if spark.sparkContext.master.startswith("local"):
        home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        spark.sparkContext.environment.setdefault("PYTHONPATH", home)


def keep_text_batches_small(spark: SparkSession) -> None:
    """Hand few rows to a Python worker at once, and read few from a file; smaller settings of the session stay.

    Rows hold whole texts here, and each batch is in memory several times: in the
    executor's buffers, as Arrow and as Python objects, and its results as well.
    A column that is read is one array, which is copied each time it has to grow.
    """
    most = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": TEXTS_AT_ONCE,
        "spark.sql.parquet.columnarReaderBatchSize": TEXTS_READ_AT_ONCE,
    }
    for setting, rows in most.items():
        if not 0 < int(spark.conf.get(setting)) <= rows:
            spark.conf.set(setting, rows)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/salesledger/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def apply_session_settings(spark: SparkSession) -> None:
    """Pin the settings the jobs rely on (time zone, ANSI casts, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
