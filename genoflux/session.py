"""Spark session settings and shared folders used by the jobs."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast, partition
# coalescing and skew-join splitting), UTC timestamps and Arrow transfer for the
# few Python stages.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_KEY = "spark.genoflux.outputDir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the tables that ``cut_lineage`` stored in this process.
_stages: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(master: str | None = None, app_name: str = "genoflux",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    return found or spark.conf.get("spark.checkpoint.dir", None)


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs.

    ``spark.genoflux.outputDir`` when set, else a ``genoflux-output`` folder inside the
    shared checkpoint folder, else inside the session's warehouse folder.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        shared = shared_checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
        root = shared.rstrip("/") + "/genoflux-output"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job``."""
    return f"{output_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once as a Parquet table and return a plan that reads it.

    The table goes to a fresh folder inside the shared ``spark.checkpoint.dir`` when the
    session names one, else inside the output folder. Unlike cached blocks it survives the
    loss of executors, and unlike an RDD checkpoint it computes ``df`` only once.
    """
    spark = df.sparkSession
    shared = shared_checkpoint_dir(spark)
    if not shared and not spark.sparkContext.master.startswith("local"):
        raise ValueError("name a folder that all executors share in spark.checkpoint.dir")
    root = shared.rstrip("/") + "/genoflux-stages" if shared else output_dir(spark) + "/stages"
    path = f"{root}/{uuid.uuid4().hex}"
    # Once the table is stored, nothing reads the shuffles that led to it: free their disk at once.
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    stored = spark.read.parquet(path)
    _stages[stored] = path
    return stored


def drop_stage(*stored: DataFrame) -> None:
    """Delete tables that ``cut_lineage`` returned in this run and that nothing reads any more."""
    for df in stored:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_stages.pop(df))
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
