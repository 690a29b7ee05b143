"""Session settings and the shared work folder used for written intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: zone-less wall-clock times are read as UTC,
# arithmetic and casts fail loudly (ANSI) unless a function opts into try_*.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffles begin with many small parts, which are merged up to a set size: what a task holds doesn't grow with the tables.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Folders of many small export files are listed by a few tasks, not by one task for each folder or file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # A small file costs a task about as much as reading this many bytes.  The default of 4 MB gives a task only a few files.
    "spark.sql.files.openCostInBytes": "128k",
    # Keyed stream state stays on disk and is looked up key by key.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    It is read from the session.  Only when the session has none (a bare local
    session) is one set, under the session's warehouse folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) expose settings only.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's written tables."""
    return f"{checkpoint_root(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for steps that use it several times."""
    path = new_run_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
