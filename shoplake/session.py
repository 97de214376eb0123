"""Session and shared-folder helpers.

Jobs that write (bronze loads, silver and gold tables, exports, stream
checkpoints) put their files under the shared folder the cluster names in
``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so runs never
see each other's files and nothing has to be deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for; cluster-specific sizes such as
# spark.sql.shuffle.partitions are left to the deployment.  Adaptive execution
# re-plans joins from measured shuffle sizes (late broadcast, partition
# coalescing) and splits a shuffle partition that is far above the median (a
# hot seller or order) into several tasks.  Streaming state lives in RocksDB,
# which spills to disk, since the stateful streams keep one entry per key
# without a watermark.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    # Split a hot order even if the rows must be shuffled once more after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Stored intermediates (checkpoints) are removed by Spark once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shoplake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without that setting (tests, a laptop) a private folder
    is made and registered as the checkpoint folder.  On a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="shoplake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder for one run of a job, under the shared root; Spark makes it on the first write."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return a DataFrame reading it.

    Use it where one intermediate result feeds several later steps: the
    steps then read the stored rows instead of recomputing the whole plan,
    and a lost executor cannot make two readers see different results.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
