"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: ANSI casts (bad text never silently
# becomes a number), UTC day boundaries, and adaptive execution so joins
# against small aggregates become broadcasts only after their real size is
# measured, and skewed shuffle partitions are split at runtime.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20) -> int:
    """Initial shuffle partition count so each reducer starts near ``target_bytes``.

    Adaptive execution coalesces small partitions afterwards, so erring on
    the high side is cheap; erring low makes reducers spill.
    """
    return max(200, int(input_bytes // target_bytes) + 1)


def build_session(master: str | None = None, app_name: str = "almanac",
                  extra_conf: dict | None = None, input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF`` applied.

    On a cluster leave ``master`` as None so the launcher decides. Given the
    size of the largest input, the initial shuffle partition count is sized
    so reducers start near the advisory partition size.
    """
    builder = SparkSession.builder.appName(app_name)
    if input_bytes:
        n = str(shuffle_partitions_for(input_bytes))
        builder = builder.config("spark.sql.shuffle.partitions", n).config(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", n)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (the cluster-wide setting) or from the
    SparkContext's checkpoint directory. Jobs never fall back to a
    machine-local temporary folder: on a cluster such a folder would not be
    visible to the other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store, or a local folder in single-machine runs)")
    return path.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared work folder that no other run uses; beside the warehouse if none is set."""
    try:
        root = work_dir(spark)
    except RuntimeError:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    return f"{root}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the SparkContext use ``spark.checkpoint.dir`` for ``checkpoint()``."""
    path = work_dir(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def materialize(df):
    """Cut a DataFrame's lineage for iterative reuse.

    With a shared checkpoint folder configured the rows are written there
    (``checkpoint``), so a lost executor re-reads them instead of recomputing
    the whole upstream plan; otherwise they are persisted to memory and disk
    and a lost block is recomputed from lineage.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    try:
        ensure_checkpoint_dir(spark)
    except RuntimeError:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    return df.checkpoint(eager=True)
