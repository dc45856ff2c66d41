"""Session construction and the shared folder for written tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.ledgerscope.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed around: adaptive execution re-plans joins
# from runtime sizes, splits skewed join partitions (one customer can hold a
# large share of all payments) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "ledgerscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` entries override the defaults, e.g. ``spark.sql.shuffle.partitions``
    sized so that one shuffle partition fits comfortably in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored tables.

    Without ``spark.checkpoint.dir`` it is a folder in the warehouse, which all
    executors share as well. Checkpoints of this session go there too.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their tables unless the caller names a folder."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return shared_dir(spark) + "/ledgerscope"
