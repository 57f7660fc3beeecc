"""Session settings the analyses are tuned for, applied only where unset.

The jobs never change a session they are given; this module is for
callers that build their own (the command line, scheduled runs).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from runtime
# sizes: broadcasts small sides, splits skewed partitions (one recipient
# contract takes about a tenth of all transactions) and merges small ones.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (per-contract hourly counts) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "ledgerloom", master: str | None = None) -> SparkSession:
    """A session with ``SCALE_SETTINGS`` wherever the environment leaves them unset."""
    # Batch runs serve no web UI.
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    conf = spark.sparkContext.getConf()
    for key, value in SCALE_SETTINGS.items():
        if not conf.contains(key):
            spark.conf.set(key, value)
    return spark
