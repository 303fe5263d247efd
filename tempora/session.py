"""A session for running the jobs from the command line.

Library functions never change session settings; an application that runs
them may. ``RECOMMENDED`` holds the settings the jobs are designed for,
applied only where the cluster configuration leaves them unset.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed joins,
    # and switch joins to broadcast once the real (not estimated) sizes are known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state for every key lives in RocksDB on local disk, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings that must be given before the session starts: the batch jobs need no
# web UI, so a session started by the command line runs without one.
AT_START = {"spark.ui.enabled": "false"}


def job_session(app_name: str) -> SparkSession:
    """Get or create a session, adding the recommended settings that are unset."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in AT_START.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    conf = spark.sparkContext.getConf()
    missing = {k: v for k, v in RECOMMENDED.items() if not conf.contains(k)}
    for key, value in missing.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark
