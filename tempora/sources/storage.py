"""Where jobs keep intermediate state: the cluster's checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses the folder named by ``spark.checkpoint.dir`` (or one already set on
    the SparkContext). When neither is set, a local session uses a
    ``_checkpoints`` folder inside its warehouse directory; on a cluster that
    folder could be one machine's own, so an error asks for the setting.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def state_folder(spark: SparkSession, *parts: str) -> str:
    """A named sub-folder of the checkpoint root, stable across runs."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(root, *parts) if "://" not in root else "/".join([root.rstrip("/"), *parts])
