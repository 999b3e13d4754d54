"""Session settings and shared working folders.

Jobs that write (the layer jobs, the lake examples, the streams) put their
output under the folder the cluster names in ``spark.checkpoint.dir``: it is
the one location every executor and the driver share, and the one that
``DataFrame.checkpoint`` uses to cut long lineages. The library never picks
a machine-local folder on a cluster; only in local mode, when no checkpoint
folder is set, does it create a temporary one and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the library relies on: UTC wall-clock timestamps and adaptive
#: execution (runtime broadcast choice, partition coalescing, skew splits).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "leaselake") -> SparkSession:
    """A local session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    When none is set and Spark runs in local mode, a temporary folder is
    created and registered as the checkpoint folder; on a cluster a missing
    setting is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and every executor")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leaselake-checkpoints-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run's output, under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/runs/{purpose}-{uuid.uuid4().hex[:12]}"
