"""Session settings and shared storage locations.

The library never creates or stops a session; the caller owns it.
`tune` applies the settings the reports are designed around, and
`work_dir` finds the shared folder (``spark.checkpoint.dir``) where jobs
keep exports, checkpoints and intermediate tables, so that every executor
of a cluster sees them and a lost executor loses nothing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution re-plans joins by measured
# size, coalesces small shuffle partitions and splits skewed join partitions
# (hot products hold a large share of order lines); UTC keeps timestamps
# independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply `RECOMMENDED_CONF` to settings the user has not chosen."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode (one machine runs every task) a session without the setting
    gets a fresh temporary folder, recorded in the setting.  On a cluster the
    setting is required: a machine-local folder would not be seen by the
    other executors.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="cartlens-work-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under `work_dir` for one run of a job."""
    return f"{work_dir(spark)}/cartlens/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at `work_dir` if none is set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/cartlens/rdd-checkpoints")
