"""Session settings the shop's rules depend on, and the shared folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Every time rule of the shop (days, 15-minute windows, epoch milliseconds) is stated in UTC.
# JSON bodies may repeat a key; a JavaScript parser keeps the last value, and so does Spark with this flag.
SHOP_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on; safe to call repeatedly."""
    for key, value in SHOP_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. When that is unset and Spark runs in local mode, a fresh
    temporary folder is taken and recorded in the session; on a cluster an unset folder is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_checkpoint(current)
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="sokoflow-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def _parent_of_checkpoint(path: str) -> str:
    # SparkContext.setCheckpointDir appends a random sub-folder; written tables sit beside it.
    return os.path.dirname(path.rstrip("/"))


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/sokoflow-out/{job}/run-{uuid.uuid4().hex[:12]}"
