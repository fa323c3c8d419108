"""Session settings the jobs rely on, and the shared work folder.

Every job works in UTC: dates such as the archive day or the year of a capture
are defined on the UTC calendar.  JSON payloads may repeat a key; the loaders
keep the last value of a repeated key, which is what Spark's VARIANT parser
does once ``spark.sql.variant.allowDuplicateKeys`` is enabled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings applied by :func:`configure`.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.hive.manageFilesourcePartitions": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs; safe to call repeatedly."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and job scratch.

    Reads ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting; when neither is set, uses ``_checkpoints`` under the warehouse
    folder (``spark.sql.warehouse.dir``).  Jobs that need scratch space (lineage cuts, staged tables,
    streaming checkpoints) place it under this folder so that it survives the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        # Fall back to the warehouse location, the folder the cluster names for tables.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once below the checkpoint root, for plans that read it several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fxlake-{purpose}-{uuid.uuid4().hex[:12]}"
