"""Where intermediate and output tables live, and how lineage is cut.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session, never hard-coded), so an executor lost mid-job
costs a recomputation of one stage, not of the whole lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is set."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx = spark.sparkContext.getCheckpointDir()
    return ctx.rstrip("/") if ctx else None


def ensure_shared_dir(spark: SparkSession) -> str:
    """The shared folder, set as the context's checkpoint folder.

    When the session names no checkpoint folder, a ``_checkpoints`` folder
    under the session's table warehouse (``spark.sql.warehouse.dir``) is
    used.  On a cluster, set one of the two to storage that every executor
    reaches: Spark's default warehouse is a folder on the driver's machine.
    """
    d = shared_dir(spark)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder for one run of a job."""
    return f"{ensure_shared_dir(spark)}/tripmart/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
