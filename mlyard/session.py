"""Session helpers: scratch locations for models and checkpoints.

Jobs that save models or cut lineage write below the folder named by
``spark.checkpoint.dir``, which a cluster points at shared storage. The
library never invents a machine-local folder; it asks the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

__all__ = ["shared_dir", "fresh_path", "table_path", "written"]


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder configured for checkpoints.

    The running context's checkpoint folder wins; otherwise the
    ``spark.checkpoint.dir`` setting. Raises when neither is set, because a
    guessed local folder would not be visible to other executors.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "so models and stream checkpoints survive executor loss"
    )


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, for one run's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/mlyard-{name}-{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def written(df, *cached):
    """Write a table once to the shared folder and read it back.

    What it was computed from runs once, however often the table is used, and
    inputs cached for it are released, so a long-lived session doesn't
    accumulate cached data.
    """
    path = fresh_path(df.sparkSession, "result")
    df.write.parquet(path)
    for c in cached:
        c.unpersist()
    return df.sparkSession.read.schema(df.schema).parquet(path)
