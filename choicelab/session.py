"""Spark session set-up and shared-storage helpers.

Jobs that persist intermediate or final tables write them below the folder
the cluster names in ``spark.checkpoint.dir``. That folder must be visible to
every executor (HDFS, S3, a shared mount); a machine-local folder would break
as soon as a task moves to another node. The helpers here only read that
setting; they never invent a location of their own.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job benefits from; applied only where the session leaves them unset.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Keeps the state of streams on disk, so it may outgrow the executors' memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "choicelab",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    ``conf`` entries override the defaults. On a cluster, leave ``master``
    as None so the launcher's setting applies.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    merged = dict(DEFAULT_CONF)
    merged.update(conf or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/choicelab/{name}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder that is the same for every run of job ``name`` on input ``key``.

    Used by resumable jobs: a restarted run finds the outputs and streaming
    checkpoints of the earlier attempt there.
    """
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/choicelab/{name}/{digest}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    The path must not exist yet: nothing already stored is ever replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one when nothing was written there yet.

    Any other problem, such as a missing permission, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
