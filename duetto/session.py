"""Session settings and the shared work folder.

Jobs that persist state (upsert tables, stream checkpoints, lineage cuts) write
under the folder the cluster names in ``spark.checkpoint.dir``. That folder must
be shared storage on a cluster; only a local-mode session without one gets a
fresh temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "duetto", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context). When
    none is set and the session runs in local mode, a fresh temporary folder is
    created and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="duetto-checkpoints-")
        sc.setCheckpointDir(folder)
        return (sc.getCheckpointDir() or folder).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the session's shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, but keeps the columns compressed and readable one
    by one, and Spark plans with the size of the files. The folder is new for every call.
    """
    path = f"{work_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
