"""Session helpers.

`get_session` builds a session with the settings the jobs assume (UTC
session time zone, adaptive execution on). `shared_dir` returns the shared
folder for checkpoints and intermediate tables, which must be one the
whole cluster sees: the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# HotSpot never compiles a method of more than 8000 bytes of bytecode. With this limit, Spark splits the generated code of
# wide projections and aggregations into smaller methods, which run several times faster than one that is interpreted.
METHOD_LIMIT = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    **METHOD_LIMIT,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "courtline", conf: dict | None = None) -> SparkSession:
    """Return a session configured for the jobs; `conf` entries override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by `spark.checkpoint.dir`.

    Intermediate tables must live where every executor and a restarted driver
    can read them, so on a cluster the setting is required. A local-mode
    session without it (one machine, as in tests) gets a fresh folder of its
    own, set as its checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="courtline-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's intermediate table."""
    return f"{shared_dir(spark)}/courtline/{name}-{uuid.uuid4().hex}"
