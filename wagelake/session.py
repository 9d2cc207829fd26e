"""Session settings and the shared folders a job may write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every wagelake job relies on: adaptive execution re-plans joins
# and shuffle sizes at run time and splits skewed join partitions; the
# session time zone is pinned so naive timestamps never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LAKE_ROOT_CONF = "spark.wagelake.lakeRoot"


def build_session(app_name: str = "wagelake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (spark.checkpoint.dir).

    Only in a local session that names none, as in tests, a fresh private
    folder is made and registered; on a cluster, executors could not share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="wagelake-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake's bronze, silver and gold layers.

    Taken from spark.wagelake.lakeRoot; without it the lake lives in a
    folder of the shared checkpoint area.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark).removeprefix("file:"), "wagelake", "lake")
