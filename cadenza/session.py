"""Spark session settings and the shared work folder.

The analyses never change session settings themselves; ``build_session`` is a
convenience for scripts and tests that need a session with sensible defaults
for this workload (adaptive execution with skew-join splitting, Arrow, UTC).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.log.structuredLogging.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cadenza",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with this library's recommended settings.

    ``shuffle_partitions`` should be sized so that a shuffle partition holds
    roughly 100-200 MB at the target data size; adaptive execution coalesces
    small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULTS)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    On a cluster this must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) to a folder every executor can reach.
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder before running jobs that write")
            root = tempfile.mkdtemp(prefix="cadenza-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/cadenza/{name}-{uuid.uuid4().hex[:12]}"
