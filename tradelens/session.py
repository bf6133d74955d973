"""Session helpers: a production-minded SparkSession and the shared folder."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on. Partition counts are left to the cluster's own
# configuration; adaptive execution coalesces small shuffles and splits skewed
# ones at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tradelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored results, streaming checkpoints and lineage cuts live under it, so
    every executor can reach them and they survive a lost executor. When the
    setting is unset, a local-mode session (tests, a laptop) gets a fresh
    scratch folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    value = (spark.conf.get("spark.checkpoint.dir", None)
             or sc.getConf().get("spark.checkpoint.dir", None)
             or sc.getCheckpointDir())
    if not value:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all "
                "executors share (HDFS, S3, a mounted volume)")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradelens-"))
        value = sc.getCheckpointDir()
    return value.rstrip("/")
