"""Session construction and the shared work folder.

Everything here is configuration: the library never sets global Spark options behind a
caller's back. ``build_session`` is what the command line, tests and benchmarks use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Options the jobs are designed around: adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions at run time (the diary is heavily skewed
# on one film and one member), UTC keeps DATE arithmetic independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "starforge",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended options.

    On a cluster leave ``master`` to spark-submit and size ``shuffle_partitions`` so a
    partition of the largest shuffle fits in executor memory (about 128-256 MB each).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    a local-mode session without one gets a fresh folder of its own; a cluster session
    without one is an error, because a machine-local folder is not shared by executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach (HDFS, S3, ...)"
            )
        root = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder under the checkpoint root that no earlier run has used."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
