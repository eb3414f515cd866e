"""Session settings and the shared folder that jobs write into.

Jobs never pick a machine-local folder on their own: outputs, stream
checkpoints and lineage cuts all go under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a
test) do we create one and register it with the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "churnkit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time;
    skew-join splitting protects joins on hot customer keys.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Constraint inference adds little to these plans and can grow
        # combinatorially over many filled (coalesced) columns.
        .config("spark.sql.constraintPropagation.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


class MissingCheckpointDir(RuntimeError):
    """A cluster session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session. Only a local-mode session (a laptop or a test)
    that names none gets a fresh folder of its own; on a cluster a
    machine-local folder would not survive a lost executor, so the setting
    is required.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise MissingCheckpointDir(
                f"set {_CHECKPOINT_KEY} to a folder on shared storage (HDFS, S3, ...)"
            )
        root = tempfile.mkdtemp(prefix="churnkit-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the shared root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in root:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used before iterative work (model fitting) and to cut long lineages: the
    result is a plain scan, recovered from the shared folder if an executor
    is lost, never recomputed from the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
