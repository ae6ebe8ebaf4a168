"""Session settings and the shared work folder.

Jobs that write intermediate or output tables need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir`` (or
``ledgerflow.output.dir``); a local session without either gets a fresh folder
of its own under the system temp directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "ledgerflow.output.dir"

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of a job are removed once its DataFrames are garbage.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (AQE, UTC, dynamic overwrite)."""
    b = SparkSession.builder.master(master).appName("ledgerflow")
    b = b.config("spark.ui.enabled", "false")
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**SESSION_DEFAULTS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for job tables, set up once per session.

    Uses ``ledgerflow.output.dir`` or ``spark.checkpoint.dir`` when the session
    names one. Only a local session may fall back to a new temp folder; a cluster
    session without a shared folder is an error, since executor-local folders
    would lose data with their executor.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or _checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir or ledgerflow.output.dir to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder: ``spark.checkpoint.dir`` when the cluster
    names one, else a ``checkpoints`` folder under the shared work root."""
    sc = spark.sparkContext
    d = _checkpoint_dir(spark)
    if not d:
        d = os.path.join(work_root(spark), "checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's checkpoint folder.

    Jobs that read one intermediate several times use it so the work before it
    runs once; the written copy also cuts the lineage, so a lost executor costs a
    re-read, not a re-run.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
