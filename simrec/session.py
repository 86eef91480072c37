"""Session helpers: where jobs keep their outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "simrec",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a session with the settings the jobs are tuned for.

    AQE stays on so that joins against small aggregated sides turn into
    broadcasts only after their size is measured, and skewed join partitions
    (a hot item or a hot device) are split at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).  Only
    a local-mode session without one gets a private temporary folder, since a
    folder on one machine is invisible to the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="simrec-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "every executor can reach (HDFS, S3, ...)")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work dir for one run of ``job``."""
    return f"{work_dir(spark)}/simrec/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and drop its lineage.

    Used by iterative jobs so that plans stay small and a lost executor
    recomputes from the last checkpoint, not from the first iteration.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
