"""Session helpers: shared output folders and lineage cuts.

Iterative jobs (A-Priori levels, partitioning rounds, eigen-solver steps) cut
their lineage with reliable ``DataFrame.checkpoint()`` into the folder the
cluster names in ``spark.checkpoint.dir``; jobs that write tables put them in
a fresh run folder under the same shared root unless the caller names one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    master = _conf(spark, "spark.master") or ""
    return master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh temporary folder; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a directory (from the session)."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/quarry-runs/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the result.

    Used between iterations so that plans do not grow with the number of
    levels or rounds, and so a lost executor does not replay earlier rounds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh run folder and read it back.

    Like ``cut_lineage``, but Spark knows the size of the result and can
    broadcast it when it is small.
    """
    path = run_dir(df.sparkSession, job) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Have Spark hand its Python functions about ``size`` bytes of rows at a time.

    A Python process needs several times the size of a batch, and each running
    task has one. Spark's own bounds of 10,000 rows and 64 MB suit short rows,
    not whole texts. A session that sets the option itself keeps its value.
    """
    option = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(option, None) is None:
        spark.conf.set(option, size)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
