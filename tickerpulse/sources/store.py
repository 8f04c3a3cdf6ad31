"""Sinks and workspace: where jobs write, and how they replace tables safely.

All scratch and output folders live under the shared folder the session names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a fresh
temporary folder; a cluster session without it is an error, since a machine-local
folder would not survive the loss of an executor.

Replacing a table never rewrites the folder readers are using: each version is
written to a new folder, and counts from the moment its write completes, so readers
see the old table or the new one, never an empty or partial one.
"""

from __future__ import annotations

import logging
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

WRITE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="tickerpulse-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable storage and cut its lineage.

    Used where a narrow intermediate feeds several branches of a plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tickerpulse-runs/{name}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def write(df: DataFrame, path: str, if_exists: str = "fail", partition_by: list[str] | None = None) -> str:
    """Write Parquet with the staging modes ``fail``, ``replace`` or ``append``.

    With ``partition_by``, rows are clustered by those columns first, so that there isn't one
    small file per task and partition; Spark splits a large partition over several tasks.
    """
    if if_exists not in WRITE_MODES:
        raise ValueError(f"if_exists must be one of {sorted(WRITE_MODES)}")
    if partition_by:
        df = clustered(df, partition_by)
    writer = df.write.mode(WRITE_MODES[if_exists])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def clustered(df: DataFrame, by: list[str]) -> DataFrame:
    """``df`` with the rows of each partition value together, in tasks of about equal size."""
    return df.hint("rebalance", *[F.col(c) for c in by])


def write_partitions(df: DataFrame, path: str, partition_by: list[str], rebuilt: DataFrame | None = None) -> str:
    """Write ``df`` replacing only the partitions it contains (re-runs are idempotent).

    ``rebuilt`` lists the partitions (their columns only) that ``df`` covers. Each that ``path`` already
    holds gets one row that is null in all other columns, so that a partition left without rows loses its
    old ones too. Readers skip those rows.
    """
    spark = df.sparkSession
    if rebuilt is not None and _exists(spark, path):
        held = spark.read.schema(df.schema).parquet(path).select(*partition_by)
        stale = held.join(rebuilt, partition_by, "left_semi").distinct()
        df = df.unionByName(stale, allowMissingColumns=True)
    (clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder)


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match a path pattern, sorted; none if there are none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or () if f.isDirectory())


def empty_like(df: DataFrame) -> DataFrame:
    """An empty DataFrame with ``df``'s schema."""
    return df.sparkSession.createDataFrame([], df.schema)


class TableStore:
    """Named Parquet tables under a base folder, replaced by version switch.

    ``replace(name, df)`` writes a new folder ``base/name/v=<number>-<suffix>``. The current version is
    the highest number whose write has completed, which the folder itself shows (``_SUCCESS``), so a later
    session or another process finds the same tables. ``read(name)`` reads the current version.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")

    def _current(self, name: str) -> str | None:
        """The folder of the current version, or None."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{name}/v=*/_SUCCESS")
        found = done.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(done)
        return max((f.getPath().getParent().toString() for f in found or ()), default=None)

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def replace(self, name: str, df: DataFrame, observation=None) -> str:
        """Write a new version of table ``name``, which readers see once it is complete.

        With an ``observation`` (``pyspark.sql.Observation``) the row count is collected
        during the write itself, as ``n_rows``, so a check needs no second scan.
        """
        current = self._current(name)
        number = 1 + int(current.rpartition("v=")[2].partition("-")[0]) if current else 0
        version = f"{self.base}/{name}/v={number:010d}-{uuid.uuid4().hex[:8]}"
        if observation is not None:
            df = df.observe(observation, F.count(F.lit(1)).alias("n_rows"))
        df.write.mode("errorifexists").parquet(version)
        log.info("table %s now reads %s", name, version)
        return version

    def truncate(self, name: str, like: DataFrame) -> str:
        """Replace table ``name`` with an empty version that keeps ``like``'s schema."""
        return self.replace(name, empty_like(like))

    def read(self, name: str) -> DataFrame:
        """The current version of table ``name``."""
        current = self._current(name)
        if current is None:
            raise LookupError(f"no table {name} under {self.base}")
        return self.spark.read.parquet(current)
