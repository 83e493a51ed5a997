"""Where jobs keep their intermediate and output tables.

Every table a job writes for itself (index tables, greedy-filter state, stream sinks
and their checkpoints) goes to a fresh folder under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``.  Only a local session without that setting gets a
private temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsrank-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's table."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, but the table is stored by
    column, so later reads prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Scratch:
    """Tables that are needed only until the end of a ``with`` block, which deletes them.

    What is returned from the block must be stored elsewhere, as nothing can be read from them later.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, []

    def __enter__(self) -> Scratch:
        return self

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`materialize`, for this block."""
        path = scratch_path(self._spark, name)
        df.write.parquet(path)
        self._paths.append(path)
        return self._spark.read.parquet(path)

    def __exit__(self, *error: object) -> None:
        for path in self._paths:
            fs, p = _fs(self._spark, path)
            fs.delete(p, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file on whichever file system its address names."""
    fs, p = _fs(spark, path)
    found = fs.globStatus(p)
    return bool(found) and len(found) == 1 and found[0].isFile()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def new_attempt(root: str) -> str:
    """A fresh ``attempt=`` folder under ``root``; names sort by creation time."""
    return f"{root.rstrip('/')}/attempt=a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def complete_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Committed attempt folders matching ``pattern`` (which ends in ``attempt=*``), by name."""
    fs, p = _fs(spark, f"{pattern.rstrip('/')}/_SUCCESS")
    found = fs.globStatus(p) or []
    return sorted(str(s.getPath().getParent().toString()) for s in found)


def first_complete_attempt(spark: SparkSession, root: str, marker: str = "") -> str | None:
    """The earliest attempt under ``root`` whose write (or ``marker`` sub-table) committed.

    Attempts that never committed are left where they are and ignored, so a stopped
    run is resumed by writing a new attempt, never by removing the old one.
    """
    sub = f"/{marker}" if marker else ""
    for path in complete_attempts(spark, f"{root.rstrip('/')}/attempt=*{sub}"):
        return path[: len(path) - len(sub)] if sub else path
    return None
