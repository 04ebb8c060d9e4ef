"""Session-level helpers: checkpoint folder, run folders, size-checked broadcast."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast a side only when it has at most this many rows; above it the
# planner falls back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` is used when the cluster sets
    it. Only a local session without that setting gets a fresh folder of its
    own; a cluster session without it is an error, because a machine-local
    folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="segmentary-ckpt-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty output folder for one run, under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return it.

    The frame is persisted first so that writing the checkpoint does not
    compute it a second time; the cache is dropped once the files exist.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def keep(df: DataFrame) -> DataFrame:
    """Persist a reused intermediate whose lineage is short.

    Lost blocks are recomputed from lineage; iterative results use
    ``cut_lineage`` instead.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` is within ``max_rows``."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def exact_names(job: Callable) -> Callable:
    """Let ``job`` tell columns apart that differ only in case, as feature categories may.

    The session is that of the first argument: a session, a DataFrame, or an
    object that holds one of them as ``spark`` or ``wide``.
    """
    @wraps(job)
    def run(first, *args, **kwargs):
        frame = getattr(first, "wide", first)
        spark = getattr(frame, "sparkSession", None) or getattr(frame, "spark", None) or frame
        before = spark.conf.get("spark.sql.caseSensitive")
        spark.conf.set("spark.sql.caseSensitive", "true")
        try:
            return job(first, *args, **kwargs)
        finally:
            spark.conf.set("spark.sql.caseSensitive", before)

    return run
