"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Candle hours, week starts, day buckets and batch stamps are all defined in UTC; the
    zone is resolved into expressions when a DataFrame is analysed, so jobs call this
    before building their plan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser take objects that name a key twice, as valid JSON may."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def list_files_in_groups(spark: SparkSession) -> None:
    """Let a task list many files. By default Spark starts one for each of up to 10,000 files,
    which for every batch of a stream takes longer than looking at its files."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(key)) > most:
        spark.conf.set(key, str(most))


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stored tables.

    Uses the session's checkpoint directory (``spark.checkpoint.dir`` or one set through
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one gets a fresh
    folder under the machine's temp directory; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach before running "
            "jobs that store tables or checkpoints"
        )
    folder = tempfile.mkdtemp(prefix="candlekit-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/") if hasattr(sc, "getCheckpointDir") else folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, never reused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/candlekit-runs/{name}-{uuid.uuid4().hex[:12]}"
