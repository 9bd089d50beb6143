"""Session-level helpers: where a job may write its working tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and working tables.

    Read from `spark.checkpoint.dir` (or the context's checkpoint directory).  A
    local-mode session without one gets a fresh folder of its own, as in tests;
    on a cluster the setting is required, since a machine-local folder would not
    be visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="geozones-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return os.path.join(base.rstrip("/"), "geozones-work", name, uuid.uuid4().hex)


def materialise(df):
    """Write `df` once to the shared checkpoint folder and continue from that copy.

    Used where one derived table feeds several steps: the input is scanned and
    shuffled once, later plans stay short, and a lost executor re-reads the copy
    instead of recomputing it from the raw tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_tables: ContextVar[list[str] | None] = ContextVar("tables", default=None)


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """The paths of all tables that `write_table` makes inside the block."""
    made: list[str] = []
    outer = _tables.set(made)
    try:
        yield made
    finally:
        _tables.reset(outer)


def remove_tables(spark: SparkSession, made: list[str]) -> None:
    """Delete recorded tables that no result still to be computed needs, and empty the list."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    while made:
        path = hadoop.Path(made.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_table(df):
    """Write `df` once to the shared folder as Parquet and continue from that table.

    Unlike a checkpoint it runs the last stage only once, later steps read only the columns
    they need, and Spark knows the table's size when it picks a join.  Row order and
    partitions are not kept.
    """
    path = new_work_dir(df.sparkSession, "tables")
    if (made := _tables.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
