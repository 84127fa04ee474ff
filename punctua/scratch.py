"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is held only in an executor's memory or on its disk, so a job survives losing any of them.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from punctua.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="punctua-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/punctua-{spark.sparkContext.applicationId}/{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage. Use for aggregates that are read back in full."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table and read it back.

    Use for large results, which benefit from column pruning, and for aggregates that are joined on
    their grouping key. Spark then knows their true size and can split a skewed key on the other
    side, which it does not do when an aggregation sits between a shuffle and the join.
    """
    return _write(rows, _working_folder.get())


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a path that no ``working_tables`` block cleans up."""
    return _write(rows, None)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Yields a function that materializes the block's result in the enclosing scope.
    """
    folder = Folder(spark, get_checkpoint_folder(spark))
    outer_dir = _working_folder.get()
    with folder.drafts() as staging_dir:
        token = _working_folder.set(folder.path(staging_dir))
        try:
            yield lambda rows: _write(rows, outer_dir)
        finally:
            _working_folder.reset(token)


def _write(rows: DataFrame, working: str | None) -> DataFrame:
    path = (
        f"{working}/{uuid4().hex}" if working else new_scratch_path(rows.sparkSession)
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
