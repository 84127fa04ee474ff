"""Publish files and tables to an output folder.

Output is written to a hidden staging path and then renamed into place, so an interrupted run never
leaves partial output under a published name. Replaced versions are archived under ``_previous`` so
that restated figures can be audited. An output folder supports one writer process at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from punctua.folder import Folder
from punctua.scratch import materialize, new_scratch_path, working_tables
from punctua.sinks.swapping import (
    PENDING_SWAP_DIR,
    next_archive_path,
    resolve_pending_swap,
    swap,
    swap_in_task,
)

logger = logging.getLogger(__name__)

# Prevents a thread from mistaking another thread's in-progress swap for an interrupted one.
_swap_lock = Lock()


def open_output(spark: SparkSession, output: str | None) -> Folder:
    """Open the output folder and recover any swaps left pending by an interrupted run."""
    folder = Folder(spark, output or new_scratch_path(spark))
    with _swap_lock:
        for name in folder.children(PENDING_SWAP_DIR):
            logger.warning(
                "settling %s, which an earlier run was replacing", folder.path(name)
            )
            resolve_pending_swap(folder, name)
    return folder


def _copy_in_driver(folder: Folder, name: str, new_name: str) -> None:
    folder.write(new_name, "", [name])


def publish_file(
    folder: Folder,
    staging_path: str,
    name: str,
    copy_fn: Callable[[Folder, str, str], None] = _copy_in_driver,
) -> str:
    """Publish a staged file as ``name`` and return its path.

    An existing file is archived with ``copy_fn`` and then replaced in a single rename, so ``name``
    always holds either the old or the new file, even if the run fails. A rename cannot overwrite a
    directory, so an existing directory is swapped out with ``publish`` instead.
    """
    target_exists = folder.exists(name)
    if target_exists and not folder.is_file(name):
        return publish(folder, staging_path, name)
    if target_exists:
        copy_fn(folder, name, f"{staging_path}.previous")
        folder.rename(f"{staging_path}.previous", next_archive_path(folder, name))
    folder.rename(staging_path, name, replace=target_exists)
    return folder.path(name)


def publish(folder: Folder, staging_path: str, name: str) -> str:
    """Publish a staged file or directory as ``name`` without copying, and return its path.

    If the process is killed while the target is missing, ``open_output`` restores the old version.
    """
    with _swap_lock:
        swap(folder, staging_path, name)
    return folder.path(name)


def publish_each(folder: Folder, moves_df: DataFrame) -> None:
    """Publish each row's staging path (``draft``) under its ``name``, which must be unique.

    Renames run on the executors. If the Python workers cannot access the storage, they fall back
    to the driver, which fetches the rows one partition at a time.
    """
    spark = moves_df.sparkSession
    partitioned_df = moves_df.repartition(spark.sparkContext.defaultParallelism, "name")
    with working_tables(spark):
        remaining_df = materialize(
            partitioned_df.mapInArrow(
                partial(swap_in_task, uri=folder.uri), moves_df.schema
            )
        )
        for move in remaining_df.toLocalIterator():
            publish(folder, move["draft"], move["name"])


def publish_table(
    df: DataFrame, output: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the Parquet table ``<output>/<name>`` and return the published table."""
    spark = df.sparkSession
    folder = open_output(spark, output)
    with folder.drafts() as staging_dir:
        df.write.partitionBy(*partition_by).parquet(
            folder.path(f"{staging_dir}/{name}")
        )
        path = publish(folder, f"{staging_dir}/{name}", name)
    return spark.read.schema(df.schema).parquet(path)
