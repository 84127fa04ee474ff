"""Versioned Parquet tables with atomic partition-level updates.

Overwriting Parquet partitions in place is not atomic, and a merge that adds counts must be applied
exactly once. Each change is therefore written to a new directory and committed by renaming a small
JSON manifest into ``_versions``. The manifest lists each partition's data directories and the
batches applied so far. A run that fails before the rename leaves the previous version intact.

For external readers, ``_live_paths.txt`` lists a complete version's data directories, one per line.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from punctua.folder import Folder
from punctua.scratch import new_scratch_path

LIVE_PATHS_FILE = "_live_paths.txt"

_VERSIONS_DIR = "_versions"
_PARTITION_COL = "table_partition"


class BatchId(NamedTuple):
    """A batch's idempotency key: its sender and a sequence number that never decreases."""

    sender: str
    number: int = 0


class StoredTable:
    """A snapshot of a table's latest version when opened, plus this instance's own commits.

    A table supports one writer at a time. A concurrent writer fails with ``FileExistsError`` when
    it tries to commit a version that already exists.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        versions = self._folder.children(_VERSIONS_DIR)
        if not versions:
            raise FileNotFoundError(f"there is no table at {location}")
        self._state = json.loads(
            self._folder.read_text(f"{_VERSIONS_DIR}/{versions[-1]}")
        )

    @classmethod
    def like(
        cls,
        df: DataFrame,
        output: str | None,
        name: str,
        partition_by: str,
        sort_by: str | None = None,
    ) -> StoredTable:
        """Open the table at ``<output>/<name>``, creating it if it does not exist.

        A new table is empty, has the schema of ``df`` and is partitioned by a SQL expression.
        Its files are sorted by ``sort_by``, so filters on that column can skip most Parquet pages.
        """
        spark = df.sparkSession
        folder = Folder(spark, f"{output or new_scratch_path(spark)}/{name}")
        if not folder.children(_VERSIONS_DIR):
            metadata = {"schema": df.schema.jsonValue(), "partition_by": partition_by}
            contents = {"partitions": {}, "batches": {}}
            _write_live_paths(
                folder, {"version": 0, **metadata, "sort_by": sort_by, **contents}
            )
        return cls(spark, folder.location)

    @property
    def location(self) -> str:
        """The table's root directory."""
        return self._folder.location

    @property
    def version(self) -> int:
        """The table version, incremented on each commit."""
        return self._state["version"]

    @property
    def partitions(self) -> dict[str, list[str]]:
        """A mapping from partition name to its data directories."""
        return self._state["partitions"]

    def last_number(self, sender: str) -> int:
        """Return the sender's last committed batch number, or -1 if there is none."""
        return self._state["batches"].get(sender, -1)

    def holds(self, *batch_ids: BatchId) -> bool:
        """Return whether ``batch_ids`` is non-empty and every batch is already committed."""
        return bool(batch_ids) and all(
            number <= self.last_number(sender) for sender, number in batch_ids
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self._read_pieces(self._pieces(partitions))

    def _pieces(self, partitions: Collection[str] | None = None) -> list[str]:
        selected = self.partitions if partitions is None else partitions
        return [
            data_dir for name in selected for data_dir in self.partitions.get(name, [])
        ]

    def _read_pieces(self, data_dirs: Collection[str]) -> DataFrame:
        paths = [self._folder.path(data_dir) for data_dir in data_dirs]
        schema = StructType.fromJson(self._state["schema"])
        if paths:
            return self._spark.read.schema(schema).parquet(*paths)
        return self._spark.range(1).select().to(schema.toNullable()).limit(0)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names for the rows in ``df``."""
        return {name for (name,) in df.select(self._partition()).distinct().collect()}

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the existing partitions affected by ``df``. Skip the scan if the table is empty."""
        return (
            self.partitions_of(df) & set(self.partitions) if self.partitions else set()
        )

    def append(self, df: DataFrame, *batch_ids: BatchId) -> None:
        """Append ``df`` unless its batches are committed. Existing data is not read or moved."""
        self.replace((), df, *batch_ids)

    def compact(
        self, transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact each fragmented partition into one directory, applying ``transform_fn`` first.

        Files are split by sort key range. Cost scales with partition size, so callers choose when.
        """
        if fragmented := [
            name for name, data_dirs in self.partitions.items() if len(data_dirs) > 1
        ]:
            df = transform_fn(self.read(fragmented))
            sort_by = self._state.get("sort_by")
            self.replace(fragmented, df.repartitionByRange(sort_by) if sort_by else df)

    def replace(
        self, partitions: Collection[str], df: DataFrame, *batch_ids: BatchId
    ) -> None:
        """Atomically clear ``partitions`` and add ``df``, unless the batches are committed."""
        self._change(self._pieces(partitions), df, batch_ids)

    def overwrite(self, df: DataFrame) -> None:
        """Atomically overwrite the table's data and schema with ``df``."""
        self._change(self._pieces(), df, (), schema=df.schema.jsonValue())

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *batch_ids: BatchId,
    ) -> None:
        """Rewrite the affected partitions as ``merge_fn(existing rows, updates_df)``.

        ``updates_df`` is evaluated twice, so checkpoint it if it is expensive or nondeterministic.
        """
        if not self.holds(*batch_ids):
            affected = self.touched_by(updates_df)
            self.replace(
                affected, merge_fn(self.read(affected), updates_df), *batch_ids
            )

    def _change(
        self,
        removed_dirs: Collection[str],
        df: DataFrame,
        batch_ids: Collection[BatchId],
        **metadata: object,
    ) -> None:
        if self.holds(*batch_ids):
            return
        commit_dir = f"data/{self.version + 1:08d}-{uuid4().hex}"
        output_df = df.withColumn(_PARTITION_COL, self._partition())
        if sort_by := self._state.get("sort_by"):
            output_df = output_df.sortWithinPartitions(_PARTITION_COL, sort_by)
        output_df.write.partitionBy(_PARTITION_COL).parquet(
            self._folder.path(commit_dir)
        )

        added_dirs = [
            f"{commit_dir}/{child}" for child in self._folder.children(commit_dir)
        ]
        partitions: dict[str, list[str]] = {}
        for data_dir in sorted({*self._pieces(), *added_dirs} - set(removed_dirs)):
            partitions.setdefault(
                unquote(data_dir.split(f"{_PARTITION_COL}=")[1]), []
            ).append(data_dir)
        contents = {
            "partitions": partitions,
            "batches": self._state["batches"] | dict(batch_ids),
        }
        state = {**self._state, "version": self.version + 1, **metadata, **contents}
        _write_live_paths(self._folder, state)
        self._state = state

    def superseded(self) -> list[str]:
        """Return the paths needed only by older versions, for a retention job to delete."""
        live_dirs = {name for names in self.partitions.values() for name in names}
        data_dirs = [
            f"data/{commit_dir}/{child}"
            for commit_dir in self._folder.children("data")
            if int(commit_dir.split("-")[0]) <= self.version
            for child in self._folder.children(f"data/{commit_dir}")
        ]
        old_manifests = [
            f"{_VERSIONS_DIR}/{name}"
            for name in self._folder.children(_VERSIONS_DIR)
            if int(name.removesuffix(".json")) < self.version
        ]
        return [
            self._folder.path(name)
            for name in (*data_dirs, *old_manifests)
            if name not in live_dirs
        ]

    def _partition(self) -> Column:
        return coalesce(expr(self._state["partition_by"]).cast("string"), lit("none"))


def _write_live_paths(folder: Folder, state: dict) -> None:
    staging_path = f"{_VERSIONS_DIR}/_{uuid4().hex}"
    folder.write(staging_path, json.dumps(state))
    folder.rename(staging_path, f"{_VERSIONS_DIR}/{state['version']:012d}.json")
    live_dirs = [
        data_dir for data_dirs in state["partitions"].values() for data_dir in data_dirs
    ]
    folder.write(
        staging_path, "".join(f"{folder.path(data_dir)}\n" for data_dir in live_dirs)
    )
    folder.rename(staging_path, LIVE_PATHS_FILE, replace=True)
