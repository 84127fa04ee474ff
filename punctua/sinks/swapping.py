"""Replace a directory with a staged one using a recoverable sequence of renames.

A rename cannot overwrite a directory, so the old version is first moved to ``_replacing`` and is
archived to ``_previous`` only as the last step. A leftover entry in ``_replacing`` therefore marks
an interrupted swap, and whether the target exists shows how far the swap progressed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from posixpath import dirname
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

ARCHIVE_DIR = "_previous"
PENDING_SWAP_DIR = "_replacing"

# Swaps also run in tasks. Pickle this module by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SwappableFolder(Protocol):
    """The file system operations required for a swap."""

    def exists(self, name: str) -> bool: ...

    def children(self, name: str) -> list[str]: ...

    def rename(self, name: str, new_name: str) -> None: ...


def next_archive_path(folder: SwappableFolder, name: str) -> str:
    """Return the path where the current version of ``name`` will be archived when replaced."""
    next_version = (
        max(map(int, folder.children(f"{ARCHIVE_DIR}/{name}")), default=0) + 1
    )
    return f"{ARCHIVE_DIR}/{name}/{next_version:04d}"


def resolve_pending_swap(folder: SwappableFolder, name: str) -> None:
    """Resolve any pending swap: archive the old version if ``name`` exists, else restore it."""
    pending_path = f"{PENDING_SWAP_DIR}/{name}"
    if folder.exists(pending_path):
        folder.rename(
            pending_path,
            next_archive_path(folder, name) if folder.exists(name) else name,
        )


def swap(folder: SwappableFolder, staging_path: str, name: str) -> None:
    """Give a draft a name. An earlier issue makes way, and comes back if the draft cannot move."""
    resolve_pending_swap(folder, name)
    try:
        if folder.exists(name):
            folder.rename(name, f"{PENDING_SWAP_DIR}/{name}")
        folder.rename(staging_path, name)
    finally:
        resolve_pending_swap(folder, name)


class _TaskFolder:
    """A PyArrow-backed folder for Python workers, which cannot use the Hadoop FileSystem API."""

    def __init__(self, uri: str) -> None:
        self._files, self._root = FileSystem.from_uri(uri)

    def exists(self, name: str) -> bool:
        return (
            self._files.get_file_info(f"{self._root}/{name}").type != FileType.NotFound
        )

    def children(self, name: str) -> list[str]:
        selector = FileSelector(f"{self._root}/{name}", allow_not_found=True)
        names = (entry.base_name for entry in self._files.get_file_info(selector))
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def rename(self, name: str, new_name: str) -> None:
        self._files.create_dir(dirname(f"{self._root}/{new_name}"))
        self._files.move(f"{self._root}/{name}", f"{self._root}/{new_name}")


def _open_task_folder(uri: str) -> _TaskFolder | None:
    """Open a mounted or HDFS folder. Return ``None`` for other schemes or a missing HDFS client."""
    try:
        return _TaskFolder(uri) if uri.startswith(("file:", "hdfs:")) else None
    except OSError:
        return None


def swap_in_task(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Move each ``draft`` to its ``name``, or yield the rows if the folder is inaccessible.

    Safe to retry: if a staging path was already moved, only its pending swap is resolved.
    """
    folder = _open_task_folder(uri)
    if folder is None:
        yield from batches
        return
    for batch in batches:
        for staging_path, name in zip(
            batch["draft"].to_pylist(), batch["name"].to_pylist()
        ):
            if folder.exists(staging_path):
                swap(folder, staging_path, name)
            elif folder.exists(name):
                resolve_pending_swap(folder, name)
            else:
                raise FileNotFoundError(f"{uri}/{staging_path}")
