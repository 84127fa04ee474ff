"""Concatenate files on mounted storage in parallel, with one task per output byte range.

Output offsets are computed from the part file sizes, so tasks run independently. Tasks are
idempotent: a retry writes the same bytes at the same offsets.
"""

from __future__ import annotations

import os
import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from punctua.folder import Folder

# A multiple of any page size, so two hosts never write to the same page on a network file system.
STRETCH_BYTES = 128 << 20

_BUFFER_BYTES = 4 << 20

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _PartFile(NamedTuple):
    """A part file's path, size and end offset in the concatenated output."""

    path: str
    size: int
    end: int


def _read_byte_range(
    parts: Sequence[_PartFile], start: int, stop: int
) -> Iterator[bytes]:
    """Yield bytes ``[start, stop)`` of the concatenated parts in buffer-sized chunks."""
    while start < stop:
        part = parts[bisect_right(parts, start, key=lambda p: p.end)]
        with open(part.path, "rb") as input_file:
            input_file.seek(part.size - (part.end - start))
            data = input_file.read(min(stop, part.end, start + _BUFFER_BYTES) - start)
        if not data:
            raise EOFError(f"{part.path} is shorter than when it was measured")
        start += len(data)
        yield data


def _write_byte_ranges(
    batches: Iterator[pa.RecordBatch],
    parts: Sequence[_PartFile],
    path: str,
    stretch: int,
) -> Iterator[pa.RecordBatch]:
    """Write up to ``stretch`` bytes at each ``id`` offset, and fsync before the task ends."""
    for batch in batches:
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as output_file:
            for start in batch["id"].to_pylist():
                output_file.seek(start)
                output_file.writelines(
                    _read_byte_range(parts, start, min(start + stretch, parts[-1].end))
                )
            output_file.flush()
            os.fsync(output_file.fileno())
        yield batch


def splice(
    spark: SparkSession,
    folder: Folder,
    names: Sequence[str],
    new_name: str,
    header_bytes: int = 0,
) -> None:
    """Concatenate one or more files, in order, into a new file. Requires ``folder.is_mounted``.

    If the files share a header of ``header_bytes`` bytes, it is written only once. The driver
    handles only file names and sizes, never file contents.
    """
    if folder.exists(new_name):
        raise FileExistsError(folder.path(new_name))
    _, root = FileSystem.from_uri(folder.uri)
    sizes = [folder.size(name) for name in names]
    end_offsets = accumulate([sizes[0], *(size - header_bytes for size in sizes[1:])])
    parts = [
        _PartFile(f"{root}/{name}", size, end)
        for name, size, end in zip(names, sizes, end_offsets)
    ]

    offsets = range(0, max(parts[-1].end, 1), STRETCH_BYTES)
    offsets_df = spark.range(
        offsets.start, offsets.stop, offsets.step, numPartitions=len(offsets)
    )
    write_fn = partial(
        _write_byte_ranges, parts=parts, path=f"{root}/{new_name}", stretch=offsets.step
    )
    offsets_df.mapInArrow(write_fn, offsets_df.schema).write.format("noop").mode(
        "append"
    ).save()
    if folder.size(new_name) != parts[-1].end:
        raise OSError(f"{folder.path(new_name)} does not have the size of its parts")
