"""Fault injection helpers that make a job fail at a specific point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pytest

from punctua.folder import Folder


@contextmanager
def _fail_on_rename(ending: str, named: bool, once: bool = False) -> Iterator[None]:
    original_rename, failures = Folder.rename, []

    def failing_rename(
        folder: Folder, name: str, new_name: str, replace: bool = False
    ) -> None:
        should_fail = folder.path(new_name).endswith(ending) and not (once and failures)
        if named or not should_fail:
            original_rename(folder, name, new_name, replace)
        if should_fail:
            failures.append(new_name)
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", failing_rename)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


# Each expects its block to fail just before or just after a rename to a path with the given suffix.
# Unless ``once`` is set, renames to that path during cleanup fail too.
fail_before_rename = partial(_fail_on_rename, named=False)
fail_after_rename = partial(_fail_on_rename, named=True)


@contextmanager
def killed_after_renames(count: int) -> Iterator[None]:
    """Simulate a killed process: fail all renames after the first ``count`` and expect the error."""
    original_rename = Folder.rename
    allowed_renames = iter(range(count))

    def failing_rename(*args, **kwargs) -> None:
        if next(allowed_renames, None) is None:
            raise RuntimeError("killed for the test")
        original_rename(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", failing_rename)
        with pytest.raises(RuntimeError, match="killed for the test"):
            yield


def version_file_suffix(table: str, version: int) -> str:
    """Return the path suffix of the file that commits a version of a stored table."""
    return f"{table}/_versions/{version:012d}.json"
