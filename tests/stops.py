"""Helpers for injecting mid-job failures and checking which files a job left unchanged."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(module: ModuleType, function: str, text: str = "") -> Iterator[None]:
    """Inject a failure into `module.function` and assert that the block raises it.

    Only calls whose positional string arguments (typically paths) contain `text` fail.
    """
    original = getattr(module, function)

    def fail_on_match(*args, **kwargs):
        if text in " ".join(arg for arg in args if isinstance(arg, str)):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(module, function, fail_on_match)
        yield


def delete_checkpoint_commits(output_dir: str, batch_id: int) -> None:
    """Delete a micro-batch's checkpoint commit files to simulate a crash just before the commit."""
    commit_files = list(Path(output_dir).glob(f"*.checkpoint/commits/{batch_id}"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
        commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


def list_data_files(root_dir: str, partition: str = "") -> set[Path]:
    """Return a partition's Parquet files under `root_dir`. Rewritten files get new names."""
    data_files = {
        path
        for path in Path(root_dir).rglob("*.parquet")
        if partition in str(path.parent)
    }
    assert data_files
    return data_files
