"""Fault injection helpers that crash a job immediately before or after a commit."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest

from riverstage.sources.commits import COMMIT_MARKERS
from riverstage.sources.files import HadoopFiles


def crash_before_commit(table_name: str) -> AbstractContextManager[None]:
    """Inject and expect a crash after the first write to the table, before it is committed."""
    return _crash_at_commit_marker(table_name, write_marker=False)


def crash_after_commit(table_name: str) -> AbstractContextManager[None]:
    """Inject and expect a crash immediately after the first write to the table is committed."""
    return _crash_at_commit_marker(table_name, write_marker=True)


@contextmanager
def _crash_at_commit_marker(table_name: str, write_marker: bool) -> Iterator[None]:
    original_write_text = HadoopFiles.write_text

    def failing_write_text(files: HadoopFiles, location: str, text: str) -> None:
        is_marker = f"/{table_name}/commit=" in location and location.endswith(
            COMMIT_MARKERS
        )
        if write_marker or not is_marker:
            original_write_text(files, location, text)
        if is_marker:
            raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(HadoopFiles, "write_text", failing_write_text)
        yield
