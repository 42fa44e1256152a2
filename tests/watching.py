"""Test helpers for checking which partitions a job reads and writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def unreadable(folder: str | Path, partition_glob: str) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in matching partitions so that reading them fails."""
    original_contents = {
        path: path.read_bytes()
        for path in Path(folder).rglob(f"{partition_glob}/*.parquet")
    }
    assert original_contents, f"{folder} has no partition {partition_glob}"
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


@contextmanager
def partitions_written(folder: str | Path) -> Iterator[set[str]]:
    """Yield a set that is populated on exit with the partitions written, as ``table/key=n``."""
    existing_paths = set(Path(folder).rglob("commit=*/*=*"))
    written = set()
    yield written
    for path in set(Path(folder).rglob("commit=*/*=*")) - existing_paths:
        written.add(f"{path.parents[1].name}/{path.name}")
