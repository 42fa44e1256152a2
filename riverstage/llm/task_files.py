"""File I/O for Spark tasks: atomic writes to any store, and local caching for memory mapping."""

import fcntl
import hashlib
import posixpath
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

MOUNTED_SCHEMES = ("", "file")
FETCH_BUFFER_BYTES = 8 << 20


def open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


@contextmanager
def written_whole(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream whose file appears only once complete, so a task can safely run twice."""
    filesystem, path = _resolve(uri)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def resolve_local_path(uri: str) -> str:
    """Return a local path from which an immutable file can be memory-mapped.

    A mounted file is used in place. A remote file is downloaded to the executor's ``SparkFiles``
    directory by the first worker that needs it. A replacement for a lost executor downloads it again.
    """
    if _is_mounted(uri):
        return _resolve(uri)[1]
    cache_key = hashlib.sha256(uri.encode()).hexdigest()
    cache_path = Path(SparkFiles.getRootDirectory(), "fetched", cache_key).absolute()
    cache_path.parent.mkdir(parents=True, exist_ok=True)
    with cache_path.with_suffix(".lock").open("w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not cache_path.exists():
            with open_input_file(uri) as source, written_whole(
                str(cache_path)
            ) as target:
                shutil.copyfileobj(source, target, FETCH_BUFFER_BYTES)
    return str(cache_path)


def _is_mounted(uri: str) -> bool:
    return urlparse(uri).scheme in MOUNTED_SCHEMES


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if _is_mounted(uri):
        return fs.LocalFileSystem(), uri.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
