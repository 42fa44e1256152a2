"""Reduce the memory footprint of Python workers between tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

PartitionFunction = Callable[[Iterator], Iterator]


def frugal(task: PartitionFunction) -> PartitionFunction:
    """Decorate a partition function to release unused memory to the OS when it finishes.

    An executor keeps several idle workers. Without this, each worker's allocator would retain the
    peak memory of its last task while other workers need it.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper
