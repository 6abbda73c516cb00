"""Reduce the memory footprint of Python workers between tasks.

Spark keeps more workers alive than run concurrently, and each retains the memory freed by its
largest task. This is about two thirds of an idle worker's footprint, and it counts against the
executor's memory limit.
"""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system. Takes a few milliseconds."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
