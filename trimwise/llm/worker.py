"""What a worker process keeps from task to task.

Spark uses worker processes again for other jobs, so a process keeps one large object at most: whoever asks for another
one makes room for it. Memory that no object uses goes back to the system after each task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object that an earlier task built for ``key``, or else a new one in place of whatever was kept."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def release_unused() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``function`` for ``mapInArrow``, giving unused memory back before and after each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused()
        yield from function(batches)
        release_unused()

    return run
