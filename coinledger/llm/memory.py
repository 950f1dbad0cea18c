"""Memory of Python workers, which share their executor's with Spark and live on from one task to the next."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Part = TypeVar("Part")


def released(parts: Iterable[Part]) -> Iterator[Part]:
    """Hand on batches or blocks, and after each give the memory that Arrow no longer uses back to the system."""
    for part in parts:
        yield part
        pa.default_memory_pool().release_unused()
