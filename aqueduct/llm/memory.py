"""Memory of Python workers, which outlive their tasks and serve one stage after another."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa

Work = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def trimmed(work: Work) -> Work:
    """``work`` for ``mapInPandas``, after which the worker gives what it freed back to the system.

    The C library otherwise keeps it, and several stages' peaks add up.
    """
    @functools.wraps(work)
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some systems have it
        if trim:
            trim(0)

    return run
