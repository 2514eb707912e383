"""Helpers that hand whole texts to numpy: Arrow string columns as flat byte arrays."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19


def release_memory() -> None:
    """Gives freed memory back to the system. Python workers are reused, and other jobs' memory would come on top."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the n + 1 offsets of the texts in it; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of about ``most`` bytes; a longer text is a run of its own. No text is cut."""
    _, at = flat_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield texts.slice(first, last - first)
        first = last


def text_function(work: Callable[[pa.Array], pa.Array], returns: str):
    """A column function that applies ``work`` to texts in runs of bounded size.

    ``work`` takes an Arrow array of texts and returns an array of as many results of type ``returns``.
    """

    @F.arrow_udf(returns)
    def apply(texts: pa.Array) -> pa.Array:
        parts = [work(part) for part in slices(texts)]
        release_memory()
        return pa.concat_arrays(parts) if parts else work(texts)

    return apply
