"""Content-defined chunking with a gear rolling hash (Xia et al. 2014).

The 16-bit hash is updated as ``hash = (hash << 1) + GEAR_TABLE[byte]``, so it depends only on the
last 16 bytes. A chunk ends where the hash is at or below a threshold. Boundaries therefore depend
on content rather than position, and an insertion changes only the adjacent chunks.

Periodic text, such as a repeated word, has few distinct hashes, which may all exceed the threshold.
It can instead be split where the rolling minimum hash recurs, which rarely happens in other text.
"""

import hashlib
from typing import NamedTuple

import numpy as np

_HASH_BITS = 16
_MAX_CYCLE_LENGTH = 32

# One deterministic pseudorandom number per byte value.
GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(2 * 256), "<u2")


class ChunkSizes(NamedTuple):
    """The minimum, target and maximum chunk sizes in bytes."""

    least: int
    usual: int
    greatest: int


def gear_hashes(content: bytes) -> np.ndarray:
    """Compute the rolling hash at each byte. Each pass over the array doubles the window size."""
    hashes = GEAR_TABLE.take(np.frombuffer(content, np.uint8))
    window = 1
    while window < _HASH_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def chunk_bounds(
    content: bytes, sizes: ChunkSizes, cut_cycles: bool = False
) -> list[int]:
    """Return 0 followed by each chunk's end offset. Only the last chunk can be below the minimum size.

    With ``cut_cycles``, text with a period of at most 32 bytes also produces identical chunks.
    """
    min_size, target_size, max_size = sizes
    if not 0 < min_size < target_size <= max_size:
        raise ValueError(f"chunk sizes must be positive and rise, got {sizes}")
    hashes = gear_hashes(content)
    is_candidate = hashes <= ((1 << _HASH_BITS) - 1) // (target_size - min_size)
    if cut_cycles:
        is_candidate[1:] |= hashes[1:] == _rolling_min(hashes)[:-1]
    candidate_ends = np.flatnonzero(is_candidate) + 1
    bounds, chunk_start = [0], 0
    for end in [*candidate_ends.tolist(), len(content)]:
        while end - chunk_start > max_size:
            chunk_start += max_size
            bounds.append(chunk_start)
        if end - chunk_start >= min_size:
            chunk_start = end
            bounds.append(chunk_start)
    return bounds if chunk_start == len(content) else [*bounds, len(content)]


def _rolling_min(hashes: np.ndarray) -> np.ndarray:
    """Return the minimum of the last ``_MAX_CYCLE_LENGTH`` hashes at each position."""
    minima, window = hashes.copy(), 1
    while window < _MAX_CYCLE_LENGTH:
        minima[window:] = np.minimum(minima[window:], minima[:-window])
        window *= 2
    return minima
