"""Serialise large arrays of 64-bit numbers into single compressed column values for shuffling."""

from collections.abc import Iterator

import numpy as np
import zstandard

from threadlens.llm.batches import Batches

SQL_TYPE = "ARRAY<BINARY>"


def pack(numbers: np.ndarray) -> list[bytes]:
    """Compress the eight byte planes separately, since each has its own value distribution."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(plane.tobytes()) for plane in numbers.view(np.uint8).reshape(-1, 8).T
    ]


def unpack(planes: list[bytes], dtype: type = np.uint64) -> np.ndarray:
    """Decompress an array encoded by ``pack``."""
    decompress = zstandard.ZstdDecompressor().decompress
    columns = [np.frombuffer(decompress(plane), np.uint8) for plane in planes]
    return np.stack(columns, axis=1).view(dtype).reshape(-1)


def pack_small(numbers: np.ndarray) -> list[bytes]:
    """Compress non-negative integers that are mostly small, such as frequency ranks.

    Planes come in pairs: the values clipped to 255, and the low byte of ``value - 255`` for values
    of 255 or more. The higher bytes of that overflow are encoded recursively in the next pairs.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    overflow = numbers[numbers >= 255] - 255
    pair = [
        compress(plane.astype(np.uint8).tobytes())
        for plane in (numbers.clip(max=255), overflow)
    ]
    return pair + (pack_small(overflow >> 8) if len(overflow) else [])


def unpack_small(planes: list[bytes]) -> np.ndarray:
    """Decompress an array encoded by ``pack_small``."""
    decompress = zstandard.ZstdDecompressor().decompress
    numbers, low_bytes = (
        np.frombuffer(decompress(plane), "u1").astype(np.int64) for plane in planes[:2]
    )
    if len(low_bytes):
        numbers[numbers == 255] += low_bytes + (unpack_small(planes[2:]) << 8)
    return numbers


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows of packed arrays as dicts, copying one row at a time out of each batch."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()
