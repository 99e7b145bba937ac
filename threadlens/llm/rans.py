"""Static range asymmetric numeral system (rANS, Duda 2013) with interleaved lanes (Giesen 2014).

Symbol ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 63-bit state, and all lanes
share one stream of 32-bit words, so each step is vectorized across lanes. A block is split into
segments with the same number of steps. A checkpoint stores the states and the stream position at
the start of a segment, so segments can be decoded in parallel or individually.
"""

import math
from typing import NamedTuple

import numpy as np

SCALE_BITS = 20

_SCALE = 1 << SCALE_BITS
_MIN_STATE = 1 << 31
_MAX_LANES = 1024
_MAX_SEGMENT_STEPS = 512


class EncodedBlock(NamedTuple):
    """A block of ``size`` encoded symbols. Checkpoint ``s`` is ``positions[s]`` and ``states[s]``."""

    size: int
    states: np.ndarray
    positions: np.ndarray
    words: np.ndarray


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies summing to ``2 ** SCALE_BITS``, at least 1 per observed symbol."""
    seen = counts > 0
    if seen.sum() > _SCALE:
        raise ValueError(f"cannot code more than {_SCALE} different symbols")
    frequencies = seen + (counts / max(counts.sum(), 1) * (_SCALE - seen.sum())).astype(
        np.int64
    )
    frequencies[counts.argmax()] += _SCALE - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks using a shared frequency table from ``scale_counts``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies
        self._first_slots = np.cumsum(frequencies) - frequencies
        self._slot_symbols = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )

    def encode(self, symbols: np.ndarray) -> EncodedBlock:
        """Encode one or more symbols. Short blocks use fewer lanes to keep checkpoints small."""
        if not (self._frequencies > 0)[symbols].all():
            raise ValueError("a symbol is missing from the frequency table")
        segments = math.ceil(len(symbols) / (_MAX_LANES * _MAX_SEGMENT_STEPS))
        lanes = math.ceil(len(symbols) / (segments * _MAX_SEGMENT_STEPS))
        steps = math.ceil(len(symbols) / (segments * lanes))
        grid = np.full((segments * steps, lanes), symbols[0])
        grid.reshape(-1)[: len(symbols)] = symbols

        state = np.full(lanes, _MIN_STATE)
        states = np.empty((segments, lanes), np.int64)
        low_words = np.empty(grid.shape, np.uint32)
        flushed = np.empty(grid.shape, bool)
        for step in reversed(range(len(grid))):
            frequency = self._frequencies.take(grid[step])
            low_words[step] = state
            flushed[step] = needs_flush = state >> (63 - SCALE_BITS) >= frequency
            quotient, remainder = np.divmod(state >> 32 * needs_flush, frequency)
            state = (
                (quotient << SCALE_BITS)
                + remainder
                + self._first_slots.take(grid[step])
            )
            if step % steps == 0:
                states[step // steps] = state
        word_counts = flushed.reshape(segments, -1).sum(axis=1)
        return EncodedBlock(
            len(symbols),
            states,
            np.cumsum(word_counts) - word_counts,
            low_words[flushed],
        )

    def decode(self, block: EncodedBlock, start: int, stop: int) -> np.ndarray:
        """Return the symbols in ``[start, stop)``, decoding only the segments that contain them."""
        lanes = block.states.shape[1]
        steps = math.ceil(block.size / block.states.size)
        segment_slice = slice(
            start // (steps * lanes), math.ceil(stop / (steps * lanes))
        )
        state = block.states[segment_slice]
        position = block.positions[segment_slice, None]
        words = np.insert(block.words, 0, 0)
        grid = np.empty((len(state), steps, lanes), np.uint32)
        for step in range(steps):
            slot = state & (_SCALE - 1)
            grid[:, step] = symbol = self._slot_symbols.take(slot)
            state = self._frequencies.take(symbol) * (state >> SCALE_BITS)
            state += slot - self._first_slots.take(symbol)
            needs_refill = state < _MIN_STATE
            position = position[:, -1:] + needs_refill.cumsum(axis=1)
            state = (state << 32 * needs_refill) | words.take(position) * needs_refill
        skipped = segment_slice.start * steps * lanes
        return grid.reshape(-1)[start - skipped : stop - skipped]
