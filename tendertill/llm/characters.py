"""NumPy helpers for batches of non-null texts, shared by the character-level operators."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tendertill.runtime import register_module_by_value

register_module_by_value(__name__)

# Hashing batch size, small enough that the temporary arrays stay in CPU cache.
_CHARACTERS_PER_BATCH = 2**15
_CODE_POINT_BITS = 21


class WordSpans(NamedTuple):
    """Start offset, end offset and 64-bit hash of each word in a code point array."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_text_batches(
    texts: pa.Array, max_bytes: int = 2**20, max_rows: int = 2**10
) -> Iterator[pa.Array]:
    """Yield texts in order, in size-limited batches. An oversized text gets its own batch."""
    byte_offsets = offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right") - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield texts[start:stop]
        start = stop


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array with a space around each text, and each text's start offset."""
    joined = " ".join(["", *texts.to_pylist(), ""])
    starts = 1 + offsets(pc.utf8_length(texts).to_numpy() + 1)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 permutation to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_words(code_points: np.ndarray, in_word: np.ndarray) -> WordSpans:
    """Find runs of ``in_word`` characters and hash each as a sum over characters and positions."""
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    characters = code_points[in_word]
    bounds = offsets(ends - starts)
    hashes = np.zeros(len(starts), np.uint64)
    for low in range(0, len(characters), _CHARACTERS_PER_BATCH):
        high = min(low + _CHARACTERS_PER_BATCH, len(characters))
        first = np.searchsorted(bounds, low, "right") - 1
        stop = np.searchsorted(bounds, high)
        batch_bounds = np.clip(bounds[first : stop + 1], low, high)
        positions = np.arange(low, high) - np.repeat(
            bounds[first:stop], np.diff(batch_bounds)
        )
        terms = splitmix64(
            positions.view(np.uint64) << _CODE_POINT_BITS | characters[low:high]
        )
        hashes[first:stop] += np.add.reduceat(terms, batch_bounds[:-1] - low)
    return WordSpans(starts, ends, hashes)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)
