"""Word shingling, circulant MinHash signatures and exact Jaccard similarity checks.

Circulant MinHash (Li and Li, "C-MinHash", 2022) needs two permutations where the classic scheme
needs one per coordinate. The first permutes a set's elements. Coordinate k is then the minimum of
the second permutation, circularly shifted by k positions, over those elements. Each element's
values therefore form a contiguous slice of a table, and a signature is a column-wise minimum.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from tendertill.llm.characters import (
    to_code_points,
    find_words,
    run_starts,
    splitmix64,
    iter_text_batches,
)
from tendertill.runtime import register_module_by_value

register_module_by_value(__name__)

# Size of the permutation domain. Shingle collisions slightly inflate the similarity estimated from
# signatures, but do not affect the exact comparison.
UNIVERSE_SIZE = 2**22

_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate threshold and recall settings for LSH candidate generation.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text's shingle set contains its
    distinct n-grams of ``shingle_words`` words, or its whole word sequence if that is shorter. Two
    sets match if their Jaccard similarity, as a percentage, is at least ``percent``.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 5
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "percent must lie in (0, 100] and miss_probability in (0, 1)."
            )

    @property
    def bands(self) -> int:
        """The number of bands needed to keep misses at the threshold within ``miss_probability``."""
        p_mismatch = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, p_mismatch)) if p_mismatch else 1
        )


class CirculantMinHash:
    """Computes signatures of ``length`` coordinates from two seeded permutations."""

    def __init__(self, length: int, seed: int, universe_size: int = UNIVERSE_SIZE):
        self.scattering = np.arange(universe_size, dtype=np.uint32)
        wrapped = np.arange(universe_size + length - 1, dtype=np.uint32)
        self.shifted = wrapped[:universe_size]
        rng = np.random.default_rng(seed)
        rng.shuffle(self.scattering)
        rng.shuffle(self.shifted)
        wrapped[universe_size:] = self.shifted.take(np.arange(length - 1), mode="wrap")
        self._shifts = sliding_window_view(wrapped, length)

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a non-empty set of shingle hashes."""
        indices = self.scattering[shingles % len(self.scattering)]
        offsets = range(0, len(indices), _SHINGLES_PER_BATCH)
        minima = [
            self._shifts[indices[i : i + _SHINGLES_PER_BATCH]].min(axis=0)
            for i in offsets
        ]
        return np.minimum.reduce(minima)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    for batch in iter_text_batches(texts):
        chars, text_starts = to_code_points(pc.ascii_lower(batch))
        words = find_words(chars, (chars != 0x20) & ((chars < 0x09) | (chars > 0x0D)))
        bounds = np.searchsorted(words.starts, text_starts)
        # Zero-pad each text so that one with too few words still produces a single shingle.
        padded = np.insert(words.hashes, np.repeat(bounds[1:], length - 1), 0)
        shingles = padded
        for offset in range(1, length):
            shingles = splitmix64(shingles[:-1]) + padded[offset:]
        for text_id, count in enumerate(np.diff(bounds)):
            start = bounds[text_id] + text_id * (length - 1)
            hashes = np.sort(
                shingles[start : start + max(count - length + 1, min(count, 1))]
            )
            yield hashes[run_starts(hashes)]


def shingle_set(text: Column | str, settings: SimilaritySettings) -> Column:
    """Return the distinct shingle hashes of a non-null text."""

    @F.arrow_udf("array<bigint>")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, settings.shingle_words)
        return pa.array(
            [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
        )

    return shingle_texts(text)


def sketch(text: Column | str, settings: SimilaritySettings) -> Column:
    """Return ``n_shingles`` and ``bands`` (one LSH bucket per band) for a non-null text.

    An empty text has no buckets.
    """
    num_bands = settings.bands
    band_rows = settings.band_rows
    coordinates = np.arange(num_bands * band_rows, dtype=np.uint64) << 32

    def hash_bands(hasher: CirculantMinHash, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.empty(0, np.int64)
        hashes = splitmix64(coordinates | hasher.sign(shingles))
        return hashes.reshape(num_bands, band_rows).sum(axis=1).view(np.int64)

    @F.arrow_udf("n_shingles bigint, bands array<bigint>")
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = None
        for texts in batches:
            hasher = hasher or CirculantMinHash(num_bands * band_rows, settings.seed)
            sets = shingle_sets(texts, settings.shingle_words)
            sketches = [
                (len(shingles), hash_bands(hasher, shingles)) for shingles in sets
            ]
            fields = [("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64()))]
            yield pa.array(sketches, pa.struct(fields))

    return sketch_texts(text)


def merge_similar(tile: pa.Table, settings: SimilaritySettings) -> pa.Table:
    """Merge the connected components of texts that share a bucket and meet the Jaccard threshold.

    ``tile`` has ``component``, ``bands`` and ``text`` columns. The result maps each merged
    component (``node``) to its new ``component``. Texts already connected are not compared.
    """
    old_labels = tile["component"].to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    sets = list(shingle_sets(tile["text"].combine_chunks(), settings.shingle_words))
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = _shared_shingle_bitmaps(sets, sizes)

    labels = old_labels.copy()
    for i in range(len(tile) - 1):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= settings.percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        if len(matches):
            merged_labels = labels[np.append(matches, i)]
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    is_changed = labels != old_labels
    return pa.table({"node": old_labels[is_changed], "component": labels[is_changed]})


def _shared_shingle_bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, with a bit for each shingle that occurs in at least two sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    is_shared_entry = is_shared[shingle_ids]
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared_entry]
    bits = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared_entry]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (rows, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps
