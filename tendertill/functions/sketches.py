"""Shingle hashes, MinHash signatures and LSH band keys.

Hashing is vectorized with NumPy over Arrow batches. Built-in expressions would need Spark's
higher-order array functions, which are interpreted element by element and several times slower.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tendertill.functions.text import SHINGLE_WORDS, WORD_CHARACTERS
from tendertill.runtime import register_module_by_value

register_module_by_value(__name__)

SIGNATURE_LENGTH = 384
SEED = 42
BAND_ROWS = 8

_NON_WORD_TO_SPACE = re.sub(f"[^{WORD_CHARACTERS}]".encode(), b" ", bytes(range(256)))

# MinHash batch size, small enough that the data stays in CPU cache across all hash functions.
_SETS_PER_BATCH = 256
# Approximate batch size for shingling, which needs over ten times the input size in memory.
_TEXT_BYTES_PER_STEP = 2**20

Shingler = Callable[[pa.Array], pa.Array]


def shingle_hashes(
    text: Column | str, length: int = SHINGLE_WORDS, passages: Sequence[str] = ()
) -> Column:
    """Return sorted, distinct 64-bit hashes of ``length``-word shingles in cleaned, non-null text.

    Words covered by a match of any of the ``passages`` are removed first.
    """
    return F.arrow_udf(make_shingler(length, passages), "array<bigint>")(text)


def make_shingler(
    length: int = SHINGLE_WORDS, passages: Sequence[str] = ()
) -> Shingler:
    """Build the Arrow function behind ``shingle_hashes``, for direct use inside a task."""
    weights = _odd_multipliers("word position", length)
    passage_hashes = _passage_hashes(passages)

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = _word_hashes(texts)
        if passage_hashes:
            hashes, offsets = _remove_passages(hashes, offsets, passage_hashes)
        shingles = sum(
            weight * np.roll(hashes, -shift) for shift, weight in enumerate(weights)
        )
        # Mix the bits so that shingles sharing words do not get linearly related hashes.
        shingles ^= (shingles >> 32) & 0xFFFFFFFF
        ends = np.maximum(offsets[:-1], offsets[1:] - (length - 1))
        sets = [
            _sorted_unique(shingles[start:end]) for start, end in zip(offsets, ends)
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = pa.concat_arrays(
            [hash_batch(batch) for batch in _iter_text_batches(texts)]
        )
        # Arrow's pool otherwise retains freed memory, so worker memory would grow with each batch.
        pa.default_memory_pool().release_unused()
        return sets

    return hash_shingles


def minhash(
    shingles: Column | str, length: int = SIGNATURE_LENGTH, seed: int = SEED
) -> Column:
    """Compute a MinHash signature from ``length`` seeded hash functions; null for an empty set.

    Each function permutes one half of the shingle hash by multiplying it by an odd number modulo
    2^32. The functions alternate between halves, so every band depends on all 64 bits.
    """
    multipliers = _odd_multipliers(f"minhash {seed}", length).astype(np.int32)

    @F.arrow_udf("array<bigint>")
    def compute_signatures(sets: pa.Array) -> pa.Array:
        is_non_empty = sets.value_lengths().to_numpy() > 0
        non_empty_sets = sets.filter(is_non_empty)
        signatures = np.empty((len(non_empty_sets), length), np.int64)
        for start in range(0, len(non_empty_sets), _SETS_PER_BATCH):
            batch = slice(start, start + _SETS_PER_BATCH)
            signatures[batch] = _compute_minhashes(non_empty_sets[batch], multipliers)
        return _to_list_array(signatures, is_non_empty)

    return compute_signatures(shingles)


def band_hashes(
    signature: Column | str, rows: int = BAND_ROWS, length: int = SIGNATURE_LENGTH
) -> Column:
    """Hash each band of ``rows`` signature values to a bucket id; null for a null signature.

    Each signature position has its own weight, so different bands do not share bucket ids.
    """
    if length % rows:
        raise ValueError(
            f"A signature of {length} values cannot be cut into bands of {rows}"
        )
    weights = _odd_multipliers("signature position", length).reshape(-1, rows)

    @F.arrow_udf("array<bigint>")
    def hash_bands(signatures: pa.Array) -> pa.Array:
        bands = signatures.flatten().to_numpy().reshape(-1, *weights.shape)
        return _to_list_array(
            np.einsum("nbr,br->nb", bands, weights), np.asarray(signatures.is_valid())
        )

    return hash_bands(signature)


def bucket_key(bucket: Column | str) -> Column:
    """Format a bucket id as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(bucket), 16, "0"))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    return overlap / F.greatest(F.size(left) + F.size(right) - overlap, F.lit(1))


def signature_agreement(left: Column | str, right: Column | str) -> Column:
    """Estimate ``jaccard`` as the fraction of matching positions; 0 if either signature is null."""
    matches = F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    return F.coalesce(F.array_size(matches) / F.array_size(left), F.lit(0.0))


def candidate_probability(similarity: Column, rows: Column) -> Column:
    """Return the probability that two notices share a bucket, given similarity and band size."""
    return 1 - F.pow(1 - F.pow(similarity, rows), SIGNATURE_LENGTH / rows)


def _stable_hashes(values) -> np.ndarray:
    """Compute 64-bit hashes that are stable across library versions, as stored indexes require."""
    digests = b"".join(
        hashlib.blake2b(value, digest_size=8).digest() for value in values
    )
    return np.frombuffer(digests, "<i8")


def _odd_multipliers(label: str, count: int) -> np.ndarray:
    return _stable_hashes(f"{label} {index}".encode() for index in range(count)) | 1


def _iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split texts into ordered batches exceeding ``_TEXT_BYTES_PER_STEP`` by less than one text."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT_BYTES_PER_STEP
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in a batch and the start offset of each text's words."""
    cleaned = [
        text.translate(_NON_WORD_TO_SPACE).strip() or None
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
    words = pc.ascii_split_whitespace(pa.array(cleaned, pa.large_string()))
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = _stable_hashes(encoded.dictionary.to_numpy(zero_copy_only=False))
    return vocab_hashes[encoded.indices.to_numpy()], words.offsets.to_numpy()


def _make_range_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a polynomial rolling hash function that hashes any word range in constant time."""
    base = int(_odd_multipliers("passage", 1).view(np.uint64)[0])
    powers, inverses = (
        np.cumprod(np.full(len(hashes) + 1, factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.cumsum(np.insert(hashes.view(np.uint64), 0, 0) * powers)
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverses[starts]
    )


def _passage_hashes(passages: Sequence[str]) -> dict[int, pa.Array]:
    """Hash each passage's word sequence and group the hashes by word count."""
    if not passages:
        return {}
    words, offsets = _word_hashes(pa.array(passages))
    by_length = defaultdict(list)
    for length, value in zip(
        np.diff(offsets).tolist(), _make_range_hasher(words)(offsets[:-1], offsets[1:])
    ):
        by_length[length].append(value)
    return {
        length: pa.array(values, pa.uint64())
        for length, values in by_length.items()
        if length
    }


def _remove_passages(
    hashes: np.ndarray, offsets: np.ndarray, passages: dict[int, pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Remove words covered by any passage match from the output of ``_word_hashes``."""
    hash_ranges = _make_range_hasher(hashes)
    coverage_deltas = np.zeros(len(hashes) + 1, np.int64)
    words_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    for length, passage_hashes in passages.items():
        starts = np.flatnonzero(words_left >= length)
        starts = starts[
            np.asarray(pc.is_in(hash_ranges(starts, starts + length), passage_hashes))
        ]
        coverage_deltas[starts] += 1
        coverage_deltas[starts + length] -= 1
    uncovered_indices = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
    return hashes[uncovered_indices], np.searchsorted(uncovered_indices, offsets)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def _compute_minhashes(sets: pa.ListArray, multipliers: np.ndarray) -> np.ndarray:
    """Return one row per non-empty set, holding its minimum product with each multiplier."""
    halves = sets.flatten().to_numpy().view(np.int32).reshape(-1, 2).T.copy()
    offsets = sets.offsets.to_numpy().astype(np.intp)
    starts = offsets[:-1] - offsets[0]
    products = np.empty_like(halves[0])
    minima = [
        np.minimum.reduceat(np.multiply(half, multiplier, out=products), starts)
        for multiplier, half in zip(multipliers, cycle(halves))
    ]
    return np.column_stack(minima)


def _to_list_array(matrix: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array, inserting nulls where ``is_valid`` is false."""
    offsets = np.concatenate(([0], np.cumsum(is_valid))) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~is_valid))
