"""Prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).

Notices are processed in *chunks*. Each chunk's posting lists are shuffled by shingle range to
compute document frequencies, and the lists of shared shingles are then shuffled back by chunk. A
shingle is sent once per chunk, and each posting (``holders``) is a two-byte offset in that chunk.

Within a range, shingles are truncated to 32-bit keys. The few that collide are ranked as one, which
can add a candidate pair but never drop one: the filter is correct under any global ordering.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertill.functions.sketches import Shingler
from tendertill.operators.key_ranges import range_count, range_of, run_bounds
from tendertill.operators.notices.corpus import shingler_for
from tendertill.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

# At most 2^15 - 1, since offsets and counts within a chunk are 16-bit integers.
NOTICES_PER_CHUNK = 5000

# Tolerance so that floating-point rounding does not reject a bound that is met exactly.
_EPSILON = 1e-9

# Prefixes are extended to cover this fraction of a similar pair's overlap, not just one shingle.
# This prunes the many notices that share a single rare phrase by chance.
_WITNESSED_SHARE = 0.1

_POSTINGS_FIELDS = "counts array<smallint>, holders array<smallint>"
_SHINGLE_POSTINGS_SCHEMA = (
    f"range bigint, chunk bigint, keys array<int>, {_POSTINGS_FIELDS}"
)
_PASSAGE_POSTINGS_SCHEMA = f"chunk bigint, keys array<bigint>, {_POSTINGS_FIELDS}"
_ENTRY_SCHEMA = (
    "set_size int, bucket bigint, seeks boolean, listed boolean, weight double"
)


def build_prefix_entries(sets: DataFrame, threshold: float) -> DataFrame:
    """Build materialized entries in which every similar pair in ``sets`` is a candidate pair.

    ``sets`` must be materialized. Shingles with identical posting lists form one *passage*, which
    is used as the bucket. The overlap of two notices is bounded by the length of each one's suffix,
    starting at their rarest common passage. A notice therefore needs entries only for its rarest
    passages, and boilerplate forms a bucket only among notices that are mostly boilerplate.
    """
    if not (shingler := shingler_for(sets)):
        sets = sets.withColumn("set_size", F.size("shingles"))
    num_ranges = range_count(sets, F.col("set_size"))
    row_id = F.col("number")
    # The low 33 bits are the row number within a partition. A chunk's id is its first row id.
    numbered = sets.withColumn("number", F.monotonically_increasing_id()).withColumn(
        "chunk", row_id - row_id % 2**33 % NOTICES_PER_CHUNK
    )
    passages = (
        numbered.select("chunk", "number", "text" if shingler else "shingles")
        .mapInArrow(
            lambda batches: _build_posting_lists(batches, num_ranges, shingler),
            _SHINGLE_POSTINGS_SCHEMA,
        )
        .groupBy("range")
        .applyInArrow(_find_shared_passages, _PASSAGE_POSTINGS_SCHEMA)
    )
    sizes = numbered.select("chunk", "number", "notice_id", "set_size")
    schema = f"notice_id {dict(sets.dtypes)['notice_id']}, {_ENTRY_SCHEMA}"
    chunks = sizes.groupBy("chunk").cogroup(passages.groupBy("chunk"))
    return materialize(
        chunks.applyInArrow(
            lambda notices, lists: _build_chunk_prefix_entries(
                notices, lists, threshold
            ),
            schema,
        )
    )


def _build_posting_lists(
    batches: Iterator[pa.RecordBatch], num_ranges: int, shingler: Shingler | None
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shingles, their notice counts and their postings per chunk and range."""
    for chunk_id, notices in _iter_chunks(batches):
        offsets = (notices["number"].to_numpy() - chunk_id).astype(np.int16)
        sets = shingler(notices["text"]) if shingler else notices["shingles"]
        shingles = sets.flatten().to_numpy()
        order = np.argsort(shingles)
        postings = offsets[pc.list_parent_indices(sets).to_numpy()][order]
        runs = run_bounds(shingles[order])
        distinct_shingles = shingles[order[runs[:-1]]]
        range_ids = range_of(distinct_shingles, num_ranges)
        bounds = run_bounds(range_ids)
        key_columns = {
            "range": range_ids[bounds[:-1]],
            "chunk": np.full(len(bounds) - 1, chunk_id),
        }
        lists = _pack_posting_lists(
            bounds, distinct_shingles.astype(np.int32), np.diff(runs), postings
        )
        yield pa.record_batch(key_columns | lists)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each chunk's id and rows, regardless of batch boundaries."""
    parts = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_bounds(batch["chunk"].to_numpy()).tolist())
    )
    for chunk_id, chunk_parts in groupby(parts, lambda part: part["chunk"][0].as_py()):
        yield chunk_id, pa.concat_batches(list(chunk_parts))


def _find_shared_passages(lists: pa.Table) -> pa.Table:
    """Re-key a range's posting lists by passage, dropping shingles that occur in only one notice.

    A passage id is a hash of its postings, prefixed with bits that grow with document frequency.
    """
    shingles, counts, postings = _unpack_posting_lists(lists)
    chunk_ids = np.repeat(
        lists["chunk"].to_numpy(), pc.list_value_length(lists["keys"]).to_numpy()
    )
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(codes, counts)
    digests = np.zeros(len(doc_freqs), np.uint64)
    np.add.at(
        digests,
        np.repeat(codes, counts),
        _hash_integers(np.repeat(chunk_ids, counts) + postings),
    )
    passages = ((128 * np.log2(doc_freqs)).astype(np.int64) << 50) + (
        digests >> 14
    ).view(np.int64)

    is_shared = doc_freqs[codes] > 1
    bounds = run_bounds(chunk_ids[is_shared])
    shared_lists = _pack_posting_lists(
        bounds,
        passages[codes[is_shared]],
        counts[is_shared],
        postings[np.repeat(is_shared, counts)],
    )
    return pa.table({"chunk": chunk_ids[is_shared][bounds[:-1]], **shared_lists})


def _build_chunk_prefix_entries(
    notices: pa.Table, lists: pa.Table, threshold: float
) -> pa.Table:
    """Build the prefix entries for the notices in one chunk."""
    notices, (passages, counts, postings) = notices.sort_by(
        "number"
    ), _unpack_posting_lists(lists)
    passage_ids, passage_ranks = np.unique(passages, return_inverse=True)
    entry_keys = postings.astype(np.int64) << 32 | np.repeat(passage_ranks, counts)
    entry_keys, lengths = np.unique(entry_keys, return_counts=True)
    offsets = entry_keys >> 32
    suffix_lengths = (
        np.cumsum(np.bincount(postings))[offsets] - np.cumsum(lengths) + lengths
    )

    def count_in_prefix(overlap: np.ndarray) -> np.ndarray:
        return np.minimum(
            lengths, suffix_lengths - np.floor(overlap * (1 - _WITNESSED_SHARE))
        )

    # Of two similar notices, the larger shares at least t of its shingles, the smaller 2t/(1 + t).
    min_overlap = notices["set_size"].to_numpy()[offsets] * (threshold - _EPSILON)
    query_counts = count_in_prefix(min_overlap)
    index_counts = count_in_prefix(min_overlap * 2 / (1 + threshold))
    prefix_rows = np.flatnonzero(query_counts > 0)
    return pa.table(
        {
            **{
                name: notices[name].take(offsets[prefix_rows])
                for name in ("notice_id", "set_size")
            },
            "bucket": passage_ids[entry_keys[prefix_rows] & 0xFFFFFFFF],
            "seeks": np.ones(len(prefix_rows), bool),
            "listed": index_counts[prefix_rows] > 0,
            "weight": query_counts[prefix_rows]
            / (min_overlap[prefix_rows] * _WITNESSED_SHARE),
        }
    )


def _pack_posting_lists(
    bounds: np.ndarray, keys: np.ndarray, counts: np.ndarray, postings: np.ndarray
) -> dict[str, pa.Array]:
    """Pack posting lists into array columns, with one row per pair of consecutive ``bounds``."""
    return {
        "keys": pa.ListArray.from_arrays(bounds, keys),
        "counts": pa.ListArray.from_arrays(bounds, counts.astype(np.int16)),
        "holders": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts))[bounds], postings
        ),
    }


def _unpack_posting_lists(lists: pa.Table) -> list[np.ndarray]:
    """Flatten the columns built by ``_pack_posting_lists`` into keys, counts and postings."""
    return [
        pc.list_flatten(lists[name]).to_numpy()
        for name in ("keys", "counts", "holders")
    ]


def _hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers so that the sum of the hashes can fingerprint a set."""
    hashes = values.view(np.uint64) + 1
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes *= np.uint64(multiplier)
        hashes ^= hashes >> 31
    return hashes
