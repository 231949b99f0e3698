"""Reduce an index's entries to the few needed to generate its candidate pairs.

Most buckets contain a single notice, while near-duplicates share dozens of buckets. To detect both
cases, entries are shuffled by bucket range as packed arrays, half the size of one row per entry.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertill.operators.key_ranges import range_of, run_bounds
from tendertill.runtime import get_parallelism, materialize, register_module_by_value

register_module_by_value(__name__)

# Approximate number of entries a task holds in memory, both before and after the shuffle.
ENTRIES_IN_MEMORY = 2**19

# A bucket with more entries than this in one batch is flagged ``split`` and spread over several
# ranges in shards of this size.
PIECE_ENTRIES = 2048

_FLAGS = ("seeks", "listed", "split")
_PACKED_ENTRIES_SCHEMA = (
    "range bigint, ids binary, id_bytes array<int>, bucket array<bigint>, "
    + ", ".join(f"{flag} array<boolean>" for flag in _FLAGS)
)
_MEMBERS_TYPE = "array<struct<notice_id: string, seeks: boolean, listed: boolean>>"


def deduplicate_buckets(entries: DataFrame) -> DataFrame:
    """Return materialized entries with the same candidate pairs and one bucket per member set.

    The input ``entries`` must be unweighted, and are read twice.
    """
    batch_size = ENTRIES_IN_MEMORY
    shard_size = PIECE_ENTRIES
    num_ranges = max(
        4 * get_parallelism(entries.sparkSession),
        math.ceil(entries.count() / batch_size),
    )
    shared_buckets = (
        entries.filter(F.isnotnull("notice_id"))
        .mapInArrow(
            lambda batches: (
                _pack_entries_by_range(batch, num_ranges, shard_size)
                for batch in _rebatch(batches, batch_size)
            ),
            _PACKED_ENTRIES_SCHEMA,
        )
        .groupBy("range")
        .applyInArrow(
            _find_shared_buckets, f"split_bucket bigint, members {_MEMBERS_TYPE}"
        )
        .withColumn("members", F.sort_array("members"))
        .distinct()
    )
    bucket = F.coalesce("split_bucket", F.xxhash64("members")).alias("bucket")
    return materialize(
        shared_buckets.select(bucket, F.inline("members")).select(entries.columns)
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    pending, pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        pending_rows += len(batch)
        if pending_rows >= batch_size:
            yield pa.concat_batches(pending)
            pending, pending_rows = [], 0
    if pending_rows:
        yield pa.concat_batches(pending)


def _pack_entries_by_range(
    entries: pa.RecordBatch, num_ranges: int, shard_size: int
) -> pa.RecordBatch:
    """Pack entries into one row of arrays per range.

    A split bucket's first shard stays in its original range, flagging the bucket to be kept there.
    """
    entries = entries.take(np.argsort(entries["bucket"].to_numpy()))
    buckets = entries["bucket"].to_numpy()
    runs = run_bounds(buckets)
    sizes = np.diff(runs)
    shard_ids = (np.arange(len(buckets)) - np.repeat(runs[:-1], sizes)) // shard_size
    range_ids = (range_of(buckets, num_ranges) + shard_ids) % num_ranges
    order = np.argsort(range_ids, kind="stable")
    entries = entries.append_column(
        "split", pa.array(np.repeat(sizes > shard_size, sizes))
    ).take(order)
    entries = entries.append_column("id_bytes", pc.binary_length(entries["notice_id"]))

    bounds = run_bounds(range_ids[order])
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, entries[name])
        for name in entries.schema.names
    }
    ids = pc.binary_join(list_columns["notice_id"], "")
    return pa.record_batch(
        {
            "range": range_ids[order[bounds[:-1]]],
            "ids": [
                pa.compress(joined_ids.as_buffer(), "zstd", asbytes=True)
                for joined_ids in ids
            ],
            **{name: list_columns[name] for name in ("id_bytes", "bucket", *_FLAGS)},
        }
    )


def _find_shared_buckets(parcels: pa.Table) -> pa.Table:
    """Return the ``members`` of each bucket in a range that may yield a candidate pair."""
    columns = {
        name: pc.list_flatten(parcels[name]).to_numpy() for name in ("bucket", *_FLAGS)
    }
    order = np.argsort(columns["bucket"])
    runs = run_bounds(columns["bucket"][order])
    starts, sizes = runs[:-1], np.diff(runs)
    has_query, has_indexed, is_split = (
        np.logical_or.reduceat(columns[flag][order], starts) for flag in _FLAGS
    )
    is_candidate = is_split | (has_query & has_indexed & (sizes > 1))
    rows = order[np.repeat(is_candidate, sizes)]
    members = pa.StructArray.from_arrays(
        [
            _unpack_ids(parcels).take(rows),
            columns["seeks"][rows],
            columns["listed"][rows],
        ],
        ["notice_id", "seeks", "listed"],
    )
    return pa.table(
        {
            "split_bucket": pa.array(
                columns["bucket"][order[starts[is_candidate]]],
                mask=~is_split[is_candidate],
            ),
            "members": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(sizes[is_candidate])), members
            ),
        }
    )


def _unpack_ids(parcels: pa.Table) -> pa.Array:
    joined_ids = b"".join(
        pa.decompress(
            ids.as_buffer(), pc.sum(lengths.values).as_py(), "zstd", asbytes=True
        )
        for ids, lengths in zip(parcels["ids"], parcels["id_bytes"])
    )
    end_offsets = np.cumsum(
        pc.list_flatten(parcels["id_bytes"]).to_numpy(), dtype=np.int64
    )
    buffers = map(pa.py_buffer, (np.append(0, end_offsets), joined_ids))
    return pa.LargeStringArray.from_buffers(len(end_offsets), *buffers).cast(
        pa.string()
    )
