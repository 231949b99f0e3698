"""Shard a corpus along a Hilbert curve to enable file skipping on any of several columns.

The curve preserves locality in every dimension, so a contiguous range has a compact bounding box.
Exact boundaries are computed from a few bytes per row; the documents themselves are shuffled once.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertill.llm.arrays import find_floor_entry
from tendertill.llm.corpus import REPEATS_PER_TASK, row_struct
from tendertill.llm.ordering import Histogram, scale_exact
from tendertill.runtime import (
    materialize,
    run_concurrently,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

# Per-row size in addition to the text: the 64-bit id.
ROW_OVERHEAD_BYTES = 8

# Each task sorts one range of the curve. Ranges are balanced by bytes, with this minimum size.
_MIN_RANGE_BYTES = 2**20
_MAX_RANGES = 2**17


def row_size() -> Column:
    """Return the row size in bytes, used to balance shards."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    balance: Literal["bytes", "rows"] = "bytes",
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, a contiguous zero-based position in the shard.

    Each dimension, of any orderable type, is split into ``2^bits`` quantile bins, with nulls in the
    first. When balanced by ``rows``, shards differ by at most one row; by ``bytes``, each is within
    one document and its duplicates of the mean. Rows in a grid cell are sorted by text hash and id
    hash, so identical texts are adjacent. With too few rows, some shards are empty. If any row has
    more than ``REPEATS_PER_TASK`` duplicates, the duplicates of any row may be split across shards
    in arbitrary order.
    """
    if (
        shards < 1
        or balance not in ("bytes", "rows")
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            "Give a shard count, balance by bytes or rows, and 1 to 63 bits in all."
        )
    spark = docs.sparkSession
    bins = run_concurrently(
        spark,
        *(lambda name=name: _quantile_bin(docs, name, bits) for name in dimensions),
    )
    key = F.struct(
        _curve_index(bins, bits).alias("curve_index"),
        F.xxhash64("text").alias("by_text"),
        F.xxhash64("doc_id").alias("by_id"),
    )
    row = row_struct(docs, "curve_index", "shard", "slot")
    keyed = docs.select(row, key.alias("key"), row_size().alias("size"))
    key = F.col("key")

    histogram = Histogram(keyed, key, rows=F.lit(1), bytes=F.col("size"))
    if histogram.peaks["rows"] > REPEATS_PER_TASK:
        # Duplicates differ only by position; materialize it so that both passes see the same value.
        unique_key = key.withField("by_place", F.monotonically_increasing_id())
        keyed = materialize(keyed.withColumn("key", unique_key))
        histogram = Histogram(keyed, key, rows=F.lit(1), bytes=F.col("size"))
    partitions_by_size = histogram.totals["bytes"] // _MIN_RANGE_BYTES + 1
    num_partitions = min(partitions_by_size, get_shuffle_partitions(spark), _MAX_RANGES)
    key_range = find_floor_entry(histogram.cuts("bytes", num_partitions), key)
    bucketed = keyed.withColumns(
        {"stretch": key_range["part"], "first": key_range["rows_before"]}
    )
    offset = F.row_number().over(Window.partitionBy("stretch").orderBy("key")) - 1
    ranked = bucketed.repartitionById(num_partitions, "stretch").withColumn(
        "rank", F.col("first") + offset
    )

    rank = F.col("rank")
    if balance == "rows":
        shard = scale_exact(rank, shards, histogram.totals["rows"])
        first_rank = scale_exact(shard, histogram.totals["rows"], shards, round_up=True)
    else:
        boundary = find_floor_entry(histogram.cuts("bytes", shards), key)
        shard = boundary["part"]
        first_rank = boundary["rows_before"]
    sharded = ranked.withColumns(
        {"shard": shard.cast("int"), "slot": rank - first_rank}
    )
    return sharded.select("row.*", "key.curve_index", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard and sorted by slot, without a shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return shard pruning stats: ``rows``, ``bytes``, and ``min_`` and ``max_`` per dimension."""
    aggs = {"min": F.min, "max": F.max}
    bounds = (
        agg(name).alias(f"{stat}_{name}")
        for name in dimensions
        for stat, agg in aggs.items()
    )
    sizes = F.count("*").alias("rows"), F.sum(row_size()).alias("bytes")
    return sharded.groupBy("shard").agg(*sizes, *bounds)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``points`` on a grid of side ``2^bits``.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004): undo each
    level's reflections and swaps, interleave the axes' bits, and decode the result as a Gray code.
    """
    axes = points.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    index = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantile_bin(docs: DataFrame, dimension: str, bits: int) -> Column:
    """Return the quantile bin index of each row's value."""
    value = F.col(dimension)
    splits = Histogram(docs.filter(value.isNotNull()), value, rows=F.lit(1)).cuts(
        "rows", 2**bits
    )
    return F.when(value.isNotNull(), find_floor_entry(splits, value)["part"]).otherwise(
        0
    )


def _curve_index(bins: Sequence[Column], bits: int) -> Column:
    @F.arrow_udf("bigint")
    def hilbert_index_udf(points: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(points.flatten().to_numpy().reshape(len(points), -1), bits)
        )

    return hilbert_index_udf(F.array(*bins))
