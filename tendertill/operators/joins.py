"""Join helpers that limit broadcast size, handle key skew and avoid shuffling stored tables."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertill.runtime import materialize_with_metrics

MAX_BROADCAST_BYTES = 48 * 2**20

# Maximum size of the ``prefilter_by_key`` bitmap in 64-bit words, regardless of the key count.
BITMAP_WORDS = 2**19


def row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on each row's size in bytes. Assumes no nested columns."""
    byte_lengths = (
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    return sum(
        (F.coalesce(n, F.lit(0)) for n in byte_lengths),
        F.lit(16 * (len(df.columns) + 1)),
    )


def is_small(df: DataFrame, size: int | None = None) -> bool:
    """Return whether a flat DataFrame fits the broadcast limit, computing ``size`` if omitted."""
    if size is None:
        size = df.agg(F.sum(row_bytes(df))).first()[0] or 0
    return size <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Hint a broadcast join if the DataFrame ``is_small``, and a sort-merge join otherwise."""
    return F.broadcast(df) if is_small(df, size) else never_broadcast(df)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk and lets AQE split skewed partitions.

    Spark severely underestimates the size of exploded rows and long arrays, and would otherwise
    broadcast gigabytes of data based on that estimate.
    """
    return df.hint("merge")


def prepare_lookup_table(aggregates: DataFrame) -> DataFrame:
    """Prepare flat per-key aggregates to be joined back to rows with potentially skewed keys.

    AQE cannot split a skewed join that reads directly from an aggregation, so the aggregates are
    materialized. Their size is measured in the same pass, and they are broadcast only if small.
    """
    aggregates, metrics = materialize_with_metrics(
        aggregates, size=F.sum(row_bytes(aggregates))
    )
    return broadcast_if_small(aggregates, metrics["size"] or 0)


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on the join keys of two aliased DataFrames."""
    return reduce(
        and_,
        (
            F.col(f"{left_alias}.{k}").eqNullSafe(F.col(f"{right_alias}.{k}"))
            for k in keys
        ),
    )


def semi_join(
    stored_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``stored_df`` whose key is in ``keys_df``. Reads ``keys_df`` twice.

    When the key set is small, the stored table is filtered during the scan, without a shuffle.
    """
    keys_df = keys_df.select(*keys)
    lookup = (
        F.broadcast(keys_df)
        if is_small(keys_df)
        else never_broadcast(keys_df.distinct())
    )
    condition = null_safe_join_condition("stored", "wanted", keys)
    return stored_df.alias("stored").join(
        lookup.alias("wanted"), condition, "left_semi"
    )


def prefilter_by_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df`` without shuffling them, allowing false positives.

    Use this to prune wide rows before an exact join. The keys are broadcast as a bitmap of their
    hashes (a single-hash Bloom filter), whose false positive rate rises as it fills up.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * BITMAP_WORDS)).alias("_place")
    word_index = F.expr("_place div 64").alias("_word")
    bit_mask = F.expr("shiftleft(1L, int(_place % 64))")
    bitmap = (
        keys_df.select(bit_index)
        .groupBy(word_index)
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined = (
        rows.select("*", bit_index)
        .select("*", word_index)
        .join(F.broadcast(bitmap), "_word")
    )
    return joined.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).select(rows.columns)


def anti_join(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a materialized ``incoming_df`` whose key is not in ``stored_df``."""
    existing_keys = (
        semi_join(stored_df.select(*keys), incoming_df, keys).distinct().alias("held")
    )
    return incoming_df.alias("offered").join(
        existing_keys, null_safe_join_condition("offered", "held", keys), "left_anti"
    )
