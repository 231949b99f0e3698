"""Generate candidate pairs from shared buckets without enumerating the pairs in each bucket.

A plain self-join on the bucket emits n * n rows for a cluster of n near-duplicate notices, once for
each bucket they share. Instead, notices are numbered so that near-duplicates are adjacent, and
every 256 of them form a *block*. A bucket is then a few ``(block, mask)`` rows with one bit per
member, and a notice's candidates are the bitwise OR of its buckets' masks. Candidates can be
emitted without duplicates, or compared with the notice one block at a time.

The input is *entries* ``(notice_id, bucket, seeks, listed)``: each query notice (``seeks``) is
paired with every other notice indexed (``listed``) in the same bucket. If entries have a
``weight``, a query matches a block only if the weights of the buckets linking them sum to at least
1. If they have the notice's ``set_size``, a length filter prunes comparisons with members that are
too small or too large to be similar.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendertill.functions.sketches import Shingler
from tendertill.operators.joins import (
    prefilter_by_key,
    prepare_lookup_table,
    never_broadcast,
)
from tendertill.runtime import (
    materialize,
    register_module_by_value,
    repartition_by_keys,
)

register_module_by_value(__name__)

# The queries of each bucket and of each block are split into shards of this size, so that a skewed
# bucket is spread over many tasks.
QUERIES_PER_SHARD = 2048

# A mask is an array of this many 64-bit words.
_MASK_WORDS = 4
_BLOCK_SIZE = 64 * _MASK_WORDS

# A tile is the unit of pairwise work, bounded on both sides: one block and one shard of its queries.
_TILE_KEYS = ["block", "share"]

_ENTRY_FIELDS = ("bucket", "seeks", "listed", "weight")


def build_bucket_entries(sketches: DataFrame) -> DataFrame:
    """Explode each notice's ``buckets`` array into entries."""
    return sketches.select(
        "notice_id", F.explode("buckets").alias("bucket"), *build_role_columns()
    )


def build_index_entries(
    memberships: DataFrame, seeks: bool = True, listed: bool = True
) -> DataFrame:
    """Build entries from ``(notice_id, band, bucket_key)`` rows, such as those of a stored index."""
    bucket = F.xxhash64("band", "bucket_key").alias("bucket")
    return memberships.select("notice_id", bucket, *build_role_columns(seeks, listed))


def build_role_columns(seeks: bool = True, listed: bool = True) -> list[Column]:
    """Return the literal ``seeks`` and ``listed`` flag columns of an entry."""
    return [F.lit(seeks).alias("seeks"), F.lit(listed).alias("listed")]


def group_entries_by_notice(entries: DataFrame, cap: int | None = None) -> DataFrame:
    """Collect each notice's ``entries`` with their bucket sizes, largest bucket first.

    Buckets that yield no candidate pair or have more than ``cap`` notices are dropped. The input
    is read twice.
    """
    candidate_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            (F.bool_or("seeks") & F.bool_or("listed")).alias("meets"),
        )
        .filter(F.col("meets") & (F.col("size") > 1) & _is_within_size_cap(cap))
        .drop("meets")
    )
    entry = F.struct(
        "size", *(name for name in _ENTRY_FIELDS if name in entries.columns)
    )
    return (
        entries.join(prepare_lookup_table(candidate_buckets), "bucket")
        .groupBy(*_get_notice_columns(entries))
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("entries"))
    )


def group_entries_with_slots(entries: DataFrame, cap: int | None = None) -> DataFrame:
    """Apply ``group_entries_by_notice`` and assign each notice a unique ``slot`` number."""
    notices = group_entries_by_notice(entries, cap)

    # Co-locate notices with the same largest bucket, salted to spread it over tasks. Slots depend
    # on the partitioning, so materialize immediately to keep them stable.
    largest_bucket = F.col("entries")[0]
    partition_keys = [
        largest_bucket["bucket"],
        _bucket_salt(largest_bucket["size"], "notice_id"),
    ]
    ordered = notices.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, *_get_notice_columns(entries)
    )
    return materialize(ordered.withColumn("slot", F.monotonically_increasing_id()))


def find_candidate_pairs(
    packed: DataFrame, probes: DataFrame | None = None
) -> DataFrame:
    """Return ``(notice_id, candidate_id)`` pairs for all queries, or only those in ``probes``."""
    queries = _assign_queries_to_tiles(
        packed, _filter_by_probes(packed, probes), "notice_id"
    )
    members = (
        _assign_members_to_tiles(queries)
        .join(never_broadcast(packed), "slot")
        .select(*_TILE_KEYS, "place", F.col("notice_id").alias("candidate_id"))
    )
    return (
        repartition_by_keys(queries, *_TILE_KEYS)
        .join(never_broadcast(members), _TILE_KEYS)
        .filter(_is_mask_bit_set() & (F.col("notice_id") != F.col("candidate_id")))
        .select("notice_id", "candidate_id")
    )


def find_similar_pairs(
    packed: DataFrame,
    sets: DataFrame,
    threshold: float,
    both_ways: bool = False,
    shingler: Shingler | None = None,
) -> DataFrame:
    """Return the candidate pairs whose exact ``jaccard`` similarity is at least ``threshold``.

    The structs ``seeker`` (the query) and ``member`` hold each side's id and any extra columns from
    ``sets``. Unless ``both_ways`` is set, a pair of two query notices is returned once, with the
    larger as the query.

    With a ``shingler``, notices may supply their cleaned ``text`` instead of ``shingles``. Text is
    under half the size in a shuffle, and is shingled in the task that compares it.
    """
    length_filter = (
        _passes_length_filter(threshold, both_ways)
        if "set_size" in packed.columns
        else None
    )
    queries = _assign_queries_to_tiles(packed, packed, "slot", length_filter)
    tiles = _with_sets(
        queries, packed, sets, ("shingles", "text") if shingler else ("shingles",)
    )
    notice_type = tiles.schema["notice"].dataType
    schema = (
        StructType()
        .add("seeker", notice_type)
        .add("member", notice_type)
        .add("jaccard", "double")
    )

    def score_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_similarities(
            _add_missing_shingles(tile, shingler) if shingler else tile,
            threshold,
            both_ways,
        )

    return (
        repartition_by_keys(tiles, *_TILE_KEYS, source=queries)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(score_tile, schema)
    )


def _with_sets(
    seekers: DataFrame,
    packed: DataFrame,
    sets: DataFrame,
    content: Sequence[str] = ("shingles",),
) -> DataFrame:
    """Return one row per tile and notice, with a ``mask`` for queries and a ``place`` for members.

    The shingle sets dominate the data size, so they are joined last and prefiltered to the notices
    that appear in a tile.
    """
    tile_rows = seekers.join(
        never_broadcast(_assign_members_to_tiles(seekers)),
        [*_TILE_KEYS, "slot"],
        "full",
    )
    ids = packed.select("slot", "notice_id", _is_query_notice().alias("seeks"))
    slots = (
        seekers.select("slot")
        .union(_assign_members_to_tiles(seekers).select("slot"))
        .distinct()
    )
    sets = prefilter_by_key(
        sets, ids.join(never_broadcast(slots), "slot", "left_semi"), "notice_id"
    )
    notice = F.struct(*sets.drop(*content).columns, "seeks").alias("notice")
    return (
        tile_rows.join(never_broadcast(ids), "slot")
        .join(never_broadcast(sets), "notice_id")
        .select(
            *_TILE_KEYS,
            "mask",
            "place",
            notice,
            *(c for c in content if c in sets.columns),
        )
    )


def _build_candidate_masks(
    packed: DataFrame, seekers: DataFrame, id_column: str, length_filter: Column | None
) -> DataFrame:
    """Build the candidate ``mask`` per query and block, skipping blocks with only a self-match.

    A bucket links a query to a block only if the ``_size_range_aggregates`` of its members in that
    block pass ``length_filter``.
    """
    size_aggregates = [] if length_filter is None else _size_range_aggregates()
    slot_block = F.expr(f"slot div {_BLOCK_SIZE}")
    slot_mask = [
        F.expr(
            f"if(slot % {_BLOCK_SIZE} div 64 = {word}, shiftleft(1L, int(slot % 64)), 0L)"
        )
        for word in range(_MASK_WORDS)
    ]
    bucket_blocks = (
        packed.withColumn("is_seeker", _is_query_notice())
        .select("*", F.inline("entries"))
        .filter("listed")
        .groupBy("bucket", "size", slot_block.alias("block"))
        .agg(F.array(*map(F.bit_or, slot_mask)).alias("members"), *size_aggregates)
        .withColumn(
            "slice", F.explode(F.sequence(F.lit(0), _salt_count(F.col("size")) - 1))
        )
        .drop("size")
    )
    matches = (
        seekers.select("*", F.inline("entries"))
        .filter("seeks")
        .withColumn("slice", _bucket_salt(F.col("size"), id_column))
        .join(never_broadcast(bucket_blocks), ["bucket", "slice"])
        .filter(
            (F.col("block") != slot_block) | (F.col("members") != F.array(*slot_mask))
        )
        .filter(F.lit(True) if length_filter is None else length_filter)
    )
    weight = F.sum("weight") if "weight" in matches.columns else F.lit(1)
    return (
        matches.groupBy(id_column, "block")
        .agg(_bitwise_or_masks(F.col("members")).alias("mask"), weight.alias("weight"))
        .filter(F.col("weight") >= 1)
        .drop("weight")
    )


def _size_range_aggregates() -> list[Column]:
    """Return aggregates for the members' min and max set size, and whether all are queries."""
    return [
        F.min("set_size").alias("smallest"),
        F.max("set_size").alias("largest"),
        F.bool_and("is_seeker").alias("all_seek"),
    ]


def _passes_length_filter(threshold: float, both_ways: bool) -> Column:
    """Check whether ``_size_range_aggregates`` allow a similar member that this query must report.

    The Jaccard similarity of two sets is bounded above by the ratio of their sizes.
    """
    query_size, min_size, max_size = map(F.col, ("set_size", "smallest", "largest"))
    in_size_range = (max_size / query_size >= threshold) & (
        query_size / min_size >= threshold
    )
    return (
        in_size_range
        if both_ways
        else in_size_range & ((min_size <= query_size) | ~F.col("all_seek"))
    )


def _assign_queries_to_tiles(
    packed: DataFrame,
    seekers: DataFrame,
    id_column: str,
    length_filter: Column | None = None,
) -> DataFrame:
    """Build each query's ``mask`` per matching block, and split each block's queries into shards."""
    masks = _build_candidate_masks(packed, seekers, id_column, length_filter)
    by_block = masks.hint("rebalance", "block").sortWithinPartitions("block")
    shard = F.expr(f"monotonically_increasing_id() div {QUERIES_PER_SHARD}")
    return materialize(by_block.withColumn("share", shard))


def _assign_members_to_tiles(seekers: DataFrame) -> DataFrame:
    """Return the ``slot`` and block offset (``place``) of every candidate member in each tile."""
    return (
        seekers.groupBy(*_TILE_KEYS)
        .agg(_bitwise_or_masks(F.col("mask")).alias("mask"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_SIZE - 1))))
        .filter(_is_mask_bit_set())
        .select(
            *_TILE_KEYS,
            "place",
            (F.col("block") * _BLOCK_SIZE + F.col("place")).alias("slot"),
        )
    )


def _get_notice_columns(entries: DataFrame) -> list[str]:
    """Return the notice-level columns of ``entries``, in the order used to sort near-duplicates."""
    return [name for name in ("set_size", "notice_id") if name in entries.columns]


def _is_query_notice() -> Column:
    return F.array_contains("entries.seeks", True)


def _filter_by_probes(packed: DataFrame, probes: DataFrame | None) -> DataFrame:
    return (
        packed
        if probes is None
        else packed.join(probes.distinct(), "notice_id", "left_semi")
    )


def _is_within_size_cap(cap: int | None) -> Column:
    return F.lit(True) if cap is None else F.col("size") <= cap


def _salt_count(bucket_size: Column) -> Column:
    return F.ceil(bucket_size / QUERIES_PER_SHARD)


def _bucket_salt(bucket_size: Column, id_column: str) -> Column:
    """Return a salt that splits a bucket of the given size into shards."""
    return F.pmod(F.xxhash64(id_column), _salt_count(bucket_size))


def _get_mask_words(mask: Column) -> list[Column]:
    return [mask[word] for word in range(_MASK_WORDS)]


def _bitwise_or_masks(mask: Column) -> Column:
    """Aggregate masks with a bitwise OR."""
    return F.array(*map(F.bit_or, _get_mask_words(mask)))


def _is_mask_bit_set() -> Column:
    return F.expr("getbit(mask[shiftright(place, 6)], place & 63) = 1")


def _add_missing_shingles(tile: pa.Table, shingler: Shingler) -> pa.Table:
    """Compute ``shingles`` for the notices in a tile that only have ``text``."""
    sets = shingler(tile["text"].combine_chunks().fill_null(""))
    if "shingles" in tile.column_names:
        existing = tile["shingles"]
        tile = tile.drop_columns("shingles")
        sets = pc.coalesce(existing, sets.cast(existing.type))
    return tile.append_column("shingles", sets)


def _compute_tile_similarities(
    tile: pa.Table, threshold: float, both_ways: bool
) -> pa.Table:
    """Return a tile's candidate pairs with an exact Jaccard similarity of at least ``threshold``."""
    notices, sets = (tile[name].combine_chunks() for name in ("notice", "shingles"))
    encoded = sets.flatten().dictionary_encode()
    sizes = sets.value_lengths().to_numpy()
    codes = pa.ListArray.from_arrays(sets.offsets, encoded.indices).to_numpy(
        zero_copy_only=False
    )
    in_member_set = np.zeros(len(encoded.dictionary), np.int32)

    matches = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    for member, queries in _meetings(tile, both_ways):
        in_member_set[codes[member]] = 1
        hits = in_member_set.take(np.concatenate(codes[queries]))
        in_member_set[codes[member]] = 0
        overlap = np.add.reduceat(
            hits, np.cumsum(sizes[queries]) - sizes[queries], dtype=np.int32
        )
        jaccard = overlap / (sizes[queries] + sizes[member] - overlap)
        similar = np.flatnonzero(jaccard >= threshold)
        matches.append(
            (queries[similar], np.full(len(similar), member), jaccard[similar])
        )

    query_rows, member_rows, scores = map(np.concatenate, zip(*matches))
    columns = [notices.take(query_rows), notices.take(member_rows), scores]
    return pa.table(columns, names=["seeker", "member", "jaccard"])


def _meetings(tile: pa.Table, both_ways: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member's row index and the row indices of the queries to compare it with."""
    notices, masks = (tile[name].combine_chunks() for name in ("notice", "mask"))
    queries = np.flatnonzero(masks.is_valid())
    members = np.flatnonzero(tile["place"].is_valid())
    bits = np.unpackbits(masks.flatten().to_numpy().view(np.uint8), bitorder="little")

    id_rank = (
        pc.rank(notices.field("notice_id"), tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
    )
    rank = (
        pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64) * len(tile)
        + id_rank
    )
    skip_smaller_queries = np.asarray(notices.field("seeks")) & (not both_ways)
    for member, offset in zip(members, tile["place"].drop_null().to_numpy()):
        candidates = queries[bits[offset::_BLOCK_SIZE] > 0]
        rank_diff = rank[candidates] - rank[member]
        candidates = candidates[
            rank_diff > 0 if skip_smaller_queries[member] else rank_diff != 0
        ]
        if len(candidates):
            yield member, candidates
