"""Exact top-k inner product search over an impact-ordered index of integer vectors.

The index is split into shards of bounded size. Within a shard, each segment lists the vectors whose
component in a given dimension rounds to the same impact. Queries process segments score-at-a-time
(Anh and Moffat, 2006), in descending order of contribution. A query terminates early only when
bounds on the unread segments and the quantization error rule out all but a few candidates, which
are then rescored exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertill.llm.characters import run_starts
from tendertill.runtime import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
IMPACT_LEVELS = 31

_INDEX_SCHEMA = (
    "shard int, vec_ids array<bigint>, vectors array<array<bigint>>, unit double, "
    "dimensions array<int>, impacts array<tinyint>, postings array<array<int>>"
)
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# Prune candidates after reading each of these fractions of a shard's postings.
_CHECKPOINTS = (0.25, 0.5, 0.625, 0.75, 0.875, 1.0)
# Once candidates drop to this fraction of a shard, rescoring is cheaper than reading more postings.
_RESCORE_FRACTION = 1 / 16


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each ``embedding`` component to ``floor(scale * x)``.

    Drops rows with a null id or embedding, or with a null, NaN or infinite component.
    """

    def is_finite(x: Column) -> Column:
        return F.abs(x) < math.inf

    valid = embeddings.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", is_finite)
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return valid.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def build_impact_index(
    vectors: DataFrame, shard_size: int = SHARD_VECTORS
) -> DataFrame:
    """Build a persistable index with one row per shard of about ``shard_size`` integer vectors.

    Duplicate rows are indexed once. Distinct vectors that share an id are all indexed.
    """
    sharded, _ = _assign_random_groups(vectors, shard_size, "shard")
    return materialize(
        sharded.groupBy("shard").applyInArrow(_index_shard, _INDEX_SCHEMA)
    )


def top_inner_products(
    index: DataFrame, queries: DataFrame, k: int, block_size: int = BLOCK_QUERIES
) -> DataFrame:
    """Return each query's top ``k`` as ``(query_id, rank, vec_id, score)``, excluding its own id.

    Ranks start at 1, with ties broken by the smaller id. Shorter vectors are zero-padded. Queries
    are deduplicated, distinct queries with the same id share one top ``k``, and scores are clamped
    to 64 bits. Each task searches one shard for one block of queries.
    """
    query_blocks, num_blocks = _assign_random_groups(queries, block_size, "block")
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_partitions = get_shuffle_partitions(index.sparkSession)

    def tile(df: DataFrame, col_name: str, count: int):
        replicated = df.withColumn(
            col_name, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        )
        # An explicit partition count stops AQE from coalescing these small but expensive tiles.
        return replicated.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    tiles = tile(index, "block", num_blocks).cogroup(
        tile(query_blocks, "shard", num_shards)
    )
    hits = tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k), _HITS_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ImpactShard:
    """A searchable in-memory shard, loaded from one row of the index."""

    def __init__(self, row: pa.Table):
        self.vec_ids = row["vec_ids"][0].values.to_numpy()
        self._vectors = _to_padded_matrix(row["vectors"][0].values)
        self._unit = row["unit"][0].as_py()
        self._dimensions = row["dimensions"][0].values.to_numpy()
        self._values = row["impacts"][0].values.to_numpy() * self._unit
        postings = row["postings"][0].values
        self._sizes = postings.value_lengths().to_numpy()
        positions = postings.flatten().to_numpy().astype(np.intp)
        self._postings = np.split(positions, np.cumsum(self._sizes))

    def best(
        self, query: np.ndarray, query_id: int, k: int
    ) -> Iterator[tuple[int, int]]:
        """Return this shard's top ``k`` ``(vec_id, score)`` pairs, excluding ``query_id``."""
        num_dims = self._vectors.shape[1]
        query = np.pad(query[:num_dims], (0, max(num_dims - len(query), 0)))
        candidates = self.possible_members(
            query.astype(float), self.vec_ids != query_id, k
        )
        may_overflow = (
            np.abs(query, dtype=float).sum() * self._unit * IMPACT_LEVELS >= 2**62
        )
        scores = self._vectors[candidates] @ query.astype(
            object if may_overflow else np.int64
        )
        # The shard is sorted by id, so a stable sort breaks ties by the smaller id.
        top_k = np.argsort(-scores, kind="stable")[:k]
        clamped = scores[top_k].clip(-(2**63), 2**63 - 1)
        return zip(self.vec_ids[candidates[top_k]].tolist(), clamped.tolist())

    def possible_members(
        self, query: np.ndarray, is_eligible: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the positions of eligible vectors that may be in the top ``k`` after pruning."""
        candidates = np.flatnonzero(is_eligible)
        gains = query[self._dimensions] * self._values
        unread = np.argsort(-np.abs(gains))[: np.count_nonzero(gains)]
        progress = np.cumsum(self._sizes[unread]) / max(self._sizes[unread].sum(), 1)
        max_error = np.abs(query).sum() * self._unit / 2
        partial_scores = np.zeros(len(self.vec_ids))

        for count in np.diff(
            np.searchsorted(progress, _CHECKPOINTS, "right"), prepend=0
        ):
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(partial_scores)):
                break
            if not count:
                continue
            segments, unread = unread[:count], unread[count:]
            positions = np.concatenate(
                [self._postings[segment] for segment in segments.tolist()]
            )
            weights = np.repeat(gains[segments], self._sizes[segments])
            partial_scores += np.bincount(positions, weights, len(partial_scores))

            # A vector has one posting per dimension, so each adds at most its largest unread gain.
            max_gains = np.zeros(len(query))
            np.maximum.at(max_gains, self._dimensions[unread], gains[unread])
            upper_bounds = partial_scores[candidates] + (
                max_gains.sum() + max_error
            ) * (1 + 1e-6)
            top_k = candidates[np.argpartition(-upper_bounds, k - 1)[:k]]
            candidates = candidates[
                upper_bounds >= (self._vectors[top_k] @ query).min()
            ]
        return candidates


def _assign_random_groups(
    df: DataFrame, group_size: int, group_col: str
) -> tuple[DataFrame, int]:
    """Return the distinct rows with a hash-based group id in ``group_col``, and the group count."""
    num_groups = max(math.ceil(df.count() / group_size), 1)
    group_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_groups)).cast("int")
    return (
        df.select("vec_id", "vector").distinct().withColumn(group_col, group_id),
        num_groups,
    )


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vec_ids = rows["vec_id"].combine_chunks()
    vectors = rows["vector"].combine_chunks()
    by_dimension = _to_padded_matrix(vectors).T.astype(float)
    unit = max(math.ceil(np.abs(by_dimension).max(initial=0) / IMPACT_LEVELS), 1)
    impacts = np.rint(by_dimension / unit).astype(np.int8)

    dimension, position = np.nonzero(impacts)
    impact = impacts[dimension, position]
    segment_key = dimension * (2 * IMPACT_LEVELS + 1) - impact
    order = np.argsort(segment_key, kind="stable")
    starts = run_starts(segment_key[order])
    postings = pa.ListArray.from_arrays(
        np.append(starts, len(order)).astype(np.int32), position[order].astype(np.int32)
    )

    def wrap_in_list(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.table(
        {
            "shard": rows["shard"][:1],
            "vec_ids": wrap_in_list(vec_ids),
            "vectors": wrap_in_list(vectors),
            "unit": [float(unit)],
            "dimensions": wrap_in_list(dimension[order[starts]].astype(np.int32)),
            "impacts": wrap_in_list(impact[order[starts]]),
            "postings": wrap_in_list(postings),
        }
    )


def _search_tile(shard_row: pa.Table, block: pa.Table, k: int) -> pa.Table:
    hits = []
    if len(shard_row) and len(block) and k > 0:
        shard = ImpactShard(shard_row)
        queries = _to_padded_matrix(block["vector"].combine_chunks())
        for query_id, query in zip(block["vec_id"].to_pylist(), queries):
            hits += [(query_id, *hit) for hit in shard.best(query, query_id, k)]
    columns = np.array(hits, np.int64).reshape(-1, 3).T
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
