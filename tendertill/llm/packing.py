"""Pack documents into training sequences of several context lengths, in balanced steps.

Implements hierarchical balance packing (Yao et al., 2025). Each document is assigned to the
shortest tier it fits in. Tiers are packed from longest to shortest, and remaining capacity is
filled with documents from shorter tiers. Sequences with similar attention cost are then grouped
into a step, one per replica, so that the replicas finish at the same time.

Tokenized documents are hash-partitioned into pools of bounded size, and each pool is packed in one
task. This takes a single shuffle of the tokens, which also randomizes the corpus order.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertill.llm.corpus import REPEATS_PER_TASK, sanitized_text
from tendertill.llm.tokens import Encoder, Vocabulary
from tendertill.runtime import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

TIERS = (1024, 2048, 4096)
REPLICAS = 8
POOL_BYTES = 8 * 2**20

_SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, repeat bigint, ids binary"
)
_PACKED_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, tier bigint, step_id bigint, ids binary"
)
# Sequence and step ids store the pool number in their high bits, shifted left by this amount.
_POOL_SHIFT = 32


class Segment(NamedTuple):
    """A slice of ``length`` token ids from a pool row, starting at offset ``skipped``."""

    length: int
    row: int
    skipped: int = 0


class TrainingStep(NamedTuple):
    """Sequences of one tier that the replicas process in parallel."""

    tier: int
    sequences: list[list[Segment]]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    tiers: Sequence[int] = TIERS,
    replicas: int = REPLICAS,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack ``docs`` and return one row per segment, with every token in exactly one segment.

    A segment covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``,
    stored in ``ids`` as little-endian uint32. It is placed at ``offset`` in ``sequence_id``, which
    has context length ``tier`` and is one of the ``replicas`` sequences of ``step_id``. Per
    ``pool_bytes`` of text, at most one sequence needs padding and at most one step is incomplete.

    A null or empty text yields only the end token. Rows with a null or duplicate ``doc_id`` are
    packed once each, like any other. Other columns are dropped. The output is deterministic for
    the same input.
    """
    tiers = sorted(set(tiers))
    if not tiers or min(*tiers, replicas, pool_bytes) < 1:
        raise ValueError("Tiers, replicas and the pool size must be positive.")
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    corpus_bytes, max_rows_per_id = _measure_corpus(texts)
    num_pools = math.ceil(corpus_bytes / pool_bytes)

    # Python workers reuse broadcast values across tasks, so this caches one encoder per worker.
    id_type = vocabulary.id_type()
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not worker_cache.value:
            worker_cache.value["encoder"] = Encoder(vocabulary)
        return _tokenize_and_split(
            batches, worker_cache.value["encoder"], tiers[-1], id_type
        )

    # Salt to avoid skew: all tasks number duplicates the same way, so each would otherwise send a
    # copy of a hot row to the same pool.
    salt = [F.spark_partition_id()] if max_rows_per_id > REPEATS_PER_TASK else []
    segments = texts.mapInArrow(tokenize, _SEGMENT_SCHEMA).withColumn(
        "draw", F.xxhash64("*", *salt)
    )
    return (
        segments.withColumn("pool", F.pmod("draw", F.lit(num_pools)).cast("int"))
        .repartitionById(
            min(num_pools, get_shuffle_partitions(docs.sparkSession)), "pool"
        )
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, tiers, replicas, id_type), _PACKED_SCHEMA
        )
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    grouped = segments.groupBy("sequence_id", "tier", "step_id").agg(
        sorted_segments.alias("parts")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    columns = {
        "doc_ids": F.col("parts.doc_id"),
        "lengths": F.col("parts.length"),
        "ids": token_ids,
    }
    return grouped.withColumns(columns).drop("parts")


def plan_steps(
    lengths: Sequence[int], tiers: Sequence[int], replicas: int
) -> Iterator[TrainingStep]:
    """Pack rows of the given lengths into training steps.

    ``tiers`` must be ascending, and no length may exceed the last tier. Longer tiers emit only
    complete steps of full sequences and pass leftover segments to the tier below, so only the
    final sequence packed in the shortest tier can be partially filled.
    """
    pending = _PendingSegments(lengths)
    for tier, tier_below in reversed(list(zip(tiers, [0, *tiers]))):
        sequences = []
        while pending.longest() > tier_below and (
            pending.tokens >= replicas * tier or not tier_below
        ):
            for _ in range(min(replicas, math.ceil(pending.tokens / tier))):
                sequence = pending.take_whole(tier, longer_than=tier_below)
                sequence += pending.take_whole(
                    tier - _count_tokens(sequence), longer_than=0
                )
                sequences.append(
                    sequence + pending.take_cut(tier - _count_tokens(sequence))
                )
        sequences.sort(
            key=lambda sequence: sum(segment.length**2 for segment in sequence)
        )
        for start in range(0, len(sequences), replicas):
            yield TrainingStep(tier, sequences[start : start + replicas])


class _PendingSegments:
    """The segments of a pool that have not been packed yet, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self.tokens = 0
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Segment]] = {}
        for row, length in enumerate(lengths):
            self._put(Segment(length, row))

    def longest(self) -> int:
        return self._lengths[-1] if self._lengths else 0

    def take_whole(self, capacity: int, longer_than: int) -> list[Segment]:
        """Pop whole segments up to ``capacity``, longest first, preferring an exact-fit pair."""
        selected = []
        while True:
            low = bisect_right(self._lengths, longer_than)
            high = bisect_right(self._lengths, capacity)
            candidates = self._lengths[low:high]
            if not candidates:
                return selected
            exact_fits = (
                n for n in reversed(candidates) if self._has_partner(n, capacity - n)
            )
            selected.append(self._pop(next(exact_fits, candidates[-1])))
            capacity -= selected[-1].length

    def take_cut(self, capacity: int) -> list[Segment]:
        """Split the shortest segment at ``capacity``, return its head and requeue its tail.

        Assumes that every pending segment is longer than ``capacity``.
        """
        if not capacity or not self._lengths:
            return []
        length, row, row_offset = self._pop(self._lengths[0])
        self._put(Segment(length - capacity, row, row_offset + capacity))
        return [Segment(capacity, row, row_offset)]

    def _has_partner(self, length: int, remaining: int) -> bool:
        return not remaining or len(self._pieces.get(remaining, ())) > (
            remaining == length
        )

    def _put(self, segment: Segment) -> None:
        if segment.length not in self._pieces:
            self._lengths.insert(
                bisect_left(self._lengths, segment.length), segment.length
            )
        self._pieces.setdefault(segment.length, []).append(segment)
        self.tokens += segment.length

    def _pop(self, length: int) -> Segment:
        segment = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length], self._lengths[bisect_left(self._lengths, length)]
        self.tokens -= length
        return segment


def _count_tokens(sequence: list[Segment]) -> int:
    return sum(segment.length for segment in sequence)


def _measure_corpus(texts: DataFrame) -> tuple[int, int]:
    """Return the corpus size in bytes and the maximum row count per id, both at least 1.

    The size includes one extra byte per text for its end token.
    """
    size = F.sum(F.octet_length("text") + 1).alias("bytes")
    by_id = texts.groupBy("doc_id").agg(size, F.count("*").alias("rows"))
    corpus_bytes, max_rows_per_id = by_id.agg(F.sum("bytes"), F.max("rows")).first()
    return corpus_bytes or 1, max_rows_per_id or 1


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    max_length: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into segments of at most ``max_length`` tokens.

    Duplicate rows within a task are numbered so that hashing spreads them across pools.
    """
    occurrences = Counter()
    int_fields = [
        (name, pa.int64()) for name in ("doc_id", "start", "doc_tokens", "repeat")
    ]
    segment_type = pa.struct([*int_fields, ("ids", pa.binary())])
    for batch in batches:
        segments = []
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            row_key = doc_id, crc32(token_ids)
            occurrences[row_key] += 1
            for start in range(0, len(token_ids), max_length):
                chunk = token_ids[start : start + max_length].astype(id_type).tobytes()
                segments.append(
                    (doc_id, start, len(token_ids), occurrences[row_key], chunk)
                )
        yield pa.RecordBatch.from_struct_array(pa.array(segments, segment_type))
    # The worker outlives the task, and Arrow would otherwise retain its peak memory while idle.
    pa.default_memory_pool().release_unused()


def _pack_pool(
    pool: pa.Table, tiers: Sequence[int], replicas: int, id_type: np.dtype
) -> pa.Table:
    pool = pool.sort_by("draw")
    token_ids = [np.frombuffer(chunk, id_type) for chunk in pool["ids"].to_pylist()]
    first_id = pool["pool"][0].as_py() << _POOL_SHIFT

    placements, chunks, sequence_id = [], [], first_id
    for step_id, step in enumerate(
        plan_steps([*map(len, token_ids)], tiers, replicas), first_id
    ):
        for sequence in step.sequences:
            offset = 0
            for length, row, row_offset in sequence:
                placements.append(
                    (row, row_offset, length, sequence_id, offset, step.tier, step_id)
                )
                chunks.append(
                    token_ids[row][row_offset : row_offset + length]
                    .astype("<u4")
                    .tobytes()
                )
                offset += length
            sequence_id += 1

    rows, row_offsets, lengths, sequence_ids, offsets, tier_sizes, step_ids = np.array(
        placements
    ).T
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(rows),
            "start": pool["start"].to_numpy()[rows] + row_offsets,
            "length": lengths,
            "doc_tokens": pool["doc_tokens"].take(rows),
            "sequence_id": sequence_ids,
            "offset": offsets,
            "tier": tier_sizes,
            "step_id": step_ids,
            "ids": pa.array(chunks, pa.binary()),
        }
    )
