"""Mix sources to target weights by systematic sampling.

Within a source, documents get consecutive intervals whose length is their expected copy count. The
intervals are shifted by one random offset, and a document is emitted once per integer in its
interval. Because documents are sorted by size, each source deviates from its target by less than
the size of its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertill.llm.corpus import (
    REPEATS_PER_TASK,
    WORD_PATTERN,
    deduplicate_by_key,
    text_hash,
    sanitized_text,
)
from tendertill.llm.ordering import running_totals
from tendertill.operators.joins import prepare_lookup_table, never_broadcast
from tendertill.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Offsets are multiples of 2^-16, so adding one to an integer copy count has no rounding error.
_OFFSET_STEPS = 2**16


@dataclass(frozen=True)
class MixSettings:
    """Target composition of a mix, measured in words.

    ``weights`` maps sources to weights; unlisted sources default to 0. A sequence is assigned
    round-robin to the sources in code-point order, nulls last. The total word budget is
    ``total_share`` times the corpus size. Each source is capped at ``max_repeats`` times its own
    size, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``(doc_id, source, text_hash, size, source_size, target, copies)`` per input row.

    A null source is treated as its own source. A null text has size 0, and a source of size 0 gets
    no copies. Duplicate rows are sampled individually. The result does not depend on row order or
    partitioning, and no text is shuffled.
    """
    size = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(
        docs.select("doc_id", "source", text_hash().alias("text_hash"), size)
    )
    tiebreaker = F.xxhash64(F.lit(settings.seed), "doc_id", "text_hash")
    ranked = running_totals(
        doc_sizes, [_source_order(), "size", tiebreaker], rank=F.lit(1)
    )
    sources = _source_targets(doc_sizes, settings).withColumnRenamed("source", "name")

    # The expected copy count is constant within a source, so the prefix sum reduces to a product.
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    doc_index = F.col("rank") - F.col("first_rank")
    offset = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "source"), _OFFSET_STEPS)
        / _OFFSET_STEPS
    )
    copies = F.floor(offset + rate * (doc_index + 1)) - F.floor(
        offset + rate * doc_index
    )
    return ranked.join(
        prepare_lookup_table(sources), F.col("source").eqNullSafe(F.col("name"))
    ).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        F.least(copies, F.lit(settings.max_repeats)).cast("int").alias("copies"),
    )


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Replicate each row of ``docs`` according to its copy count from ``plan_mix``.

    Rows with the same id, source and text are duplicates; an arbitrary one is used for all copies.
    """
    sampled = plan_mix(docs, settings).filter("copies > 0")
    by_key = sampled.groupBy(F.struct("doc_id", "source", "text_hash").alias("key"))
    copy_counts, metrics = materialize_with_metrics(
        by_key.agg(F.sum("copies").alias("copies")), most=F.max("copies")
    )
    unique_docs = deduplicate_by_key(
        docs, F.struct("doc_id", "source", text_hash().alias("text_hash"))
    )
    joined = copy_counts.join(never_broadcast(unique_docs), "key")
    if (metrics["most"] or 0) > REPEATS_PER_TASK:
        joined = _split_large_copy_counts(joined)
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _split_large_copy_counts(df: DataFrame) -> DataFrame:
    """Split large ``copies`` values into chunks and repartition them to avoid task skew."""
    copies = F.col("copies")
    chunk_offset = F.explode(F.sequence(F.lit(0), copies - 1, F.lit(REPEATS_PER_TASK)))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunks = df.withColumn("done", chunk_offset).repartition(
        num_partitions, "key", "done"
    )
    return chunks.withColumn(
        "copies", F.least(copies - F.col("done"), F.lit(REPEATS_PER_TASK))
    )


def _source_targets(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``(source, source_size, first_rank, target)``. Supports any number of sources."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    ranked = running_totals(
        totals, [_source_order()], turn=F.lit(1), first_rank=F.col("rows")
    )
    sources = materialize(ranked.withColumn("weight", _source_weight(settings.weights)))

    cap = F.col("source_size") * settings.max_repeats
    words_per_weight = _solve_words_per_weight(sources, cap, settings.total_share)
    target = F.least(cap.cast("double"), F.col("weight") * words_per_weight)
    return sources.select("source", "source_size", "first_rank", target.alias("target"))


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, total_share: float
) -> float:
    """Solve for words per unit weight by water-filling, redistributing capped sources' excess."""
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= F.col("weight") * scale
        corpus_size, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,15)"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return scale
        scale = max(
            scale, (total_share * corpus_size - capped_words) / float(uncapped_weight)
        )
        prev_num_capped = num_capped


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        source = F.col("source")
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    weight_index = (F.col("turn") % len(weights)).cast("int")
    return F.get(F.lit([float(weight) for weight in weights]), weight_index)


def _source_order() -> Column:
    return F.col("source").asc_nulls_last()
