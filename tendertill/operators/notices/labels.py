"""Join labelled pairs to their notices, score them, and check the labels for consistency."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertill.functions import sketches
from tendertill.operators.components import (
    connected_components,
    with_component_sizes,
    with_components,
)
from tendertill.operators.joins import never_broadcast
from tendertill.operators.notices import corpus
from tendertill.operators.statistics import Distribution
from tendertill.runtime import materialize
from tendertill.schemas import PAIR_KEY

SAME = "same"
DIFFERENT = "different"

# Maps each similarity measure to its shingle length.
MEASURES = {"jaccard_3": 3, "jaccard_5": 5}


def normalized_label() -> Column:
    """Lowercase the label. Whitespace is not trimmed, so padded labels remain distinct."""
    return F.lower("label").alias("label")


def is_same() -> Column:
    """Return whether the pair is labelled as the same tender; never null."""
    return normalized_label().eqNullSafe(SAME)


def filter_labelled_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the pairs labelled 'same' or 'different'."""
    return pairs.withColumn("label", normalized_label()).filter(
        F.col("label").isin(SAME, DIFFERENT)
    )


def is_test(test_start_date: date) -> Column:
    """Return whether the pair's label date puts it in the held-out test set; false if undated."""
    return F.coalesce(
        F.col("adjudicated_on") >= F.lit(test_start_date), F.lit(False)
    ).alias("is_test")


def flag_known_pairs(pairs: DataFrame, notices: DataFrame) -> DataFrame:
    """Add a ``known`` flag that is true when both of a pair's ids exist in ``notices``."""
    joined = with_pair_features(pairs, notices.select("notice_id"), "left")
    return joined.select(
        *pairs.columns, (F.isnotnull("a") & F.isnotnull("b")).alias("known")
    )


def paired_notices(notices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep only the notices referenced by a pair, to avoid processing any other text."""
    notice_ids = pairs.select(
        F.explode(F.array(*PAIR_KEY)).alias("notice_id")
    ).distinct()
    return notices.join(notice_ids, "notice_id", "left_semi")


def with_pair_features(
    pairs: DataFrame, features: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each side's features to the pair as structs ``a`` and ``b``. Reads ``features`` twice."""
    for side, id_column in zip("ab", PAIR_KEY):
        lookup = features.select(
            F.col("notice_id").alias(id_column), F.struct("*").alias(side)
        )
        pairs = pairs.join(never_broadcast(lookup), id_column, how)
    return pairs


def shingle_sets_by_measure() -> list[Column]:
    """Build one shingle set column per similarity measure from a cleaned ``text`` column."""
    return [
        sketches.shingle_hashes("text", MEASURES[name]).alias(name) for name in MEASURES
    ]


def score_pairs(notices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add each measure's exact Jaccard similarity, dropping pairs with an unknown notice id."""
    shingle_sets = corpus.clean_notices(paired_notices(notices, pairs)).select(
        "notice_id", *shingle_sets_by_measure()
    )
    score_columns = (
        sketches.jaccard(f"a.{name}", f"b.{name}").alias(name) for name in MEASURES
    )
    return with_pair_features(pairs, materialize(shingle_sets)).select(
        *pairs.columns, *score_columns
    )


def unpivot_scores(scores: DataFrame, *id_columns: Column) -> DataFrame:
    """Unpivot scores to long format: the ``id_columns``, ``measure`` and ``score``."""
    return scores.unpivot(list(id_columns), list(MEASURES), "measure", "score")


def label_counts(pairs: DataFrame) -> DataFrame:
    """Count pairs per raw label, without normalization."""
    return pairs.groupBy("label").agg(F.count("*").alias("pairs"))


def similarity_by_label(scores: DataFrame) -> DataFrame:
    """Compute the pair count and each measure's exact median per lowercased label."""
    distribution = Distribution(
        unpivot_scores(scores, normalized_label()), "score", ["label", "measure"]
    )
    medians = (
        F.max(F.when(F.col("measure") == name, F.col("median"))).alias(
            f"median_{shingle_length}"
        )
        for name, shingle_length in MEASURES.items()
    )
    return (
        distribution.summarize(
            pairs=distribution.count(), median=distribution.quantile(0.5)
        )
        .groupBy("label", "pairs")
        .agg(*medians)
    )


def first_pair_per_label(pairs: DataFrame) -> DataFrame:
    """Return the pair with the smallest ids for each of the labels 'same' and 'different'."""
    other_columns = pairs.drop(*PAIR_KEY, "label").columns
    first_pair = F.min(F.struct(*PAIR_KEY, *other_columns)).alias("first")
    return (
        filter_labelled_pairs(pairs)
        .groupBy("label")
        .agg(first_pair)
        .select("label", "first.*")
    )


def with_titles(scores: DataFrame, notices: DataFrame) -> DataFrame:
    """Add both notices' titles to scored pairs for manual review."""
    titles = paired_notices(notices.select("notice_id", "title"), scores)
    title_columns = (F.col(f"{side}.title").alias(f"title_{side}") for side in "ab")
    return with_pair_features(scores, titles).select(
        "label", *PAIR_KEY, *title_columns, *MEASURES
    )


def label_conflicts(pairs: DataFrame) -> DataFrame:
    """Find pairs labelled 'different' that are transitively connected by 'same' labels."""
    pairs = pairs.dropna(subset=PAIR_KEY)
    components = connected_components(pairs.filter(is_same()).select(*PAIR_KEY))
    different_pairs = (
        pairs.filter(normalized_label() == DIFFERENT)
        .groupBy(
            F.least(*PAIR_KEY).alias("notice_id_a"),
            F.greatest(*PAIR_KEY).alias("notice_id_b"),
        )
        .agg(F.count("*").alias("verdicts"))
    )
    pairs_with_component = with_components(
        different_pairs, components, "notice_id_a", "group_id"
    )
    conflicts = with_components(
        pairs_with_component, components, "notice_id_b", "other_group_id"
    ).filter(F.col("group_id") == F.col("other_group_id"))
    return with_component_sizes(conflicts, components, "group_id", "group_size").select(
        *PAIR_KEY, "verdicts", "group_id", "group_size"
    )
