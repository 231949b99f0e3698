"""Analysis jobs for a corpus. Each writes its reports as CSV and returns them keyed by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.errors import RejectedInputError
from tendertill.operators.notices import (
    accuracy,
    buckets,
    corpus,
    labels,
    retrieval,
    thresholds,
)
from tendertill.runtime import materialize, repartition_if_small
from tendertill.schemas import PAIR_KEY
from tendertill.sources.corpus import read_notices, read_pairs
from tendertill.sources.csv_files import Reports, write_reports
from tendertill.sources.index import StoredIndex


def run_similarity_study(
    spark: SparkSession, corpus_folder: str, results_folder: str, strict: bool = False
) -> Reports:
    """Compute exact pair similarities and report how well each shingle length separates labels."""
    notices, pairs, unknown_pairs = _load_labelled_corpus(spark, corpus_folder, strict)
    scores = materialize(labels.score_pairs(notices, pairs.select(*PAIR_KEY, "label")))
    return _write_and_return_reports(
        results_folder,
        scores=scores,
        unknown_pairs=unknown_pairs,
        label_counts=labels.label_counts(pairs),
        similarity_by_label=labels.similarity_by_label(scores),
        threshold_errors=thresholds.threshold_errors(scores),
        example_pairs=labels.with_titles(labels.first_pair_per_label(scores), notices),
    )


def run_minhash_study(
    spark: SparkSession, corpus_folder: str, results_folder: str, strict: bool = False
) -> Reports:
    """Measure MinHash estimation error against exact Jaccard similarity."""
    notices, pairs, unknown_pairs = _load_labelled_corpus(spark, corpus_folder, strict)
    estimates = materialize(accuracy.estimate_pairs(notices, pairs))
    return _write_and_return_reports(
        results_folder,
        estimates=estimates,
        unknown_pairs=unknown_pairs,
        error_summary=accuracy.error_summary(estimates),
        error_tolerance=accuracy.error_tolerance(estimates),
        worst_estimates=accuracy.worst_estimates(estimates),
    )


def retrieval_study(
    spark: SparkSession, corpus_folder: str, results_folder: str, strict: bool = False
) -> Reports:
    """Index the full corpus and evaluate retrieval of the labelled pairs."""
    notices, pairs, unknown_pairs = _load_labelled_corpus(spark, corpus_folder, strict)
    results = materialize(
        retrieval.retrieval_study(materialize(corpus.sketch_notices(notices)), pairs)
    )
    return _write_and_return_reports(
        results_folder,
        pair_results=results,
        unknown_pairs=unknown_pairs,
        survival_curve=retrieval.survival_curve(results).orderBy("bin_lo"),
        retrieval_summary=retrieval.retrieval_summary(results),
    )


def run_hot_bucket_study(
    spark: SparkSession, corpus_folder: str, results_folder: str
) -> Reports:
    """Index the full corpus and report bucket skew and the portals that cause it."""
    notices = repartition_if_small(read_notices(spark, corpus_folder))
    sketches = materialize(
        corpus.sketch_notices(notices, ["portal_id"]).drop("shingles")
    )
    profile = materialize(
        buckets.bucket_profile(corpus.bucket_memberships(sketches, ["portal_id"]))
    )
    return _write_and_return_reports(
        results_folder,
        bucket_profile=profile,
        hot_buckets=buckets.largest(profile),
        bucket_size_stats=buckets.size_stats(profile),
        top_portals=corpus.top_portals(sketches),
        candidate_work=buckets.candidate_work(profile, sketches),
    )


def run_bucket_cap_study(
    index: StoredIndex,
    pairs: DataFrame,
    results_folder: str,
    caps: Sequence[int] = retrieval.BUCKET_CAPS,
) -> Reports:
    """Evaluate bucket size caps on a stored index by comparisons saved and recall lost."""
    sweep = materialize(retrieval.cap_sweep(index.read(), pairs, caps))
    return _write_and_return_reports(results_folder, bucket_cap_sweep=sweep)


def _load_labelled_corpus(
    spark: SparkSession, folder: str, strict: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the notices, all labelled pairs, and the pairs with a null or unknown notice ID.

    In strict mode, any null or unknown ID in a pair raises ``RejectedInputError``.
    """
    notices = read_notices(spark, folder)
    pairs = read_pairs(spark, folder)
    unknown_pairs = (
        labels.flag_known_pairs(pairs, notices).filter(~F.col("known")).drop("known")
    )
    if strict and (example := unknown_pairs.select(*PAIR_KEY).first()):
        raise RejectedInputError(
            f"Some pairs name unknown notices, such as {tuple(example)}"
        )
    return repartition_if_small(notices), pairs, unknown_pairs


def _write_and_return_reports(folder: str, **reports: DataFrame) -> Reports:
    write_reports(reports, folder)
    return reports
