"""Queries for notice text processing and labelled pair similarity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.operators.notices import accuracy, corpus, labels, thresholds
from tendertill.plans import studies, tenders
from tendertill.queries.inputs import (
    read_all_notices,
    read_all_pairs,
    stage_corpus_folder,
)
from tendertill.runtime import materialize, new_scratch_path
from tendertill.schemas import PAIR_KEY
from tendertill.sources.corpus import read_notices
from tendertill.sources.tables import read_table

# Train/test split date: pairs labelled on or after this date are held out for testing.
TEST_FROM = date(2024, 11, 1)


def load_notice_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the notices as CSV shards and read them back, treating empty strings as null."""
    folder = stage_corpus_folder(spark, tables, with_pairs=False)
    return read_notices(spark, folder, keep_empty_text=False)


def top_portals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 15 portals by notice count."""
    return corpus.top_portals(read_table(spark, tables, "notices"))


def mask_notice_text(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize each notice's case and Unicode, and mask tender numbers, amounts and dates."""
    return corpus.mask_notices(read_all_notices(spark, tables))


def normalize_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize each notice's text and remove portal-specific boilerplate."""
    return corpus.normalize(read_all_notices(spark, tables))


def shingle_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Return each notice's distinct 5-word shingles and their hashes."""
    shingles = corpus.shingle_rows(read_all_notices(spark, tables))
    return shingles.withColumn("shingle_hash", F.xxhash64("shingle"))


def minhash_signatures(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 384-value MinHash signature for each notice."""
    return corpus.signatures(read_all_notices(spark, tables))


def label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count pairs by raw, unnormalized label."""
    return labels.label_counts(read_all_pairs(spark, tables))


def label_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs labelled 'different' that are transitively connected by 'same' labels."""
    return labels.label_conflicts(read_all_pairs(spark, tables))


def score_labelled_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Run the similarity study and return each pair's exact 3-word and 5-word Jaccard scores."""
    output_path = new_scratch_path(spark, "results")
    return studies.run_similarity_study(
        spark, stage_corpus_folder(spark, tables), output_path
    )["scores"]


def similarity_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pair count and median similarities for each label."""
    return labels.similarity_by_label(_compute_pair_scores(spark, tables))


def example_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return one pair per label with its titles and scores. Only those two pairs are scored."""
    notices = read_table(spark, tables, "notices")
    known_pairs = labels.flag_known_pairs(
        read_all_pairs(spark, tables), notices
    ).filter("known")
    examples = materialize(
        labels.first_pair_per_label(known_pairs.select(*PAIR_KEY, "label"))
    )
    return labels.with_titles(labels.score_pairs(notices, examples), notices)


def threshold_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Count false positives and false negatives at a similarity threshold of 0.5."""
    return thresholds.threshold_errors(_compute_pair_scores(spark, tables))


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision and recall at thresholds from 0.05 to 1 for both shingle lengths."""
    return thresholds.threshold_sweep(_compute_pair_scores(spark, tables))


def learn_similarity_threshold(
    spark: SparkSession, tables: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Fit the best threshold on earlier labels and evaluate it on later ones."""
    pairs = labels.filter_labelled_pairs(read_all_pairs(spark, tables))
    scores = labels.score_pairs(read_all_notices(spark, tables), pairs)
    return thresholds.learn_threshold(scores, test_from)


def learn_pair_classifier(
    spark: SparkSession, tables: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train a classifier on earlier pairs and return its predictions for later ones."""
    notices = read_all_notices(spark, tables)
    pairs = read_all_pairs(spark, tables)
    return tenders.train_pair_classifier(
        notices, pairs, test_from, new_scratch_path(spark, "model")
    )


def minhash_accuracy_study(spark: SparkSession, tables: str) -> DataFrame:
    """Run the MinHash study and return each pair's exact and estimated similarity."""
    output_path = new_scratch_path(spark, "results")
    return studies.run_minhash_study(
        spark, stage_corpus_folder(spark, tables), output_path
    )["estimates"]


def minhash_error_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean, median, 95th percentile and max MinHash error, overall and per label."""
    return accuracy.error_summary(_compute_pair_estimates(spark, tables))


def minhash_error_tolerance(spark: SparkSession, tables: str) -> DataFrame:
    """Count MinHash estimates whose absolute error exceeds 0.02, 0.05 and 0.10."""
    return accuracy.error_tolerance(_compute_pair_estimates(spark, tables))


def worst_minhash_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten pairs with the largest MinHash estimation error."""
    return accuracy.worst_estimates(_compute_pair_estimates(spark, tables))


def _compute_pair_scores(spark: SparkSession, tables: str) -> DataFrame:
    return labels.score_pairs(
        read_all_notices(spark, tables), read_all_pairs(spark, tables)
    )


def _compute_pair_estimates(spark: SparkSession, tables: str) -> DataFrame:
    return accuracy.estimate_pairs(
        read_all_notices(spark, tables), read_all_pairs(spark, tables)
    )
