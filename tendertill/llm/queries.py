"""Queries that run each operator with its production settings, given ``(spark, tables)``.

``tables`` is a directory containing ``documents``, ``labels`` and ``embeddings`` as
``<name>.parquet``. Every query processes its full table. Large values are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.llm.corpus import read_corpus_table, read_documents
from tendertill.llm.language import identify_languages, train_language_profiles
from tendertill.llm.licence_scan import find_licences
from tendertill.llm.markov import train_randomness_model
from tendertill.llm.minhash import SimilaritySettings
from tendertill.llm.mixing import plan_mix
from tendertill.llm.near_duplicates import near_duplicate_groups
from tendertill.llm.packing import pack_documents
from tendertill.llm.quality_classifier import score_quality, train_quality_classifier
from tendertill.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tendertill.llm.search import (
    build_impact_index,
    quantize_embeddings,
    top_inner_products,
)
from tendertill.llm.secret_samples import build_labelled_strings
from tendertill.llm.secret_scan import BASE_DETECTORS, find_secrets
from tendertill.llm.settings import MIX, read_quality_labels, load_training_vocabulary
from tendertill.llm.sharding import assign_shards, row_size


def tiered_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into 1024-, 2048- and 4096-token sequences and return segments with CRCs."""
    segments = pack_documents(read_documents(spark, tables), load_training_vocabulary())
    digest = F.crc32("ids").alias("ids_crc32")
    placement_columns = "sequence_id", "offset", "tier", "step_id"
    return segments.select(
        "doc_id", "start", "length", digest, "doc_tokens", *placement_columns
    )


def licence_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's closest licence, if any, and all matches as ``licence:start:end``."""
    matches = F.col("licences")
    best_match = F.get(
        F.filter(matches, lambda match: match["dice"] == F.array_max(matches["dice"])),
        0,
    )
    return find_licences(read_documents(spark, tables)).select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        F.size(matches).cast("bigint").alias("n_matches"),
        _format_spans(matches, "licence").alias("spans"),
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's base detector match counts and digest, plus all secret spans."""
    docs = read_documents(spark, tables)
    scanned = find_secrets(docs, train_randomness_model(build_labelled_strings(docs)))
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_secrets(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def systematic_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampled word count in the production mix and its source's target."""
    plan = plan_mix(read_documents(spark, tables), MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def impact_ordered_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 5 other embeddings by quantized inner product for each id divisible by 50."""
    vectors = quantize_embeddings(
        read_corpus_table(spark, tables, "embeddings"), scale=256
    )
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return top_inner_products(build_impact_index(vectors), queries, k=5)


def decision_list_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's text counts, ``kept`` flag and any learned rule that rejects it."""
    docs = read_documents(spark, tables)
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_quality_labels(spark, tables))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def hilbert_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and length.

    ``grown_shard`` is null because adding a shard recomputes all boundaries along the Hilbert
    curve, so any row may move.
    """
    docs = read_corpus_table(spark, tables, "documents")
    return assign_shards(
        docs, ["lang", "source", "n_chars"], 24, balance="rows"
    ).select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def circulant_minhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.85."""
    groups = near_duplicate_groups(
        read_documents(spark, tables), SimilaritySettings(percent=85)
    )
    return groups.drop("text_hash")


def hypervector_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_documents(spark, tables)
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_network_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds of labels from training."""
    docs = read_documents(spark, tables)
    held_out = _assign_fold(5) == 0
    network = train_quality_classifier(
        docs, read_quality_labels(spark, tables).filter(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    scored = score_quality(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _assign_fold(num_folds: int) -> Column:
    """Hash ``doc_id`` to a fold. A null id gets a null fold and is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _format_spans(spans: Column, label: str) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span[label], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
