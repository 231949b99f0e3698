"""Detect and strip boilerplate, which makes unrelated tenders look alike and causes hot buckets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertill.errors import SettingsError
from tendertill.functions import sketches, text
from tendertill.functions.settings import MAX_PASSAGE_CHARACTERS
from tendertill.operators.joins import (
    broadcast_if_small,
    prefilter_by_key,
    prepare_lookup_table,
    semi_join,
    never_broadcast,
)
from tendertill.operators.key_ranges import run_bounds
from tendertill.operators.notices import buckets, corpus, labels
from tendertill.operators.notices.retrieval import retrieves
from tendertill.runtime import (
    materialize,
    materialize_with_metrics,
    register_module_by_value,
)

register_module_by_value(__name__)

# Length of the word n-grams used to detect passages; long enough to rarely repeat by chance.
_NGRAM_WORDS = 8

# A passage ends where the frequency of consecutive n-grams changes by more than this factor.
_FREQUENCY_STEP = 1.25


def find_portal_boilerplate(
    notices: DataFrame, min_notices: int = 5, min_share: float = 0.5
) -> DataFrame:
    """Find the shingles that occur in at least ``min_share`` of a portal's notices.

    However a portal's notices are partitioned, such a shingle reaches that share in at least one
    partition. Only these locally frequent shingles are counted globally, by hash. The text of each
    qualifying shingle is then recovered from one notice that contains it.
    """
    notices = notices.filter(F.isnotnull("portal_id")).withColumn(
        "source", F.xxhash64("notice_id")
    )
    portal_counts = notices.groupBy("portal_id").agg(
        F.count("*").alias("portal_notices")
    )
    sorted_notices = notices.sortWithinPartitions("portal_id")
    shingle_sets = materialize(
        corpus.shingle_sets(sorted_notices, keep=["portal_id", "source"])
    )
    candidates = shingle_sets.select("portal_id", "shingles").mapInArrow(
        lambda batches: _locally_frequent_shingles(batches, min_share), "hash bigint"
    )
    frequent_shingles = materialize(
        shingle_sets.select("portal_id", "source", F.explode("shingles").alias("hash"))
        .join(prepare_lookup_table(candidates.distinct()), "hash", "left_semi")
        .groupBy("hash", "portal_id")
        .agg(F.count("hash").alias("notices"), F.min("source").alias("source"))
        .filter(F.col("notices") >= min_notices)
        .join(prepare_lookup_table(portal_counts), "portal_id")
        .withColumn("share", F.col("notices") / F.col("portal_notices"))
        .filter(F.col("share") >= min_share)
    )
    shingle_texts = (
        corpus.shingle_rows(semi_join(notices, frequent_shingles, ["source"]))
        .select("shingle")
        .distinct()
        .withColumn("hash", sketches.shingle_hashes("shingle")[0])
    )
    return frequent_shingles.join(never_broadcast(shingle_texts), "hash").select(
        "portal_id", "shingle", "notices", "portal_notices", "share"
    )


def learn_phrases(
    notices: DataFrame,
    pairs: DataFrame,
    min_notices: int = buckets.BUCKET_CAP + 1,
    min_words: int = 12,
) -> DataFrame:
    """Find passages frequent enough to overflow a bucket, and flag which ones to ``strip``.

    A frequently amended tender repeats its own text just as often, and stripping that text would
    lose true duplicates. A passage is therefore stripped only if it spans different tenders, based
    on the labelled pairs that share it or, if there are too few, on its distinct title count.
    """
    texts = materialize(corpus.clean_notices(notices, keep=["portal_id", "title"]))
    passages = materialize(_find_common_passages(texts, min_notices, min_words))
    occurrences = materialize(
        _explode_ngrams(texts)
        .join(broadcast_if_small(passages.select("run")), "run", "left_semi")
        .select(
            "run", "notice_id", "portal_id", F.xxhash64(F.lower("title")).alias("title")
        )
        .distinct()
    )
    passage_stats = occurrences.groupBy("run").agg(
        F.count("*").alias("notices"),
        F.count_distinct("portal_id").alias("portals"),
        F.count_distinct("title").alias("titles"),
    )
    ngrams_by_notice = occurrences.groupBy("notice_id").agg(
        F.collect_list("run").alias("runs")
    )
    label_counts = (
        labels.with_pair_features(
            labels.filter_labelled_pairs(pairs), materialize(ngrams_by_notice)
        )
        .select("label", F.explode(F.array_intersect("a.runs", "b.runs")).alias("run"))
        .groupBy("run")
        .agg(
            F.count_if(labels.is_same()).alias("same_pairs"),
            F.count_if(~labels.is_same()).alias("different_pairs"),
        )
    )
    # Require more than 10% of the labels to be 'different', to tolerate occasional mislabelling.
    labelled_count = F.col("same_pairs") + F.col("different_pairs")
    spans_tenders = F.when(
        labelled_count >= 10, 10 * F.col("different_pairs") > labelled_count
    ).otherwise(2 * F.col("titles") > F.col("notices"))
    return (
        passages.join(passage_stats.filter(F.col("notices") >= min_notices), "run")
        .join(label_counts, "run", "left")
        .fillna(0)
        .withColumn("strip", spans_tenders)
        .drop("run")
    )


def collect_passages(boilerplate: DataFrame) -> list[str]:
    """Collect the passages to strip from ``learn_phrases`` or ``find_portal_boilerplate`` output."""
    is_learned = "strip" in boilerplate.columns
    passage_texts = (
        boilerplate.filter("strip").select("phrase")
        if is_learned
        else boilerplate.select("shingle")
    )
    passages, metrics = materialize_with_metrics(
        passage_texts.toDF("passage").distinct(), characters=F.sum(F.length("passage"))
    )
    if (metrics["characters"] or 0) > MAX_PASSAGE_CHARACTERS:
        raise SettingsError(
            f"Passages may have {MAX_PASSAGE_CHARACTERS} characters in all."
        )
    return [passage for (passage,) in passages.collect()]


def strip_phrases(shingle_sets: DataFrame, phrases: DataFrame) -> DataFrame:
    """Remove the shingles of every ``phrase`` from each set, which also strips partial matches.

    A boilerplate-only notice keeps its original set, so that its duplicates can still be found.
    """
    boilerplate = phrases.select(
        F.explode(sketches.shingle_hashes("phrase")).alias("shingle")
    )
    boilerplate = broadcast_if_small(materialize(boilerplate.distinct()))
    stripped_sets = (
        shingle_sets.select("notice_id", F.explode("shingles").alias("shingle"))
        .join(boilerplate, "shingle", "left_anti")
        .groupBy("notice_id")
        .agg(F.sort_array(F.collect_list("shingle")).alias("own"))
    )
    # A set whose first shingle is not boilerplate needs no fallback, so keep it out of the shuffle.
    first_shingle = F.get("shingles", 0)
    starts_with_content = (
        F.isnotnull("notice_id") & first_shingle.isNotNull() & F.isnull("shingle")
    )
    fallback_sets = shingle_sets.join(
        boilerplate, first_shingle == F.col("shingle"), "left"
    ).select(
        "notice_id", F.when(~starts_with_content, F.col("shingles")).alias("shingles")
    )
    return fallback_sets.join(
        never_broadcast(stripped_sets), "notice_id", "left"
    ).select("notice_id", F.coalesce("own", "shingles").alias("shingles"))


def measure_stripping_effect(
    shingle_sets: DataFrame, phrases: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute index skew and retrieval metrics before and after stripping the phrases."""

    def compute_metrics(df: DataFrame, stripped: bool) -> DataFrame:
        sketched = materialize(corpus.with_buckets(df).drop("shingles"))
        retrieval_results = labels.with_pair_features(
            labels.filter_labelled_pairs(pairs), sketched
        ).select(
            "label",
            retrieves(F.col("a.buckets"), F.col("b.buckets")).alias("retrieved"),
        )
        memberships = sketched.select(
            F.posexplode("buckets").alias("band", "bucket_key")
        )
        bucket_sizes = buckets.bucket_sizes(memberships)
        return bucket_sizes.unionByName(
            retrieval_results, allowMissingColumns=True
        ).agg(
            F.lit(stripped).alias("stripped"),
            F.max("size").alias("max_size"),
            F.count_if(F.col("size") > buckets.BUCKET_CAP).alias("buckets_over_cap"),
            buckets.comparisons().alias("comparisons"),
            F.count_if(labels.is_same()).alias("same_pairs"),
            F.count_if(labels.is_same() & F.col("retrieved")).alias("same_retrieved"),
            F.count_if(~labels.is_same() & F.col("retrieved")).alias(
                "different_retrieved"
            ),
        )

    return compute_metrics(shingle_sets, False).union(
        compute_metrics(strip_phrases(shingle_sets, phrases), True)
    )


def _locally_frequent_shingles(
    batches: Iterator[pa.RecordBatch], min_share: float
) -> Iterator[pa.RecordBatch]:
    """Yield the shingle hashes that reach ``min_share`` in a contiguous slice of a portal's rows."""
    for batch in batches:
        portal_codes = batch["portal_id"].dictionary_encode().indices.to_numpy()
        for start, end in pairwise(run_bounds(portal_codes).tolist()):
            shingles = batch["shingles"][start:end].flatten().to_numpy()
            hashes, counts = np.unique(shingles, return_counts=True)
            yield pa.record_batch({"hash": hashes[counts / (end - start) >= min_share]})


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode cleaned texts into word n-grams, each with its ``start`` and its hash (``run``)."""
    texts = texts.withColumn("words", text.split_words(F.col("text")))
    positions = texts.withColumn(
        "start", F.explode(text.ngram_starts("words", _NGRAM_WORDS))
    )
    return positions.withColumn(
        "run", F.xxhash64(*text.ngram_at("words", F.col("start"), _NGRAM_WORDS))
    )


def _find_common_passages(
    texts: DataFrame, min_notices: int, min_words: int
) -> DataFrame:
    """Return ``(run, phrase, words)`` for long spans of frequent n-grams, keyed by the rarest one.

    A passage's text is extracted from a single ``source`` notice, not from every occurrence.
    """
    texts = texts.withColumn("source", F.xxhash64("notice_id"))
    frequent_ngrams = materialize(
        _explode_ngrams(texts)
        .groupBy("run")
        .agg(F.count("*").alias("uses"), F.min("source").alias("run_source"))
        .filter(F.col("uses") >= min_notices)
    )
    source_keys = frequent_ngrams.select(F.col("run_source").alias("source"))
    source_texts = prefilter_by_key(texts, source_keys, "source").join(
        never_broadcast(source_keys.distinct()), "source", "left_semi"
    )
    source_window = Window.partitionBy("source").orderBy("start")
    frequency_ratio = F.col("uses") / F.lag("uses").over(source_window)
    continues_span = (
        F.col("start") == F.lag("start").over(source_window) + 1
    ) & frequency_ratio.between(1 / _FREQUENCY_STEP, _FREQUENCY_STEP)
    spans = (
        _explode_ngrams(source_texts)
        .select("source", "start", "run")
        .join(never_broadcast(frequent_ngrams), "run")
        .withColumn("opens", F.when(continues_span, 0).otherwise(1))
        .withColumn("stretch", F.sum("opens").over(source_window))
        .groupBy("source", "stretch")
        .agg(
            F.min("start").alias("start"),
            (F.count("*") + _NGRAM_WORDS - 1).cast("int").alias("length"),
            F.min(F.struct("uses", "run", "run_source")).alias("rarest"),
        )
        .filter(
            (F.col("length") >= min_words)
            & (F.col("rarest.run_source") == F.col("source"))
        )
    )
    words = text.split_words(F.col("text"))
    phrase = F.concat_ws(" ", F.slice(words, F.col("start") + 1, F.col("length")))
    return (
        spans.join(never_broadcast(source_texts), "source")
        .groupBy("rarest.run")
        .agg(F.max(F.struct("length", phrase.alias("phrase"))).alias("longest"))
        .select("run", "longest.phrase", F.col("longest.length").alias("words"))
    )
