"""Find the most similar known notice for each new notice.

In a *hot bucket*, one with more than ``crowd_size`` known notices, a new notice is first scored
against the bucket's leader. It is then compared only with members that could still beat that score.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertill.operators.joins import prepare_lookup_table, never_broadcast
from tendertill.operators.notices.clusters import HOT_BUCKET_SIZE
from tendertill.operators.notices.corpus import bucket_memberships
from tendertill.operators.notices.duplicates import SIMILARITY_THRESHOLD, confirm
from tendertill.operators.notices.neighbours import (
    build_index_entries,
    build_role_columns,
)
from tendertill.runtime import materialize

# The two halves of a 128-bit digest of a shingle set.
_DIGEST_COLUMNS = ["high", "low"]


def find_best_matches(
    new_notices: DataFrame,
    index_hits: DataFrame,
    known_sets: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    crowd_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Match each sketched new notice to its most similar known one, breaking ties by smallest id.

    ``index_hits`` holds the stored memberships of the new notices' buckets. Both sides are
    deduplicated by shingle set, so only one representative of identical notices is compared.
    """
    distinct_new = materialize(_deduplicate_shingle_sets(new_notices))
    distinct_known = _deduplicate_shingle_sets(known_sets)
    probes = bucket_memberships(
        new_notices.join(distinct_new, "notice_id", "left_semi")
    )
    candidates = index_hits.join(distinct_known, "notice_id", "left_semi")
    entries = build_index_entries(probes, listed=False).union(
        build_index_entries(candidates, seeks=False)
    )
    shingle_sets = known_sets.union(new_notices.select("notice_id", "shingles"))
    best_matches = _select_best_matches(
        materialize(entries), shingle_sets, threshold, crowd_size
    )
    matches_by_digest = prepare_lookup_table(
        best_matches.join(distinct_new, "notice_id").drop("notice_id")
    )
    return (
        _hash_shingle_sets(new_notices)
        .join(matches_by_digest, _DIGEST_COLUMNS, "left")
        .drop(*_DIGEST_COLUMNS)
    )


def prefix_filter_entries(
    probes: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Build entries pairing each probe with all candidates that could beat its current ``match_id``.

    Shingles with the same posting list form a bucket. With a probe's shingles ordered rarest first,
    a candidate can share at most the suffix starting at its first matching shingle, and is no
    smaller than the smallest set in that posting list. This gives an upper bound on the Jaccard
    similarity, and the probe skips every bucket whose bound is too low.
    """
    size = F.size("shingles").alias("size")
    shingle = F.explode("shingles").alias("shingle")
    postings = candidates.select("notice_id", size, shingle)
    shingle_stats = prepare_lookup_table(
        postings.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("notice_id")).alias("bucket"),
            F.min("size").alias("least_size"),
            F.min_by("notice_id", F.struct("size", "notice_id")).alias("least_id"),
        )
    )
    probe_shingles = probes.select("notice_id", "match_id", "jaccard", size, shingle)
    shared_shingles = probe_shingles.join(shingle_stats, "shingle")
    frequency_window = Window.partitionBy("notice_id").orderBy(
        F.desc("holders"), "bucket"
    )
    max_overlap = F.col("left")
    excess_size = F.col("least_size") - F.col("left")
    upper_bound = max_overlap / (F.col("size") + F.greatest(excess_size, F.lit(0)))
    best_score = F.col("jaccard")
    may_win_tie = (excess_size < 0) | (F.col("least_id") < F.col("match_id"))
    may_improve_match = (upper_bound > best_score) | (
        (upper_bound == best_score) & may_win_tie
    )
    prefix_shingles = shared_shingles.withColumn(
        "left", F.count("*").over(frequency_window)
    ).filter(F.coalesce(may_improve_match, upper_bound >= threshold))
    probe_entries = prefix_shingles.select(
        "notice_id", "bucket", *build_role_columns(listed=False)
    )
    indexed_entries = postings.join(shingle_stats, "shingle").select(
        "notice_id", "bucket", *build_role_columns(seeks=False)
    )
    return materialize(probe_entries.union(indexed_entries).distinct())


def _select_best_matches(
    entries: DataFrame, shingle_sets: DataFrame, threshold: float, crowd_size: int
) -> DataFrame:
    bucket_sizes = entries.filter("listed").groupBy("bucket").count()
    hot_buckets = materialize(
        bucket_sizes.filter(F.col("count") > crowd_size).select("bucket")
    )
    if hot_buckets.isEmpty():
        return _select_best_match(confirm(entries, shingle_sets, threshold))

    regular_entries = entries.join(never_broadcast(hot_buckets), "bucket", "left_anti")
    hot_entries = materialize(
        entries.join(never_broadcast(hot_buckets), "bucket", "left_semi")
    )
    probe_entries = hot_entries.filter("seeks")
    indexed_entries = hot_entries.filter("listed")
    set_sizes = never_broadcast(
        shingle_sets.select("notice_id", F.size("shingles").alias("size"))
    )
    leader_id = F.min_by("notice_id", F.struct("size", "notice_id")).alias("notice_id")
    leaders = (
        indexed_entries.join(set_sizes, "notice_id")
        .groupBy("bucket", "seeks", "listed")
        .agg(leader_id)
    )
    first_pass_pairs = materialize(
        confirm(
            regular_entries.unionByName(probe_entries).unionByName(leaders),
            shingle_sets,
            threshold,
        )
    )

    probes, candidates = (
        shingle_sets.join(never_broadcast(side), "notice_id", "left_semi")
        for side in (probe_entries, indexed_entries)
    )
    scored_probes = probes.join(
        never_broadcast(_select_best_match(first_pass_pairs)), "notice_id", "left"
    )
    return _select_best_match(
        first_pass_pairs.union(
            confirm(
                prefix_filter_entries(scored_probes, candidates, threshold),
                shingle_sets,
                threshold,
            )
        )
    )


def _select_best_match(pairs: DataFrame) -> DataFrame:
    best_match_id = F.min(F.struct(-F.col("jaccard"), "member.notice_id"))[
        "notice_id"
    ].alias("match_id")
    return pairs.groupBy("seeker.notice_id").agg(
        best_match_id, F.max("jaccard").alias("jaccard")
    )


def _hash_shingle_sets(shingle_sets: DataFrame) -> DataFrame:
    hash_columns = (
        F.xxhash64(F.lit(name), "shingles").alias(name) for name in _DIGEST_COLUMNS
    )
    return shingle_sets.select("notice_id", *hash_columns)


def _deduplicate_shingle_sets(shingle_sets: DataFrame) -> DataFrame:
    return (
        _hash_shingle_sets(shingle_sets)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("notice_id").alias("notice_id"))
    )
