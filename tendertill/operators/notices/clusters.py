"""Exact clustering and portal overlap, computed without enumerating all near-duplicate pairs.

A *hot bucket* has more than ``crowd_size`` notices, such as copies of the same withdrawal text.
Comparing all pairs within it is quadratic and almost entirely redundant. Its members are therefore
compared with a leader first, and only the unresolved ones are compared exhaustively.

``shingle_sets`` must be the materialized output of ``corpus.shingle_sets`` or
``corpus.compact_sets``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertill.operators.components import (
    connected_components,
    with_component_sizes,
    with_components,
)
from tendertill.operators.joins import broadcast_if_small, never_broadcast
from tendertill.operators.notices.duplicates import (
    SIMILARITY_THRESHOLD,
    confirm,
    prefix_entries,
)
from tendertill.operators.notices.neighbours import build_role_columns
from tendertill.runtime import materialize

# Up to this size, comparing a notice with its whole bucket costs about as much as shingling it.
HOT_BUCKET_SIZE = 2048


def duplicate_clusters(
    shingle_sets: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    crowd_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Cluster near duplicates transitively, using the smallest notice id as the cluster id."""
    components = connected_components(
        _linking_pairs(shingle_sets, threshold, crowd_size)
    )
    clustered = with_components(
        shingle_sets.select("notice_id"), components, "notice_id", "cluster_id"
    )
    return with_component_sizes(
        clustered, components, "cluster_id", "cluster_size"
    ).select("notice_id", "cluster_id", "cluster_size")


def build_tender_register(notices: DataFrame, clusters: DataFrame) -> DataFrame:
    """Summarize each cluster: first publication, notice and portal counts, latest non-null values."""
    recency = F.struct("published_at", "notice_id")

    def latest_non_null(column: str) -> Column:
        return F.max_by(column, F.when(F.isnotnull(column), recency)).alias(column)

    return (
        notices.join(clusters, "notice_id")
        .groupBy("cluster_id")
        .agg(
            latest_non_null("notice_id").alias("latest_notice_id"),
            *map(latest_non_null, ("title", "estimated_value", "closing_date")),
            F.min("published_at").alias("first_published_at"),
            F.count("*").alias("notices"),
            F.count_distinct("portal_id").alias("portals"),
        )
    )


def portal_overlap(
    shingle_sets: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    crowd_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Compute the share of each portal's notices that have a near duplicate on each other portal.

    ``shingle_sets`` must include ``portal_id``; rows where it is null are ignored.
    """
    shingle_sets = shingle_sets.filter(F.isnotnull("portal_id"))
    portal_counts = shingle_sets.groupBy("portal_id").agg(
        F.count("*").alias("portal_notices")
    )
    return (
        _cross_portal_matches(shingle_sets, threshold, crowd_size)
        .groupBy("portal_id", "other_portal_id")
        .agg(F.count("*").alias("shared_notices"))
        .join(portal_counts, "portal_id")
        .withColumn("share", F.col("shared_notices") / F.col("portal_notices"))
    )


def _linking_pairs(
    shingle_sets: DataFrame, threshold: float, crowd_size: int
) -> DataFrame:
    """Return a reduced edge list with the same connected components as the full similarity graph."""

    def find_edges(entries: DataFrame) -> DataFrame:
        pairs = confirm(entries, shingle_sets, threshold)
        return pairs.select(
            "seeker.notice_id", F.col("member.notice_id").alias("other_id")
        )

    entries = prefix_entries(shingle_sets, threshold)
    hot_buckets = _find_hot_buckets(entries, crowd_size)
    if hot_buckets.isEmpty():
        return find_edges(entries)

    hot_entries = entries.join(never_broadcast(hot_buckets), "bucket")
    leader_components = connected_components(
        find_edges(_flag_leaders(hot_entries).drop("weight"))
    )

    # Skip pairs where both notices are already in the leader's component. Split each hot bucket in
    # two: all notices probe those outside the component, and those outside probe those inside.
    leaders = with_components(hot_buckets, leader_components, "leader", "leaders_group")
    component_entries = with_components(
        entries, leader_components, "notice_id", "group"
    ).join(never_broadcast(leaders), "bucket", "left")
    in_leader_component = F.col("group").eqNullSafe(F.col("leaders_group"))
    is_indexed = F.col("listed")
    outside_entries = component_entries.withColumn(
        "listed", is_indexed & ~in_leader_component
    )
    inside_entries = component_entries.filter(F.isnotnull("leader")).withColumns(
        {
            "bucket": F.bitwise_not("bucket"),
            "seeks": ~in_leader_component,
            "listed": is_indexed & in_leader_component,
        }
    )
    return leader_components.union(
        find_edges(
            materialize(outside_entries.union(inside_entries).select(entries.columns))
        )
    )


def _cross_portal_matches(
    shingle_sets: DataFrame, threshold: float, crowd_size: int
) -> DataFrame:
    """Return one row for each notice and each other portal where it has a near duplicate."""
    entries = prefix_entries(shingle_sets, threshold)
    hot_buckets = _find_hot_buckets(entries, crowd_size)
    if hot_buckets.isEmpty():
        return _other_portals(confirm(entries, shingle_sets, threshold))

    regular_entries = entries.join(never_broadcast(hot_buckets), "bucket", "left_anti")
    hot_entries = entries.join(never_broadcast(hot_buckets), "bucket", "left_semi")
    notice_portals = never_broadcast(shingle_sets.select("notice_id", "portal_id"))
    hot_entries = materialize(hot_entries.join(notice_portals, "notice_id"))

    # First pass: in a hot bucket, compare each notice with only one leader per portal.
    leaders = materialize(
        hot_entries.groupBy("bucket", "portal_id").agg(_bucket_leader())
    )
    flagged_entries = _flag_leaders(
        hot_entries.join(never_broadcast(leaders), ["bucket", "portal_id"])
    )
    first_pass_entries = materialize(
        regular_entries.union(flagged_entries.select(regular_entries.columns))
    )
    first_pass_matches = materialize(
        _other_portals(
            confirm(first_pass_entries, shingle_sets, threshold, both_ways=True)
        )
    )

    # Second pass: compare each notice with all bucket members from portals it has not matched yet.
    def build_portal_entries(
        df: DataFrame, portal_column: str, is_probe: bool
    ) -> DataFrame:
        bucket = F.xxhash64("bucket", portal_column).alias("bucket")
        return df.select(
            "notice_id", bucket, *build_role_columns(is_probe, listed=not is_probe)
        )

    bucket_portals = leaders.select(
        "bucket", F.col("portal_id").alias("other_portal_id")
    )
    unmatched_entries = (
        hot_entries.join(broadcast_if_small(bucket_portals), "bucket")
        .filter(F.col("portal_id") != F.col("other_portal_id"))
        .join(
            never_broadcast(first_pass_matches),
            ["notice_id", "other_portal_id"],
            "left_anti",
        )
    )
    second_pass_entries = build_portal_entries(
        unmatched_entries, "other_portal_id", is_probe=True
    ).union(build_portal_entries(hot_entries, "portal_id", is_probe=False))
    second_pass_matches = _other_portals(
        confirm(
            materialize(second_pass_entries), shingle_sets, threshold, both_ways=True
        )
    )
    return first_pass_matches.union(second_pass_matches).distinct()


def _other_portals(pairs: DataFrame) -> DataFrame:
    """Return distinct ``(notice_id, portal_id, other_portal_id)`` for both sides of each match."""

    def build_match_struct(side: str, other_side: str) -> Column:
        other_portal = F.col(f"{other_side}.portal_id").alias("other_portal_id")
        return F.struct(f"{side}.notice_id", f"{side}.portal_id", other_portal)

    return (
        pairs.filter(F.col("seeker.portal_id") != F.col("member.portal_id"))
        .select(
            F.inline(
                F.array(
                    build_match_struct("seeker", "member"),
                    build_match_struct("member", "seeker"),
                )
            )
        )
        .distinct()
    )


def _find_hot_buckets(entries: DataFrame, crowd_size: int) -> DataFrame:
    """Return the buckets with over ``crowd_size`` indexed notices, each with its ``leader``."""
    bucket_stats = (
        entries.filter("listed")
        .groupBy("bucket")
        .agg(F.count("*").alias("size"), _bucket_leader())
    )
    return materialize(bucket_stats.filter(F.col("size") > crowd_size).drop("size"))


def _bucket_leader() -> Column:
    """Pick the smallest notice: it has the least unique text, so it is the most representative."""
    return F.min_by("notice_id", F.struct("set_size", "notice_id")).alias("leader")


def _flag_leaders(entries: DataFrame) -> DataFrame:
    return entries.withColumn("listed", F.col("notice_id") == F.col("leader"))
