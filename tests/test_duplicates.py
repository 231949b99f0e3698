"""Test duplicate search against brute force, including skew where one group is half the corpus."""

import random
from collections import Counter

import pytest
from tendertill.operators.notices import (
    clusters,
    corpus,
    matching,
    neighbours,
)
from tendertill.queries.streams import stream_duplicate_alerts
from tendertill.runtime import create_local_dataframe, materialize
from tests import brute_force
from tests.support import assert_rows, make_table


@pytest.fixture(scope="module")
def skewed_notices():
    """Generate exact duplicates, near-threshold variants, a similarity chain and near-empty texts."""
    rng = random.Random(7)

    def generate_words(length, vocab_size=10_000):
        return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]

    duplicate_text = generate_words(30)
    template = generate_words(44)
    long_text = generate_words(400)
    texts = [
        *[duplicate_text] * 90,
        *(
            generate_words(rng.randrange(2, 45)) + template[rng.randrange(12) :]
            for _ in range(420)
        ),
        *(long_text[start : start + 40] for start in range(0, 360, 9)),
        *(generate_words(rng.randrange(12), vocab_size=2) for _ in range(250)),
    ]
    rng.shuffle(texts)
    portals = ["P1", "P1", "P1", "P2", "P3", None]
    return [
        {
            "notice_id": f"N{n}",
            "portal_id": f"Q{n}" if n % 60 == 0 else rng.choice(portals),
            "body": " ".join(text),
        }
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def skewed_sets(spark, skewed_notices):
    notices = make_table(spark, "notices", *skewed_notices)
    return materialize(corpus.shingle_sets(notices, keep=["portal_id"]))


@pytest.fixture(scope="module")
def plain_sets(skewed_notices):
    return {
        row["notice_id"]: brute_force.shingles(None, row["body"])
        for row in skewed_notices
    }


@pytest.fixture(scope="module")
def sample_similar(sample_sets):
    return brute_force.find_similar_pairs(sample_sets)


def make_similar_notices(spark, num_notices):
    """Create notices with identical bodies and distinct one-word titles."""
    body = " ".join(f"w{n}" for n in range(150))
    return spark.range(num_notices).selectExpr(
        "string(id) notice_id", "'t' || id title", f"'{body}' body"
    )


def test_tiles_deduplicate_shingle_sets_and_skip_self_only_comparisons(spark):
    rows = [("A", 1, True), ("B", 1, True), ("C", 2, True), ("D", 2, False)]
    entries = create_local_dataframe(
        spark, rows, "notice_id string, bucket bigint, seeks boolean"
    )
    grouped = neighbours.group_entries_with_slots(
        entries.selectExpr("*", "seeks AS listed")
    )
    shingle_sets = entries.selectExpr("notice_id", "array(bucket) AS shingles")
    tiles = neighbours._with_sets(
        neighbours._assign_queries_to_tiles(grouped, grouped, "slot"),
        grouped,
        shingle_sets,
    )
    assert_rows(tiles.select("notice.notice_id"), [("A",), ("B",)])


@pytest.mark.parametrize("crowd_size", [3, 50, clusters.HOT_BUCKET_SIZE])
def test_clusters_are_independent_of_hot_bucket_threshold(
    skewed_sets, plain_sets, crowd_size
):
    component_ids = brute_force.components(brute_force.find_similar_pairs(plain_sets))
    cluster_by_notice = {
        notice: component_ids.get(notice, notice) for notice in plain_sets
    }
    sizes = Counter(cluster_by_notice.values())
    assert_rows(
        clusters.duplicate_clusters(skewed_sets, crowd_size=crowd_size),
        [
            (notice, cluster, sizes[cluster])
            for notice, cluster in cluster_by_notice.items()
        ],
    )


@pytest.mark.parametrize("crowd_size", [3, 50, clusters.HOT_BUCKET_SIZE])
def test_portal_overlap_is_independent_of_hot_bucket_threshold(
    skewed_notices, skewed_sets, plain_sets, crowd_size
):
    portal_ids = {row["notice_id"]: row["portal_id"] for row in skewed_notices}
    pairs = brute_force.find_similar_pairs(
        {n: shingles for n, shingles in plain_sets.items() if portal_ids[n]}
    )
    cross_portal_matches = {
        (a, portal_ids[b])
        for pair in pairs
        for a, b in (pair, pair[::-1])
        if portal_ids[a] != portal_ids[b]
    }
    overlaps = Counter((portal_ids[a], target) for a, target in cross_portal_matches)
    sizes = Counter(portal_ids.values())
    assert_rows(
        clusters.portal_overlap(skewed_sets, crowd_size=crowd_size),
        [
            (source, target, n, sizes[source], n / sizes[source])
            for (source, target), n in overlaps.items()
        ],
    )


def collect_best_matches(shingle_sets, new_predicate, hot_bucket_size):
    sketched = materialize(
        corpus.with_buckets(shingle_sets.select("notice_id", "shingles"))
    )
    new = sketched.filter(new_predicate)
    existing = sketched.filter(f"NOT ({new_predicate})")
    memberships = corpus.bucket_memberships(existing)
    existing_sets = existing.drop("buckets")
    return sorted(
        matching.find_best_matches(
            new, memberships, existing_sets, crowd_size=hot_bucket_size
        ).collect()
    )


def test_hot_bucket_pruning_preserves_best_matches(skewed_sets, plain_sets):
    unpruned, pruned = (
        collect_best_matches(skewed_sets, "notice_id LIKE '%1'", size)
        for size in (999, 2)
    )
    assert sum(row.match_id is not None for row in unpruned) > 30
    for baseline, (notice, match, score) in zip(unpruned, pruned, strict=True):
        assert match is None or score == brute_force.jaccard(
            plain_sets[notice], plain_sets[match]
        )
        assert baseline.match_id is None or (-score, match) <= (
            -baseline.jaccard,
            baseline.match_id,
        )
