"""Test the MinHash and LSH index reports against pure Python results for the same rows."""

import re
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tendertill.operators.notices import corpus
from tendertill.queries import similarity, streams
from tendertill.queries import index as queries
from tendertill.runtime import materialize
from tendertill.sources.index import StoredIndex
from tests.brute_force import jaccard
from tests.support import (
    assert_rows,
    get_parquet_mtimes,
    get_final_plan,
    make_table,
    collect_row_counts,
)


class InMemoryIndex:
    """Dictionary-backed LSH index used to compute expected results."""

    def __init__(self, rows):
        self.rows = rows
        self.members = defaultdict(set)
        self.buckets = defaultdict(list)
        for notice, band, key in rows:
            self.members[band, key].add(notice)
            self.buckets[notice].append((band, key))
        self.sizes = [len(members) for members in self.members.values()]

    def candidates(self, notice, cap=float("inf")):
        groups = (self.members[bucket] for bucket in self.buckets.get(notice, []))
        return set().union(*(group for group in groups if len(group) <= cap)) - {notice}


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, tables, odd_tables):
    return tables if request.param == "sample" else odd_tables


@pytest.fixture(scope="module")
def signatures(spark, tables):
    return {
        row.notice_id: row.signature
        for row in similarity.minhash_signatures(spark, tables).collect()
    }


@pytest.fixture(scope="module")
def index(spark, tables):
    return InMemoryIndex(
        list(collect_row_counts(queries.build_lsh_index(spark, tables)).elements())
    )


@pytest.fixture(scope="module")
def scored(sample_sets, sample_pairs):
    valid_pairs = (
        pair
        for pair in sample_pairs
        if pair[0] in sample_sets and pair[1] in sample_sets
    )
    return [
        (a, b, label, jaccard(sample_sets[a], sample_sets[b]))
        for a, b, label in valid_pairs
    ]


@pytest.fixture(scope="module")
def estimates(scored, signatures):
    def estimate_jaccard(a, b):
        return (
            sum(x == y for x, y in zip(signatures[a] or [], signatures[b] or [])) / 384
        )

    return [
        (a, b, label, s, estimate_jaccard(a, b), abs(s - estimate_jaccard(a, b)))
        for a, b, label, s in scored
    ]


@pytest.fixture(scope="module")
def retrievals(scored, index):
    return [
        (a, b, *rest, b in index.candidates(a), len(index.candidates(a)))
        for a, b, *rest in scored
    ]


def split_into_bands(signature, rows):
    return {
        (start // rows, *signature[start : start + rows])
        for start in range(0, len(signature or []), rows)
    }


def test_minhash_error_is_within_bounds_for_384_hashes(spark, tables, estimates):
    assert_rows(similarity.minhash_accuracy_study(spark, tables), estimates)
    errors = [row[-1] for row in estimates]
    assert max(errors) <= 0.16 and np.mean(errors) <= 0.03


def test_error_reports(spark, tables, estimates):
    def summarize_errors(scope):
        errors = [row[-1] for row in estimates if scope in ("all", row[2])]
        return scope, len(errors), np.mean(errors), *np.quantile(errors, [0.5, 0.95, 1])

    def summarize_failures(tolerance):
        count = sum(row[-1] > float(tolerance) for row in estimates)
        return Decimal(tolerance), len(estimates), count, 100 * count / len(estimates)

    worst_estimates = sorted(
        estimates, key=lambda row: (-row[-1], *row[:2], row[2] is None, row[2])
    )[:10]
    scopes = ("all", "same", "different")
    tolerances = ("0.02", "0.05", "0.10")
    assert_rows(
        similarity.minhash_error_summary(spark, tables), map(summarize_errors, scopes)
    )
    assert_rows(
        similarity.minhash_error_tolerance(spark, tables),
        map(summarize_failures, tolerances),
    )
    assert_rows(
        similarity.worst_minhash_estimates(spark, tables),
        [(rank, *row) for rank, row in enumerate(worst_estimates, 1)],
    )


def test_buckets_group_notices_with_identical_bands(index, signatures):
    groups = defaultdict(set)
    for notice, signature in signatures.items():
        for band in split_into_bands(signature, 8):
            groups[band].add(notice)
    assert len(index.rows) == sum(map(len, groups.values()))
    assert all(re.fullmatch("[0-9a-f]{16}", key) for _, key in index.members)
    actual, expected = (
        Counter((key[0], frozenset(members)) for key, members in members_by_key.items())
        for members_by_key in (index.members, groups)
    )
    assert actual == expected


def test_candidates_with_and_without_a_cap(spark, tables, index, sample_pairs):
    probes = {pair[0] for pair in sample_pairs}
    assert_rows(
        queries.lsh_candidates(spark, tables),
        [(p, c) for p in probes for c in index.candidates(p)],
    )
    for cap in (2, 25):
        expected = [
            (notice, c)
            for notice in index.buckets
            for c in index.candidates(notice, cap)
        ]
        assert_rows(queries.lsh_candidates_capped(spark, tables, cap), expected)


def test_retrieval_rate_matches_lsh_collision_probability(spark, tables, retrievals):
    assert_rows(queries.lsh_retrieval_study(spark, tables), retrievals)
    expected = sum(1 - (1 - s**8) ** 48 for a, b, _, s, *_ in retrievals if a != b)
    assert (
        abs(sum(row[4] for row in retrievals) - expected) <= 2 * len(retrievals) ** 0.5
    )


def test_retrieval_reports(spark, tables, retrievals):
    duplicate_hits = [row[4] for row in retrievals if row[2] == "same"]
    counts = [row[5] for row in retrievals]
    count_stats = np.mean(counts), np.median(counts), max(counts)
    assert_rows(
        queries.retrieval_summary(spark, tables),
        [
            (
                len(counts),
                len(duplicate_hits),
                sum(duplicate_hits),
                np.mean(duplicate_hits),
                *count_stats,
            )
        ],
    )

    def summarize_similarity_bin(bin_index):
        low = Decimal(bin_index) / 10
        high = low + Decimal("0.1" if bin_index < 9 else "0.11")
        rows = [row[4:] for row in retrievals if float(low) <= row[3] < float(high)]
        means = np.mean(rows, axis=0) if rows else (None, None)
        return low, high, len(rows), sum(row[0] for row in rows), *means

    assert_rows(
        queries.retrieval_survival_curve(spark, tables),
        map(summarize_similarity_bin, range(10)),
    )


def test_cap_sweep(spark, tables, index, sample_pairs):
    def build_expected_row(cap_label):
        cap = float("inf") if cap_label == "none" else int(cap_label)
        counts = [len(index.candidates(a, cap)) for a, _, _ in sample_pairs]
        hits = [
            b in index.candidates(a, cap)
            for a, b, label in sample_pairs
            if label == "same"
        ]
        median = statistics.median_high(counts)
        return (
            cap_label,
            sum(counts),
            sum(hits),
            len(hits),
            np.mean(hits),
            np.mean(counts),
            median,
        )

    assert_rows(
        queries.bucket_cap_sweep(spark, tables),
        map(build_expected_row, ("none", "25", "50", "100")),
    )


def test_banding_sweep(spark, tables, signatures, scored):
    duplicate_pairs = [
        (a, b, s) for a, b, label, s in scored if label == "same" and a != b
    ]

    def build_expected_row(rows):
        bands = {
            notice: split_into_bands(signature, rows)
            for notice, signature in signatures.items()
        }
        sizes = Counter(
            band for notice_bands in bands.values() for band in notice_bands
        ).values()
        expected = sum(
            1 - (1 - s**rows) ** (384 // rows) for _, _, s in duplicate_pairs
        )
        retrieved = sum(bool(bands[a] & bands[b]) for a, b, _ in duplicate_pairs)
        return (
            rows,
            384 // rows,
            len(duplicate_pairs),
            expected,
            retrieved,
            sum(n * (n - 1) for n in sizes),
        )

    assert_rows(
        queries.banding_sweep(spark, tables), map(build_expected_row, (4, 6, 8, 12))
    )


def test_bucket_profiles_and_hot_bucket_reports(spark, tables, sql, index):
    portals = dict(sql.fetch("SELECT notice_id, portal_id FROM notices"))

    def profile_bucket(bucket):
        counts = Counter(portals[notice] for notice in index.members[bucket])
        top_portal = min(
            counts, key=lambda portal: (-counts[portal], portal is None, portal)
        )
        return *bucket, counts.total(), top_portal, counts[top_portal]

    profiles = sorted(
        map(profile_bucket, index.members), key=lambda row: (-row[2], *row[:2])
    )
    assert_rows(queries.bucket_profile(spark, tables), profiles)
    assert_rows(queries.hot_bucket_report(spark, tables), profiles[:20])
    assert_rows(
        queries.largest_bucket_lookup(spark, tables),
        [
            (notice, *profiles[0][:3], len(index.rows))
            for notice in index.members[profiles[0][:2]]
        ],
    )


def test_size_statistics_and_candidate_work(spark, tables, index, sample_sets):
    sizes = index.sizes
    size_stats = np.mean(sizes), *np.quantile(sizes, [0.5, 0.95]), max(sizes)
    assert_rows(
        queries.bucket_size_stats(spark, tables),
        [(len(index.buckets), sum(sizes), len(sizes), *size_stats)],
    )
    total_pairs = len(sample_sets) * (len(sample_sets) - 1) // 2
    comparisons = sum(n * (n - 1) for n in sizes)
    assert_rows(
        queries.candidate_work(spark, tables),
        [
            (
                total_pairs,
                comparisons,
                comparisons // 2,
                total_pairs - comparisons,
                comparisons / total_pairs,
            )
        ],
    )


def test_streaming_index_matches_batch_index(spark, tables, index):
    sizes = (len(index.members[row[1:]]) for row in index.rows)
    expected = [(*row, size, size > 25) for row, size in zip(index.rows, sizes)]
    assert_rows(streams.stream_lsh_index(spark, tables), expected)


def test_resumed_load_inserts_only_missing_bands(spark, tmp_path):
    notices = make_table(
        spark, "notices", {"notice_id": "N1", "body": "one two three four five"}
    )
    memberships = corpus.bucket_memberships(materialize(corpus.sketch_notices(notices)))
    stored_index = StoredIndex(spark, str(tmp_path / "index"))
    stored_index.insert(memberships.filter("band < 10"))
    initial_mtimes = get_parquet_mtimes(tmp_path)

    assert stored_index.load(memberships) == (10, 48, 38, 48)
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert collect_row_counts(stored_index.read()) == collect_row_counts(memberships)

    key = memberships.filter("band = 7").first().bucket_key
    assert_rows(stored_index.lookup(7, key), [("N1", 7, key)])
    assert len(stored_index.lookup(7, key).inputFiles()) == 1
    assert re.search(
        r"PushedFilters: \[.*EqualTo", get_final_plan(stored_index.lookup(7, key))
    )
