"""Test that index builds and searches minimize shuffles without dropping candidates."""

import random
from collections import defaultdict

from tendertill.functions.settings import SketchSettings
from tendertill.operators.notices import boilerplate, corpus, shared_buckets
from tendertill.runtime import (
    get_parallelism,
    create_local_dataframe,
    settings,
    repartition_if_small,
)
from tests.support import assert_rows, get_final_plan, make_table, collect_row_counts

ENTRIES_SCHEMA = "notice_id string, bucket bigint, seeks boolean, listed boolean"


def expected_candidate_pairs(entries):
    candidates = defaultdict(set)
    for notice, bucket, _, is_candidate in entries:
        if is_candidate:
            candidates[bucket].add(notice)
    return {
        (a, b)
        for a, bucket, is_query, _ in entries
        if is_query
        for b in candidates[bucket] - {a}
    }


def test_drops_singleton_and_duplicate_buckets(spark):
    rows = [
        (notice, bucket, True, True) for notice in ("A", "") for bucket in range(40)
    ]
    entries = create_local_dataframe(
        spark, [*rows, ("A", 50, True, True), ("C", 51, True, True)], ENTRIES_SCHEMA
    )
    assert_rows(
        shared_buckets.deduplicate_buckets(entries).select("notice_id"), [("A",), ("",)]
    )
    assert shared_buckets.deduplicate_buckets(entries.limit(0)).isEmpty()


def test_splitting_hot_bucket_preserves_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(shared_buckets, "ENTRIES_IN_MEMORY", 40)
    monkeypatch.setattr(shared_buckets, "PIECE_ENTRIES", 3)
    rng = random.Random(5)
    buckets = [
        -(2**63),
        *[2**63 - 1] * 40,
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    memberships = sorted(
        {(f"né{rng.randrange(150)}", rng.choice(buckets)) for _ in range(600)}
    )
    rows = [(*entry, rng.random() < 0.7, rng.random() < 0.7) for entry in memberships]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 15}):
        deduplicated = shared_buckets.deduplicate_buckets(
            create_local_dataframe(spark, rows, ENTRIES_SCHEMA)
        ).collect()
    assert expected_candidate_pairs(deduplicated) == expected_candidate_pairs(
        rows
    ) and len(deduplicated) < len(rows)


def test_grouping_by_band_preserves_memberships(spark):
    rows = [{"notice_id": f"N{n}", "body": "lay nine new pipes " * n} for n in range(4)]
    notices = make_table(spark, "notices", *rows)
    sketched = corpus.sketch_notices(notices, settings=SketchSettings(bands=16))
    assert collect_row_counts(
        corpus.bucket_memberships_by_band(sketched)
    ) == collect_row_counts(corpus.bucket_memberships(sketched))


def test_boilerplate_count_includes_batches_where_phrase_is_rare(spark):
    phrase = "bids must reach this office"
    bodies = [phrase] * 5 + [f"lay {kind} pipes along canals" for kind in "abcde"]
    rows = [
        {"notice_id": f"N{n}", "portal_id": "P", "body": body}
        for n, body in enumerate(bodies)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        result = boilerplate.find_portal_boilerplate(
            make_table(spark, "notices", *rows).coalesce(1)
        )
    assert_rows(result, [("P", phrase, 5, 10, 0.5)])


def test_scan_with_one_file_per_core_is_not_shuffled(spark, tmp_path):
    spark.range(
        get_parallelism(spark), numPartitions=get_parallelism(spark)
    ).write.parquet(str(tmp_path / "rows"))
    assert "Exchange" not in get_final_plan(
        repartition_if_small(spark.read.parquet(str(tmp_path / "rows")))
    )
