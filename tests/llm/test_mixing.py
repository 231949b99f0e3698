"""Tests that systematic sampling meets each source's target size to within one document."""

import random
from collections import Counter, defaultdict

import pytest

from tendertill.llm import queries
from tendertill.llm.mixing import MixSettings, mix_sources, plan_mix
from tendertill.llm.settings import MIX
from tests.llm import brute_force
from tests.llm.support import (
    assert_input_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_rows, collect_row_counts


def make_sized_documents(spark, sizes_by_source):
    """Create documents with the given word counts for each source."""
    entries = (
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    )
    return make_documents(
        spark, *((i, "w " * n, "en", source) for i, (source, n) in enumerate(entries))
    )


def assert_near_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in brute_force.compute_source_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(
            abs(row.copies - rate) < 1 and row.copies <= 2 for row in source_rows
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            r.size for r in source_rows
        )


def test_sample_corpus_mix_meets_source_targets(spark, tables, sample_texts):
    rows = queries.systematic_mix(spark, tables).collect()
    sizes = {
        doc_id: len(brute_force.tokenize(text)) for doc_id, text in sample_texts.items()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_near_targets(rows)


def test_redistributes_excess_budget_across_sources_in_code_point_order(spark):
    rng = random.Random(1)
    doc_counts = {
        "a": 2000,
        "B": 3,
        None: 300,
        "": 40,
        "\N{GRINNING FACE}": 150,
        "Ａ": 700,
    }
    sizes = {
        source: [rng.randrange(60) for _ in range(n)]
        for source, n in doc_counts.items()
    }
    docs = make_sized_documents(spark, sizes | {"hollow": [0, 0]})
    plan = plan_mix(docs, MIX)
    assert_near_targets(plan.collect())
    assert collect_row_counts(plan_mix(docs.repartition(7), MIX)) == collect_row_counts(
        plan
    )


def test_named_weights_set_sampling_rates_and_seed_selects_documents(spark):
    docs = make_sized_documents(
        spark, {"a": [1] * 400, None: [1] * 100, "unlisted": [1] * 500}
    )
    first, second = (
        mix_sources(docs, MixSettings({"a": 1, None: 3}, 0.4, max_repeats=5, seed=seed))
        for seed in (1, 2)
    )
    assert (
        collect_row_counts(first, "source")
        == collect_row_counts(second, "source")
        == {("a",): 100, (None,): 300}
    )
    assert collect_row_counts(first, "doc_id") != collect_row_counts(second, "doc_id")


def test_oversized_budget_is_capped_at_max_repeats(spark):
    plan = plan_mix(
        make_sized_documents(spark, {"a": [5], "b": [7]}),
        MixSettings([1], total_share=9),
    )
    assert_rows(plan.select("target", "copies"), [(10.0, 2), (14.0, 2)])


def test_edge_case_row_counts_match_planned_copies(spark):
    docs = make_edge_case_documents(spark)
    assert_input_preserved(docs, mix_sources(docs, MixSettings([1], max_repeats=1)))
    planned_copies = Counter()
    for row in plan_mix(docs, MIX).collect():
        planned_copies[(row.doc_id,)] += row.copies
    assert collect_row_counts(mix_sources(docs, MIX), "doc_id") == planned_copies


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    assert mix_sources(make_documents(spark, *texts), MIX).isEmpty()


@pytest.mark.parametrize("weights", [[], {"a": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixSettings(weights)


def test_copies_of_heavily_duplicated_row_are_spread_across_partitions(spark):
    docs = make_documents(spark, *[(7, "one two")] * 10_001, (8, "three four"))
    mixed = mix_sources(docs, MixSettings([1], total_share=2))
    assert collect_row_counts(mixed, "doc_id", "text") == {
        (7, "one two"): 20_002,
        (8, "three four"): 2,
    }
    assert (
        max(collect_row_counts(mixed.selectExpr("spark_partition_id()")).values())
        < 7000
    )
