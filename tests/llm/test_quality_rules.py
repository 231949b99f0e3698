"""Tests text statistics against a Python reference and decision lists against held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tendertill.llm import queries
from tendertill.llm.corpus import read_documents
from tendertill.llm.decision_list import Condition, DecisionList, learn_decision_list
from tendertill.llm.quality_rules import (
    drop_low_quality,
    apply_quality_rules,
    learn_quality_rules,
)
from tendertill.llm.settings import read_quality_labels
from tendertill.llm.text_statistics import COUNTS
from tendertill.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_preserved,
    make_documents,
    make_labels,
    make_edge_case_documents,
)
from tests.support import assert_rows, get_final_plan, collect_row_counts

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_synthetic_examples(seed, noise=0.0):
    rng = np.random.default_rng(seed)
    x, y, z = rng.random((3, 3000))
    is_bad = ((x > 0.7) & (y <= 0.3) | (z > 0.9)) ^ (rng.random(3000) < noise)
    return list(zip(is_bad.tolist(), x.tolist(), y.tolist(), z.tolist()))


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "ab",
        "#",
        "<É>",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x85",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(500)
    ]
    texts += ["ab c d a bc d", "go " * 200_000]
    result = apply_quality_rules(make_documents(spark, *texts), DecisionList())
    expected = [
        (i, *brute_force.compute_quality_counts(text)) for i, text in enumerate(texts)
    ]
    assert_rows(result.select("doc_id", *BASE_COUNTS), expected)


def test_base_rules_at_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["x"] * 25,
        unique_words[:25] + ["x"] * 26,
    ]
    result = apply_quality_rules(
        make_documents(spark, *map(" ".join, texts)), DecisionList()
    )
    assert_rows(
        result.select("doc_id", "kept"), list(enumerate([False, True, True, False]))
    )


def test_computes_counts_and_quality_flags_for_sample_corpus(
    spark, tables, sample_texts
):
    rows = queries.decision_list_quality(spark, tables).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        assert row[1:6] == brute_force.compute_quality_counts(sample_texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.rule is None)


def test_learned_rules_generalize_to_held_out_documents(spark, tables):
    docs = read_documents(spark, tables)
    labels = read_quality_labels(spark, tables)
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    held_out = apply_quality_rules(docs, rules).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        held_out.filter("NOT base_failed"), "label", "kept"
    )
    assert confusion_matrix[0, False] >= 10 * max(confusion_matrix[0, True], 1)
    assert confusion_matrix[1, True] >= 100 * max(confusion_matrix[1, False], 1)


@pytest.mark.parametrize("noise, least_accuracy", [(0.0, 0.99), (0.05, 0.96)])
def test_learns_conjunctions_from_synthetic_data(spark, noise, least_accuracy):
    examples = make_synthetic_examples(1, noise)
    rules = learn_decision_list("xyz", examples)
    assert rules == learn_decision_list("xyz", examples[::-1])
    held_out = create_local_dataframe(
        spark,
        make_synthetic_examples(2),
        "is_bad boolean, x double, y double, z double",
    )
    is_rejected = rules.first_match({name: F.col(name) for name in "xyz"}).isNotNull()
    assert (
        held_out.filter(is_rejected == F.col("is_bad")).count() >= least_accuracy * 3000
    )


def test_first_matching_rule_takes_precedence(spark):
    above_two = Condition("x", True, 2.0)
    above_zero = Condition("x", True, 0.0)
    rules = DecisionList(((above_two,), (above_zero, Condition("x", False, 9.0))))
    matches = spark.range(0, 4).select(rules.first_match({"x": F.col("id")})).collect()
    assert [rule for (rule,) in matches] == [
        None,
        *["x > 0.0 and x <= 9.0"] * 2,
        "x > 2.0",
    ]
    assert str(rules).splitlines()[::2] == ["reject if x > 2.0", "else keep"]


@pytest.mark.parametrize(
    "examples", [[], [(True, 1)], [(False, 1)], [(True, 1), (False, 1)]]
)
def test_non_separable_examples_produce_no_rules(examples):
    assert learn_decision_list("x", examples * 9) == DecisionList()


def test_edge_case_rows_are_evaluated_independently(spark):
    docs = make_edge_case_documents(spark)
    labels = make_labels(spark, (0, 0), (50, 1), (None, 1), (3, None))
    rules = learn_quality_rules(docs, labels)
    assert_input_preserved(
        docs, apply_quality_rules(docs, rules), *COUNTS, "base_failed", "rule", "kept"
    )
    assert_input_preserved(
        docs.filter("size(split(text, ' ')) >= 80"), drop_low_quality(docs, rules)
    )
    empty_docs = make_documents(spark)
    assert drop_low_quality(
        empty_docs, learn_quality_rules(empty_docs, make_labels(spark))
    ).isEmpty()


def test_filter_computes_counts_once_without_python_udfs_or_shuffles(spark, tables):
    rules = DecisionList(((Condition("symbols_per_word", True, 0.2),),))
    filtered = drop_low_quality(
        spark.read.parquet(f"{tables}/documents.parquet"), rules
    )
    plan = get_final_plan(filtered)
    assert plan.count("regexp_extract_all") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
