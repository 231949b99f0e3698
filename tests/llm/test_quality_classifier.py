"""Tests for the byte network's gradient, document coverage and accuracy on held-out labels."""

from zlib import crc32

import numpy as np
import pytest

from tendertill.llm import quality_classifier, queries
from tendertill.llm.byte_network import CHUNK_OVERLAP, ByteNetwork, chunk_texts
from tendertill.llm.quality_classifier import (
    fit_network,
    score_quality,
    train_quality_classifier,
)
from tests.llm.support import (
    assert_input_preserved,
    make_documents,
    make_labels,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_row_counts


def junk(seed, length=80):
    """Generate synthetic spam by inserting symbols between words."""
    return prose(seed, length).replace(" ", "$$$ ")


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_all_byte_ngrams_without_crossing_documents(length):
    text = np.random.default_rng(length).integers(0, 200, length, np.uint8).tobytes()
    chunks, bounds = chunk_texts([b"before", text, b"after"])
    doc_chunks = [
        chunk.tobytes().rstrip(b"\xff") for chunk in chunks[bounds[1] : bounds[2]]
    ]
    assert doc_chunks and all(chunk in text for chunk in doc_chunks)
    assert all(
        any(text[i : i + CHUNK_OVERLAP] in chunk for chunk in doc_chunks)
        for i in range(length)
    )


def test_gradient_matches_finite_difference():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(rng.normal(0, 0.1, w.shape) for w in ByteNetwork.untrained(rng))
    )
    texts = [prose(1).encode(), junk(2).encode(), b""]
    labels = np.array([1, 0, 1])
    direction = [rng.normal(size=weights.shape) for weights in network]

    def compute_loss(step):
        perturbed = ByteNetwork(*(w + step * d for w, d in zip(network, direction)))
        return -np.log(np.abs(1 - labels - perturbed.probabilities(texts))).mean()

    derivative = sum(
        (g * d).sum() for g, d in zip(network.gradient(texts, labels), direction)
    )
    assert derivative == pytest.approx(
        (compute_loss(1e-8) - compute_loss(-1e-8)) / 2e-8, rel=1e-4
    )


def test_spam_scores_equally_at_start_and_end_of_long_document():
    texts = [
        make_text(seed).encode() for seed in range(20) for make_text in (junk, prose)
    ]
    network = fit_network(texts, np.array([0, 1] * 20), steps=60, seed=0)
    clean, spam = prose(99, 3000), junk(98, 9000)
    scores = network.probabilities(
        [text.encode() for text in (clean, clean + spam, spam + clean)]
    )
    assert (
        scores[0] > 0.9
        and scores[1] < 0.1
        and scores[1] == pytest.approx(scores[2], abs=0.01)
    )


def test_meets_minimum_recall_on_held_out_labels(spark, tables, corpus, sample_texts):
    true_labels = dict(corpus.fetch("SELECT doc_id, quality FROM labels"))
    rows = queries.byte_network_quality(spark, tables).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label, min_recall in ((0, 0.8), (1, 0.95)):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_training_sample_respects_row_and_byte_limits_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "fit_network", lambda texts, *_: texts)
    docs = make_documents(spark, *(f"{doc_id:010d}" for doc_id in range(500)))
    labels = make_labels(spark, *((doc_id, doc_id % 2) for doc_id in range(500)))
    sample = train_quality_classifier(docs, labels, max_examples=30)
    assert len(sample) == 30
    assert (
        train_quality_classifier(docs.repartition(3), labels, 30, max_bytes=105)
        == sample[:10]
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = make_labels(
        spark, (0, 0), (1, 0), (50, 1), (50, 1), (3, 0), (3, 1), (None, 1), (4, None)
    )
    scored = score_quality(docs, train_quality_classifier(docs, labels, steps=20))
    assert_input_preserved(docs, scored, "score")
    assert scored.filter("score BETWEEN 0 AND 1").count() == docs.count()
    assert (
        len(collect_row_counts(scored.filter("coalesce(text, '') = ''"), "score")) == 1
    )


@pytest.mark.parametrize("marks, expected", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, expected):
    docs = make_documents(spark, "one", "two")
    network = train_quality_classifier(docs, make_labels(spark, *marks))
    assert collect_row_counts(score_quality(docs, network), "score") == {(expected,): 2}
    assert score_quality(make_documents(spark), network).isEmpty()
