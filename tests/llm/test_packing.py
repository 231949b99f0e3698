"""Tests that packing preserves all token IDs and produces full sequences and balanced steps."""

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tendertill.llm import queries
from tendertill.llm.packing import assemble_sequences, pack_documents, plan_steps
from tendertill.llm.settings import load_training_vocabulary
from tendertill.llm.tokens import Encoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import get_final_plan, collect_row_counts

VOCABULARY = load_training_vocabulary()
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
ENCODER = Encoder(VOCABULARY)


def ids_of(text, tokenizer=TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_contiguous_offsets(pieces):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
        assert sequence_lengths[piece.sequence_id] <= piece.tier


@settings(deadline=None)
@given(
    st.lists(st.text(st.sampled_from(" \n\t'sΣ<|>é ") | st.characters(codec="utf8")))
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    texts = [*texts, "a<|endoftext|>b <|startoftext|>"]
    assert [ids.tolist() for ids in ENCODER.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_latin_characters_match_reference_tokenizer_across_contexts():
    texts = [
        f"{c} {c}{c} a{c}B {c}É, 1{c}2 .{c}! x{c}'s {c}</w>"
        for c in map(chr, range(0x370))
    ]
    assert [ids.tolist() for ids in ENCODER.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_word_is_cached_once_regardless_of_case_and_punctuation():
    encoder = Encoder(VOCABULARY)
    text = "élan Élan élan, ÉLAN. (élan) 1élan"
    assert [ids.tolist() for ids in encoder.encode(pa.array([text]))] == [ids_of(text)]
    assert [word for word in encoder._known["word"].to_pylist() if len(word) > 1] == [
        "élan"
    ]


@pytest.mark.parametrize("texts", [[""], [" ", "\n"]])
def test_batch_without_words_encodes_to_eos_tokens_only(texts):
    assert [ids.tolist() for ids in ENCODER.encode(pa.array(texts))] == [[2]] * len(
        texts
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2
    )
    texts = EDGE_CASE_TEXTS[1:8]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = Encoder(vocabulary).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        ids_of(text, tokenizer) for text in texts
    ]


@given(st.lists(st.integers(1, 64), max_size=200), st.integers(1, 4))
def test_at_most_one_sequence_and_one_step_are_incomplete(lengths, replicas):
    steps = list(plan_steps(lengths, [8, 32, 64], replicas))
    sequences = [(step.tier, sequence) for step in steps for sequence in step.sequences]
    pad_lengths = [
        tier - sum(piece.length for piece in sequence) for tier, sequence in sequences
    ]
    assert (
        all(0 <= pad_length < 8 for pad_length in pad_lengths)
        and np.count_nonzero(pad_lengths) <= 1
    )
    assert sum(len(step.sequences) != replicas for step in steps) <= 1

    packed_lengths = [0] * len(lengths)
    for piece in sorted(
        (p for _, pieces in sequences for p in pieces), key=lambda p: p.skipped
    ):
        assert piece.skipped == packed_lengths[piece.row] and piece.length > 0
        packed_lengths[piece.row] += piece.length
    assert packed_lengths == lengths


def test_fills_long_sequences_from_shorter_tiers_without_unnecessary_splits():
    steps = plan_steps([11, 3, 2, 4, 4], [4, 16], replicas=1)
    layouts = [
        (step.tier, [piece.length for piece in step.sequences[0]]) for step in steps
    ]
    assert layouts == [(16, [11, 3, 2]), (4, [4]), (4, [4])]


def test_sample_corpus_packing_is_lossless_dense_and_load_balanced(
    spark, tables, sample_texts
):
    pieces = queries.tiered_packing(spark, tables).collect()
    assert_contiguous_offsets(pieces)
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in sample_texts.items()
    }
    packed_lengths = Counter()
    costs = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_lengths[piece.doc_id] += piece.length
        costs[piece.step_id][piece.sequence_id] += piece.length**2
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }

    assert (
        sum({p.sequence_id: p.tier for p in pieces}.values()) - packed_lengths.total()
        < 1024
    )
    assert len(pieces) < 1.25 * len(ids_by_doc) and {p.tier for p in pieces} == {
        1024,
        2048,
        4096,
    }
    cost_with_idle_time = sum(len(step) * max(step.values()) for step in costs.values())
    assert sum(step.total() for step in costs.values()) > 0.95 * cost_with_idle_time


def test_edge_case_rows_are_packed_once_regardless_of_partitioning(spark):
    docs = make_edge_case_documents(spark)
    options = {"tiers": [16, 128], "replicas": 2, "pool_bytes": 50_000}
    packed = pack_documents(docs, VOCABULARY, **options)
    pieces = packed.collect()
    assert_contiguous_offsets(pieces)
    assert Counter(
        (piece.doc_id, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    ) == Counter(
        (d.doc_id, *entry)
        for d in docs.collect()
        for entry in enumerate(ids_of(d.text))
    )

    unique_docs = docs.filter("doc_id IS DISTINCT FROM 50")
    reruns = (
        pack_documents(unique_docs.repartition(n), VOCABULARY, **options)
        for n in (1, 5)
    )
    assert collect_row_counts(next(reruns)) == collect_row_counts(next(reruns))


def test_heavily_duplicated_row_is_spread_across_pools(spark):
    docs = make_documents(spark, *[(7, prose(1))] * 300).coalesce(1)
    pieces = pack_documents(docs, VOCABULARY, pool_bytes=10_000)
    assert (
        max(
            collect_row_counts(
                pieces.selectExpr("shiftright(sequence_id, 32)")
            ).values()
        )
        < 60
    )
    assert get_final_plan(pieces).count("Exchange") == 1


def test_row_duplicated_in_every_partition_does_not_skew_pools(spark, monkeypatch):
    monkeypatch.setattr("tendertill.llm.packing.REPEATS_PER_TASK", 10)
    docs = spark.range(32, numPartitions=16).selectExpr(
        "7 AS doc_id", f"'{prose(1)}' AS text"
    )
    pieces = pack_documents(docs, VOCABULARY, pool_bytes=1000).filter("start = 0")
    counts_by_pool = collect_row_counts(
        pieces.selectExpr("shiftright(sequence_id, 32)")
    )
    assert counts_by_pool.total() == 32 and max(counts_by_pool.values()) < 8


def test_assemble_sequences_concatenates_pieces(spark):
    pieces = pack_documents(make_documents(spark, "cats and dogs", "birds"), VOCABULARY)
    [sequence] = assemble_sequences(pieces).collect()
    assert (sequence.doc_ids, sequence.lengths) == ([0, 1], [4, 2])
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids_of(
        "cats and dogs"
    ) + ids_of("birds")


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents(spark), VOCABULARY).isEmpty()
