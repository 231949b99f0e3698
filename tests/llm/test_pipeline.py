"""End-to-end corpus pipeline tests covering synthetic cases, edge-case rows and the CLI."""

from collections import Counter

import pytest

import corpus_pipeline
from tendertill.llm.__main__ import main
from tendertill.runtime import materialize
from tests.llm.support import (
    make_documents,
    replace_random_words,
    make_labels,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows, collect_row_counts


@pytest.fixture
def folder(spark, tmp_path):
    """Create a table directory that labels IDs 0-29 as high quality and 30-39 as low quality."""
    labels = make_labels(spark, *((doc_id, int(doc_id < 30)) for doc_id in range(40)))
    labels.toDF("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def run_pipeline_stages(spark, docs, folder):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, (results or [docs])[-1], folder)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_affects_only_its_target_documents(spark, folder):
    # The spam and the password are synthetic test data.
    clean_texts = [prose(seed, 150) for seed in range(30)]
    spam_texts = [prose(seed).replace(" ", "### ") for seed in range(30, 41)]
    text_with_secret = f"{prose(50)} password=made-up-4-tests {prose(51)}"
    texts = [
        *clean_texts,
        *spam_texts,
        "too short",
        clean_texts[0],
        replace_random_words(clean_texts[1], 2, 1),
        text_with_secret,
    ]
    docs = make_documents(
        spark, *((i, text, "en", f"s{i % 3}") for i, text in enumerate(texts))
    )
    filtered, deduplicated, redacted, mixed, packed = run_pipeline_stages(
        spark, docs, folder
    )

    assert_rows(filtered.select("doc_id"), [(i,) for i in (*range(30), 42, 43, 44)])
    assert_rows(deduplicated.select("doc_id"), [(i,) for i in (*range(30), 44)])
    expected_texts = [
        *clean_texts,
        text_with_secret.replace("made-up-4-tests", "[REDACTED]"),
    ]
    assert_rows(
        redacted.select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts],
    )
    copy_counts = collect_row_counts(mixed)
    assert (
        copy_counts.keys() <= collect_row_counts(redacted).keys()
        and 44 <= copy_counts.total() <= 49
    )
    assert collect_row_counts(
        packed.filter("start = 0"), "doc_id"
    ) == collect_row_counts(mixed, "doc_id")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, folder, name, stage):
    docs = make_edge_case_documents(spark)
    result = stage(spark, docs, folder)
    assert result.collect() and (name == "packing" or result.dtypes == docs.dtypes)


def test_empty_corpus_produces_empty_output(spark, folder):
    make_documents(spark).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_sample_corpus_output_contains_complete_high_quality_documents(
    spark, tables, corpus
):
    packed_lengths, doc_lengths = Counter(), {}
    for piece in corpus_pipeline.run(spark, tables).drop("ids").collect():
        packed_lengths[piece.doc_id] += piece.length
        doc_lengths[piece.doc_id] = piece.doc_tokens
    assert {
        packed_lengths[doc_id] / doc_lengths[doc_id] for doc_id in packed_lengths
    } == {1, 2} and len(packed_lengths) > 600
    low_quality_rows = corpus.fetch("SELECT doc_id FROM labels WHERE quality = 0")
    assert not any(doc_id in packed_lengths for (doc_id,) in low_quality_rows)


def test_cli_writes_stage_outputs_and_reports_row_counts(spark, folder, capsys):
    make_documents(spark, prose(1), prose(1), "too short").write.parquet(
        f"{folder}/documents.parquet"
    )
    corpus_pipeline.main([folder, f"{folder}/out"], spark)
    report = capsys.readouterr().out.splitlines()
    assert report[:3] == [
        "quality_rules: 2 rows",
        "near_dedup: 1 rows",
        "secret_scan: 1 rows",
    ]
    assert set(
        collect_row_counts(spark.read.parquet(f"{folder}/out/1/packing"), "doc_id")
    ) == {(0,)}


def test_cli_runs_named_query(spark, tables, sample_texts, tmp_path):
    main(["licence_matches", tables, f"{tmp_path}/result"], spark)
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(sample_texts)
