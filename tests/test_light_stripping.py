"""Test that boilerplate learning and removal materialize and shuffle little beyond the text."""

from pyspark.sql import functions as F

from tendertill.operators.notices import boilerplate, corpus
from tendertill.runtime import create_local_dataframe, materialize
from tests.support import assert_rows, make_table

BOILERPLATE_TEXT = (
    "bids must reach this office in a sealed cover before noon on the closing day"
)


def test_learns_phrases_without_materializing_token_arrays(spark, monkeypatch):
    materialized_types = set()

    def materialize_spy(df):
        materialized_types.update(dtype for _, dtype in df.dtypes)
        return materialize(df)

    monkeypatch.setattr(boilerplate, "materialize", materialize_spy)
    rows = (
        {"notice_id": f"N{n}", "title": f"lot{n}", "body": BOILERPLATE_TEXT}
        for n in range(30)
    )
    notices = make_table(spark, "notices", *rows)
    pairs = make_table(spark, "labelled_pairs")
    phrases = boilerplate.learn_phrases(notices, pairs)
    assert_rows(
        phrases.select("phrase", "words", "notices", "strip"),
        [(BOILERPLATE_TEXT, 15, 30, True)],
    )
    assert "array<string>" not in materialized_types


def test_strips_boilerplate_unless_shingle_set_would_become_empty(spark):
    bodies = {
        "standard": BOILERPLATE_TEXT,
        "empty": None,
        **{f"N{n}": f"{n} {BOILERPLATE_TEXT}" for n in range(60)},
    }
    rows = ({"notice_id": notice, "body": body} for notice, body in bodies.items())
    shingle_sets = materialize(corpus.shingle_sets(make_table(spark, "notices", *rows)))
    stripped = boilerplate.strip_phrases(
        shingle_sets,
        create_local_dataframe(spark, [(BOILERPLATE_TEXT,)], "phrase string"),
    )
    expected = [("standard", 11), ("empty", 0), *((f"N{n}", 1) for n in range(60))]
    assert_rows(stripped.select("notice_id", F.size("shingles")), expected)
