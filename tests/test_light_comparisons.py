"""Test that only notices needed for comparison are shuffled, optionally as text."""

from tendertill.operators import joins


def test_bitmap_prefilter_reduces_rows_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 8)
    filtered = joins.prefilter_by_key(spark.range(1000), spark.range(0, 1000, 20), "id")
    ids = [row_id for (row_id,) in filtered.collect()]
    assert set(range(0, 1000, 20)) <= set(ids) and len(set(ids)) == len(ids) < 200
