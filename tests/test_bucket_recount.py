"""Tests that a micro-batch updates LSH bucket sizes without fetching the buckets' members."""

from collections import Counter

from tendertill.operators import joins
from tendertill.runtime import materialize
from tendertill.sources.tables import stream_table
from tendertill.streaming import notices
from tendertill.streaming.control import await_all
from tests.support import assert_rows, make_table, collect_row_counts


def test_large_batch_materializes_only_its_own_rows_without_double_counting(
    spark, tmp_path, monkeypatch
):
    source_dir = str(tmp_path / "feed")
    index_dir = str(tmp_path / "index")
    materialized_ids = set()

    def ingest_batch(**bodies):
        rows = (
            {"notice_id": notice_id, "body": body} for notice_id, body in bodies.items()
        )
        make_table(spark, "notices", *rows).write.mode("append").parquet(source_dir)
        stream = stream_table(spark, source_dir, "notices")
        await_all(notices.track_index(stream, index_dir, cap=2, shards=1))

    def materialize_spy(df):
        df = materialize(df)
        materialized_ids.update(row.notice_id for row in df.collect())
        return df

    pipes_body = "lay nine new pipes along the old canal by the mill"
    fence_body = "paint the town hall fence"
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    ingest_batch(A=pipes_body, B=pipes_body, C=pipes_body, D=fence_body)
    monkeypatch.setattr(notices, "materialize", materialize_spy)
    ingest_batch(B=pipes_body, C=f"{pipes_body} soon", E=pipes_body)

    members = collect_row_counts(notices.get_stored_index(spark, index_dir).read())
    bucket_sizes = Counter(member[1:] for member in members)
    expected = [
        (*member, bucket_sizes[member[1:]], bucket_sizes[member[1:]] > 2)
        for member in members
    ]
    assert_rows(notices.read_memberships_with_sizes(spark, index_dir), expected)
    assert set(bucket_sizes.values()) == {1, 4} and materialized_ids == {"B", "C", "E"}
