"""Test duplicate alerts for batches whose keys exceed the broadcast threshold."""

from tendertill.operators import joins
from tendertill.sources.tables import stream_table
from tendertill.streaming import notices
from tendertill.streaming.control import await_all
from tests.support import assert_rows, make_table


def test_large_batches_match_earlier_notices_without_storing_shingle_hashes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    input_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "alerts")
    bodies = ["lay new pipes along the old canal", "paint the fence of the town hall"]
    for ids in ("AB", "CD"):
        rows = (
            {"notice_id": notice, "body": body} for notice, body in zip(ids, bodies)
        )
        make_table(spark, "notices", *rows).write.mode("append").parquet(input_dir)
        await_all(
            notices.track_duplicates(
                stream_table(spark, input_dir, "notices"), output_dir, shards=1
            )
        )
    assert_rows(
        notices.alerts(spark, output_dir), [("A", "C", 1.0, 1), ("B", "D", 1.0, 1)]
    )
    assert "shingles" not in spark.read.parquet(f"{output_dir}/shingles/rows").columns
