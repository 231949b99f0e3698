"""Tests that Python workers process text in bounded batches, regardless of partition size."""

import pyarrow as pa
from pyspark.sql import functions as F

from tendertill.functions import sketches
from tendertill.runtime import materialize
from tendertill.sources.storage import publish, write_partitioned
from tests.support import collect_row_counts


def test_materialize_and_write_partitioned_limit_arrow_batch_size(spark, tmp_path):
    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    text_col = F.rpad(F.col("id").cast("string"), 10_000, "x")
    df = spark.range(3000, numPartitions=1).select(
        F.lit(1).alias("part"), batch_bytes(text_col)
    )
    df = df.toDF("part", "bytes")
    write_partitioned(df, str(tmp_path / "rows"), ["part"], "append")
    for stored_df in (materialize(df), spark.read.parquet(str(tmp_path / "rows"))):
        assert stored_df.agg(F.max("bytes")).first()[0] < 5 * 2**20


def test_publish_limits_arrow_batch_size(spark, tmp_path):
    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    text_col = F.rpad(F.col("id").cast("string"), 10_000, "x")
    df = spark.range(3000, numPartitions=1).select(batch_bytes(text_col).alias("bytes"))
    assert (
        publish(df, str(tmp_path / "rows")).agg(F.max("bytes")).first()[0] < 5 * 2**20
    )


def test_shingle_hashes_are_independent_of_batch_size(spark, monkeypatch):
    texts_df = spark.range(60, numPartitions=1).selectExpr(
        "id", "repeat(id || ' a b c ', id % 7) t"
    )

    def collect_shingle_hashes():
        return collect_row_counts(
            texts_df.select("id", F.to_json(sketches.shingle_hashes("t", 3, ["a b"])))
        )

    expected = collect_shingle_hashes()
    monkeypatch.setattr(sketches, "_TEXT_BYTES_PER_STEP", 40)
    assert collect_shingle_hashes() == expected
    assert (
        max(map(len, sketches._iter_text_batches(pa.array(["ten bytes."] * 30)))) == 4
    )
