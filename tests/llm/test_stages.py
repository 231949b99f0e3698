"""Tests that checkpointed stages resume after a failure and never reuse stale output."""

import pytest
from pyspark.sql import functions as F

from tendertill.llm.stages import run_stages
from tests.support import assert_rows


def make_add_stage(name, amount, calls):
    def stage(spark, docs, tables):
        calls.append(name)
        return docs.withColumn("id", F.col("id") + amount)

    return name, stage


def test_rerun_after_failure_skips_completed_stages(spark, tmp_path):
    calls = []
    first = make_add_stage("first", 10, calls)
    last = make_add_stage("last", 1000, calls)
    failing_stage = make_add_stage(
        "middle", F.raise_error("stopped").cast("int"), calls
    )
    with pytest.raises(Exception, match="stopped"):
        run_stages(spark.range(2), [first, failing_stage, last], "", str(tmp_path))

    calls.clear()
    for _ in range(2):
        stages = [first, make_add_stage("middle", 100, calls), last]
        results = run_stages(spark.range(2), stages, "", str(tmp_path))
        assert_rows(results["last"], [(1110,), (1111,)])
    assert calls == ["middle", "last"]


def test_recomputes_output_older_than_its_input(spark, tmp_path):
    calls = []
    first = make_add_stage("first", 10, calls)
    last = make_add_stage("last", 1000, calls)
    for stages in [last], [first], [first, last]:
        results = run_stages(spark.range(1), stages, "", str(tmp_path))
    assert_rows(results["last"], [(1010,)])
    assert calls == ["last", "first", "last"]
