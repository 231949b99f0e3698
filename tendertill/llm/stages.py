"""Run a corpus through a sequence of checkpointed stages, so that an interrupted run can resume.

Runs are numbered, and each stage writes to ``<folder>/<run>/<stage>``. Output is never overwritten
or deleted, and uncommitted output from an interrupted write is never read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tendertill.sources import storage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Stage]], tables_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Run the stages in order, write each to Parquet under ``folder``, and return outputs by name.

    A stage is skipped if it has committed output that is no older than the previous stage's. Input
    changes are not detected, so use a separate folder per corpus and avoid concurrent runs.
    """
    spark, results, input_run = docs.sparkSession, {}, 0
    past_runs = [
        int(name) for name in storage.child_names(spark, folder) if name.isdecimal()
    ]
    current_run = 1 + max(past_runs, default=0)
    for name, stage in stages:
        committed = (
            run
            for run in past_runs
            if storage.is_committed(spark, f"{folder}/{run}/{name}")
        )
        input_run = max(
            (run for run in committed if run >= input_run), default=current_run
        )
        path = f"{folder}/{input_run}/{name}"
        if input_run == current_run:
            stage(spark, docs, tables_dir).write.parquet(path)
        results[name] = docs = spark.read.parquet(path)
    return results
