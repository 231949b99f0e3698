"""Helpers for starting streaming jobs and replaying stored tables through them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tendertill.runtime import (
    get_parallelism,
    run_concurrently,
    new_scratch_path,
    temporary_checkpoints,
)

Queries = list[StreamingQuery]


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> Queries:
    """Start a query with the given trigger ``interval``, such as "1 minute".

    Without an interval, the query processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return [
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    ]


def for_each_batch(
    stream: DataFrame, func: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Wrap ``foreachBatch``, deleting each batch's checkpoints so they do not accumulate."""

    def run_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints(batch_df.sparkSession):
            func(batch_df, batch_id)

    return stream.writeStream.foreachBatch(run_with_cleanup)


def await_all(queries: Queries) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def replay(
    job: Callable[..., Queries],
    tables: Sequence[DataFrame],
    arrived_at: str | None = None,
    batches: int = 3,
) -> None:
    """Backfill by replaying tables in micro-batches through a job that takes one stream per table.

    Rows are batched by equal-width ranges of the timestamp column ``arrived_at``, nulls first.
    If no column is given, rows are distributed across the batches in arbitrary order.
    """
    staging_tasks = (partial(_feed, table, arrived_at, batches) for table in tables)
    await_all(job(*run_concurrently(tables[0].sparkSession, *staging_tasks)))


def _feed(table: DataFrame, arrived_at: str | None, batches: int) -> DataFrame:
    """Stage the table as Parquet files and stream them oldest first, one batch per trigger."""
    spark = table.sparkSession
    folder = new_scratch_path(spark, "feed")
    files_per_batch = max(
        get_parallelism(spark), table.rdd.getNumPartitions() // batches
    )
    if arrived_at:
        for batch_df in _split_by_time_range(table, arrived_at, batches):
            batch_df.repartition(files_per_batch).write.mode("append").parquet(folder)
    else:
        table.repartition(files_per_batch * batches).write.parquet(folder)
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _split_by_time_range(
    table: DataFrame, time_column: str, num_ranges: int
) -> list[DataFrame]:
    ts = F.unix_seconds(time_column)
    min_ts, max_ts = table.agg(F.min(ts), F.max(ts)).fillna(0).first()
    bucket = F.coalesce(
        F.width_bucket(ts, F.lit(min_ts), F.lit(max_ts + 1), num_ranges), F.lit(1)
    )
    return [table.filter(bucket == bucket_id) for bucket_id in range(1, num_ranges + 1)]
