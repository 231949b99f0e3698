"""Spark runtime utilities for shared scratch storage, checkpointing and parallelism."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A Python worker needs many times the batch size in memory, and Spark's default limit is 64 MiB.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20}

# Maps (session ID, config key) to the original value followed by the active overrides.
_overrides: dict[tuple[int, str], list] = {}
_overrides_lock = threading.Lock()

# The checkpoint folders written so far within the innermost ``temporary_checkpoints`` block.
_temporary_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "temporary_checkpoints", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode, where
    executors share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tendertill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it can be reused after executor loss."""
    get_shared_folder(df.sparkSession)
    with settings(df.sparkSession, SMALL_ARROW_BATCHES):
        checkpointed_df = df.checkpoint()
    if (folders := _temporary_checkpoints.get()) is not None:
        folders.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with aggregate metrics collected in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *metric_columns)), observation.get


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that ``materialize`` wrote within this block."""
    token = _temporary_checkpoints.set(folders := [])
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for folder in map(spark._jvm.org.apache.hadoop.fs.Path, folders):
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, embedding the rows in the plan to avoid Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism (the number of concurrent tasks)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one per core."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores for costly per-row work; skip large scans."""
    num_tasks = get_parallelism(df.sparkSession)
    num_splits = df.rdd.getNumPartitions()
    # Spark creates one split per core even for a single row group, leaving all but one empty.
    is_distributed = num_splits > num_tasks or (
        num_splits == num_tasks and len(df.inputFiles()) >= num_tasks
    )
    return df if is_distributed else df.repartition(num_tasks)


def repartition_by_keys(
    df: DataFrame, *keys: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` for work that is expensive relative to the data size.

    The partition count is explicit because adaptive query execution coalesces by size, which would
    leave a few long-running tasks. Uses one partition per core if the input scan or checkpoint
    (``df``, or the ``source`` it derives from) is small.
    """
    spark = df.sparkSession
    num_tasks = get_parallelism(spark)
    num_splits = (df if source is None else source).rdd.getNumPartitions()
    if num_splits > num_tasks:
        num_tasks = max(num_splits, get_shuffle_partitions(spark))
    return df.repartition(num_tasks, *keys)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session config for the actions and streams started in this block.

    Blocks may overlap across threads; the original value is restored when the last one exits.
    """
    with _overrides_lock:
        for key, value in values.items():
            _overrides.setdefault((id(spark), key), [spark.conf.get(key, None)]).append(
                value
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key, value in values.items():
                _remove_conf_override(spark, key, value)


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _remove_conf_override(spark: SparkSession, key: str, value: str | int) -> None:
    stack = _overrides[id(spark), key]
    del stack[stack.index(value, 1)]
    if len(stack) == 1:
        del _overrides[id(spark), key]
    if stack[-1] is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, stack[-1])
