"""File system utilities and Parquet writes that are safe to retry after an interruption."""

import random
import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tendertill.runtime import SMALL_ARROW_BATCHES, create_local_dataframe, settings

WriteMode = Literal["append", "replace_table", "replace_partitions"]

# Creating a file has a fixed overhead regardless of its size, so a small write to many partitions
# must not be coalesced into one task.
_KEEP_SMALL_WRITES_PARALLEL = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# On file: paths, Hadoop writes a .crc sidecar per file even though Parquet pages have checksums.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Parquet v2 delta-encodes strings, storing only how each value differs from the previous one.
_COMPACT_SORTED_KEYS = {"compression": "zstd", "parquet.writer.version": "v2"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Supports any file system configured for Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI for use with Arrow file systems."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub("^s3a:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString())


def read_text(spark: SparkSession, path: str, missing: str) -> str:
    """Read a small text file, or return ``missing`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return missing
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def partition_folder(
    spark: SparkSession, root: str, values: Mapping[str, str | int]
) -> str:
    """Build the path for the given partition values, using Spark's escaping rules."""

    def format_segment(name: str, value: str) -> str:
        if value.isalnum():
            return f"{name}={value}"
        catalog_utils = (
            spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        return catalog_utils.getPartitionPathString(name, value)

    return "/".join(
        [root, *(format_segment(name, str(value)) for name, value in values.items())]
    )


def read_folders(
    spark: SparkSession, root: str, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read the given partition folders, skipping missing ones. No other partitions are listed."""
    fs = _resolve_hadoop_path(spark, root)[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    if existing_folders := [
        folder for folder in folders if fs.exists(path_class(folder))
    ]:
        return (
            spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*existing_folders)
        )
    return create_local_dataframe(spark, [], schema)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_local_dataframe(spark, [], schema)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Create or overwrite a Parquet table and return a DataFrame that reads it back."""
    with settings(df.sparkSession, SMALL_ARROW_BATCHES):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    rows: DataFrame,
    root: str,
    partition_columns: Sequence[str],
    mode: WriteMode,
    order: Sequence[str] = (),
    rebalance: bool = True,
) -> None:
    """Write Parquet partitioned by ``partition_columns``, sorted by ``order`` within each file.

    Rebalancing writes one file per small partition and splits skewed partitions across tasks.
    Disable it if the rows are already suitably distributed.
    """
    options = {
        "partitionOverwriteMode": (
            "dynamic" if mode == "replace_partitions" else "static"
        ),
        **_WITHOUT_CHECKSUM_FILES,
        **(_COMPACT_SORTED_KEYS if order else {}),
    }
    if mode == "append":
        # By default all jobs stage their files under attempt 0, so the next successful job would
        # commit a killed job's files along with its own.
        options["mapreduce.job.application.attempt.id"] = (
            random.SystemRandom().randrange(1, 2**31)
        )
    balanced_df = rows.hint("rebalance", *partition_columns) if rebalance else rows
    sorted_df = balanced_df.sortWithinPartitions(*partition_columns, *order)
    writer = sorted_df.write.options(**options).partitionBy(*partition_columns)
    with settings(rows.sparkSession, _KEEP_SMALL_WRITES_PARALLEL | SMALL_ARROW_BATCHES):
        writer.parquet(root, mode="append" if mode == "append" else "overwrite")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
