"""Helpers that read input tables as DataFrames or stage them as files for jobs."""

from pyspark.sql import DataFrame, SparkSession

from tendertill.operators.sales import exports
from tendertill.operators.sales.masters import Masters
from tendertill.runtime import run_concurrently, new_scratch_path, repartition_if_small
from tendertill.sources.archive import restore_exports
from tendertill.sources.corpus import write_notices, write_pairs
from tendertill.sources.csv_files import write_csv
from tendertill.sources.index import StoredIndex
from tendertill.sources.lake import create_lake
from tendertill.sources.tables import read_masters, read_table, read_tables

REPORTING_YEAR = 2024


def read_all_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Read the previously loaded bill lines."""
    return read_table(spark, tables, "lake_lines")


def read_product_masters(spark: SparkSession, tables: str) -> Masters:
    """Read the product and category master tables."""
    return read_masters(spark, tables, "products", "product_categories")


def read_all_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Read the notices, repartitioning small inputs so text processing uses all cores."""
    return repartition_if_small(read_table(spark, tables, "notices"))


def read_all_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Read the labelled pairs."""
    return read_table(spark, tables, "labelled_pairs")


def read_archived_exports(spark: SparkSession, tables: str) -> exports.Exports:
    """Read the exports directly from the two archive tables."""
    csv_files, parquet_rows = read_tables(spark, tables, "till_files", "till_rows")
    return exports.from_archive(csv_files, repartition_if_small(parquet_rows))


def stage_landing_folder(spark: SparkSession, tables: str) -> str:
    """Restore the archived exports to a landing folder and return its path."""
    folder = new_scratch_path(spark, "landing")
    restore_exports(*read_tables(spark, tables, "till_files", "till_rows"), folder)
    return folder


def stage_lake(spark: SparkSession, tables: str) -> str:
    """Write the bill lines to a partitioned lake and return its root path."""
    root = new_scratch_path(spark, "lake")
    create_lake(read_all_lines(spark, tables), root)
    return root


def stage_landing_and_lake(spark: SparkSession, tables: str) -> list[str]:
    """Run ``stage_landing_folder`` and ``stage_lake`` concurrently and return both paths."""
    return run_concurrently(
        spark,
        lambda: stage_landing_folder(spark, tables),
        lambda: stage_lake(spark, tables),
    )


def stage_ledger_file(spark: SparkSession, tables: str) -> str:
    """Write the finance ledger as CSV and return its path."""
    path = new_scratch_path(spark, "ledger")
    write_csv(read_table(spark, tables, "finance_ledger"), path)
    return path


def stage_corpus_folder(
    spark: SparkSession, tables: str, with_pairs: bool = True
) -> str:
    """Write the notices and, optionally, the labelled pairs as a CSV corpus and return its path."""
    folder = new_scratch_path(spark, "corpus")
    write_tasks = [lambda: write_notices(read_table(spark, tables, "notices"), folder)]
    if with_pairs:
        write_tasks.append(lambda: write_pairs(read_all_pairs(spark, tables), folder))
    run_concurrently(spark, *write_tasks)
    return folder


def create_scratch_index(spark: SparkSession) -> StoredIndex:
    """Create an empty index in scratch storage."""
    return StoredIndex(spark, new_scratch_path(spark, "index"))
