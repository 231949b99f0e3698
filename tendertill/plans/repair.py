"""Deduplicate a stored lake by line key and quarantine the duplicates.

A repair first writes a journal of every row in the affected store-months, with duplicates flagged.
The quarantine and the lake are then both rewritten from that journal alone, so a repair that is
interrupted at any point is completed by the next run without losing or duplicating rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.operators.joins import (
    prepare_lookup_table,
    semi_join,
    null_safe_join_condition,
)
from tendertill.runtime import materialize, run_concurrently
from tendertill.schemas import LINE_KEY
from tendertill.sources import lake, partitions, storage
from tendertill.sources.partitions import StoreMonth

_JOURNAL_SCHEMA = f"{lake.STORED_SCHEMA}, is_surplus boolean"


def repair_keys(
    spark: SparkSession, lake_root: str, quarantine_root: str
) -> set[StoreMonth]:
    """Keep the row with the earliest business date per key, and return the rewritten partitions.

    All other rows are quarantined unchanged. Partitions with no rows to remove are not rewritten.
    No other job may write to the lake until an interrupted repair has been rerun.
    """
    repair_dirs = storage.child_names(spark, f"{quarantine_root}/journal")
    rewritten = (
        _apply_journal(spark, lake_root, quarantine_root, repair_dirs[-1])
        if repair_dirs
        else set()
    )

    lines = lake.read_stored(spark, lake_root)
    duplicate_keys = materialize(lines.groupBy(*LINE_KEY).count().filter("count > 1"))
    if not (
        candidate_partitions := partitions.store_months(
            semi_join(lines, duplicate_keys, LINE_KEY)
        )
    ):
        return rewritten
    flagged = _flag_duplicates(
        lines.filter(partitions.in_partitions(candidate_partitions))
    )
    partition_filter = partitions.in_partitions(
        partitions.store_months(flagged.filter("is_surplus"))
    )
    repair_dir = f"repair={len(repair_dirs):06d}"
    storage.publish(
        flagged.filter(partition_filter), f"{quarantine_root}/journal/{repair_dir}"
    )
    return rewritten | _apply_journal(spark, lake_root, quarantine_root, repair_dir)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Read the quarantined rows, each with the number of the ``repair`` that removed it."""
    return storage.read_or_empty(
        spark, f"{quarantine_root}/rows", f"{lake.STORED_SCHEMA}, repair int"
    )


def _flag_duplicates(lines: DataFrame) -> DataFrame:
    """Flag duplicates as ``is_surplus``. Rows get unique IDs first to tell exact duplicates apart."""
    with_ids = materialize(lines.withColumn("number", F.monotonically_increasing_id()))
    earliest_id = F.min(F.struct("business_date", "number"))["number"].alias(
        "kept_number"
    )
    key_stats = with_ids.groupBy(*LINE_KEY).agg(
        earliest_id, F.count("*").alias("copies")
    )
    retained_ids = prepare_lookup_table(key_stats.filter("copies > 1")).alias("winners")
    is_duplicate = F.coalesce(F.col("number") != F.col("kept_number"), F.lit(False))
    return (
        with_ids.alias("rows")
        .join(
            retained_ids, null_safe_join_condition("rows", "winners", LINE_KEY), "left"
        )
        .select(
            *(f"rows.{name}" for name in lines.columns),
            is_duplicate.alias("is_surplus"),
        )
    )


def _apply_journal(
    spark: SparkSession, lake_root: str, quarantine_root: str, repair_dir: str
) -> set[StoreMonth]:
    """Apply a journal, skipping it if it is uncommitted or already applied."""
    journal_path = f"{quarantine_root}/journal/{repair_dir}"
    if not storage.is_committed(spark, journal_path) or storage.exists(
        spark, f"{journal_path}/_APPLIED"
    ):
        return set()
    journal = spark.read.schema(_JOURNAL_SCHEMA).parquet(journal_path)
    duplicates, deduped = (
        journal.filter(predicate).drop("is_surplus")
        for predicate in ("is_surplus", "!is_surplus")
    )
    affected_partitions = partitions.store_months(journal)
    run_concurrently(
        spark,
        lambda: storage.publish(duplicates, f"{quarantine_root}/rows/{repair_dir}"),
        lambda: partitions.rewrite_partitions(deduped, lake_root, affected_partitions),
    )
    storage.write_text(spark, f"{journal_path}/_APPLIED", "")
    return affected_partitions
