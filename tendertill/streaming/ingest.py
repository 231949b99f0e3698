"""Incrementally ingest exports into the lake, with the same result as a full reload.

The lake itself serves as the state: each line records its source file and row. There is no
watermark, so both original and resent exports may arrive arbitrarily late.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.operators.joins import (
    broadcast_if_small,
    never_broadcast,
    null_safe_join_condition,
)
from tendertill.operators.sales import exports
from tendertill.operators.sales.exports import DEDUP_ORDER, Exports
from tendertill.plans import ingest
from tendertill.runtime import materialize, run_concurrently
from tendertill.schemas import LINE_KEY
from tendertill.sources import lake, partitions, storage
from tendertill.sources.landing import LandingFolder
from tendertill.streaming.control import Queries, for_each_batch, start
from tendertill.streaming.keyed_table import KeyedTable


def watch_folder(
    spark: SparkSession, export_folder: str, lake_root: str, every: str | None = None
) -> Queries:
    """Upsert new or appended-to files from a landing folder, using the batch load's reader.

    Spark's file source skips some file names and cannot split a file, so the stream here only
    triggers polling. Each trigger compares the folder listing with the table of loaded files.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = for_each_batch(ticks, partial(_load_new_files, export_folder, lake_root))
    return start(writer, f"{lake_root}/_checkpoint", every)


def track_exports(
    csv_files: DataFrame,
    parquet_rows: DataFrame,
    lake_root: str,
    every: str | None = None,
) -> Queries:
    """Upsert a stream of whole-file CSV contents and a stream of Parquet rows into the lake."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        csv_df = batch_df.filter("csv_text IS NOT NULL")
        parquet_df = batch_df.filter("csv_text IS NULL")
        _load_batch(exports.from_archive(csv_df, parquet_df), lake_root, batch_id)

    combined_stream = csv_files.unionByName(parquet_rows, allowMissingColumns=True)
    return start(
        for_each_batch(combined_stream, process_batch),
        f"{lake_root}/_checkpoint",
        every,
    )


def _load_new_files(
    export_folder: str, lake_root: str, tick: DataFrame, batch_id: int
) -> None:
    folder = LandingFolder(tick.sparkSession, export_folder)
    manifest = KeyedTable(
        tick.sparkSession, f"{lake_root}/_checkpoint/files", ["stored_name"]
    )
    listing_df = folder.listing()
    loaded_files_df = never_broadcast(manifest.read_before(batch_id, like=listing_df))
    new_files_df = materialize(
        listing_df.join(loaded_files_df, listing_df.columns, "left_anti")
    )
    if not new_files_df.isEmpty():
        _load_batch(folder.read(new_files_df), lake_root, batch_id)
        manifest.upsert(new_files_df, batch_id)


def _load_batch(batch: Exports, lake_root: str, batch_id: int) -> None:
    rejects_path = f"{ingest.rejects_folder(lake_root)}_by_batch/batch={batch_id}"
    lines, _ = run_concurrently(
        batch.files.sparkSession,
        lambda: materialize(exports.deduplicate_records(batch.records)),
        lambda: ingest.write_rejects(batch.files, rejects_path),
    )
    _upsert_lines(lines, lake_root, f"{lake_root}/_checkpoint/evictions/{batch_id}")


def _upsert_lines(lines: DataFrame, lake_root: str, journal_path: str) -> None:
    """Delete stored rows superseded by the materialized ``lines``, then append the new rows.

    Only the few partitions with superseded rows are rewritten. Overwriting a partition is not
    atomic, so its rows are first written to ``journal_path``. If a committed journal already
    exists, its deletes are completed first.
    """
    spark = lines.sparkSession
    if storage.is_committed(spark, journal_path):
        _delete_superseded(spark, journal_path, lake_root)

    flagged_df = _flag_superseded(ingest.rivals(lines, lake_root), lines)
    matched_df = flagged_df.filter(F.isnotnull("outranked"))
    status_df = materialize(
        matched_df.select(*LINE_KEY, "year", "month", "outranked").distinct()
    )
    if affected := partitions.store_months(status_df.filter("outranked")):
        stored_df = lake.read_stored(
            spark, lake_root, {partition.store_id for partition in affected}
        )
        affected_df = stored_df.filter(partitions.in_partitions(affected))
        storage.publish(_flag_superseded(affected_df, lines), journal_path)
        _delete_superseded(spark, journal_path, lake_root)

    retained_df = broadcast_if_small(status_df.filter(~F.col("outranked"))).alias(
        "held"
    )
    inserts_df = lines.alias("new").join(
        retained_df, null_safe_join_condition("new", "held", LINE_KEY), "left_anti"
    )
    partitions.append_rows(lake.as_stored(inserts_df), lake_root)


def _flag_superseded(stored_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add an ``outranked`` flag marking stored rows superseded by a matching row in ``lines``.

    The flag is null for unmatched rows. A stored row with an unknown source is never superseded.
    """
    new, old = (
        F.struct(*(f"{side}.{name}" for name in DEDUP_ORDER)) for side in ("new", "old")
    )
    incoming_df = broadcast_if_small(lines.select(*LINE_KEY, *DEDUP_ORDER)).alias("new")
    return (
        stored_df.alias("old")
        .join(incoming_df, null_safe_join_condition("old", "new", LINE_KEY), "left")
        .select(
            "old.*", F.when(F.isnotnull("new.file_name"), new < old).alias("outranked")
        )
    )


def _delete_superseded(spark: SparkSession, journal_path: str, lake_root: str) -> None:
    """Rewrite the partitions recorded in the journal without their superseded rows."""
    flagged_df = spark.read.schema(f"{lake.STORED_SCHEMA}, outranked boolean").parquet(
        journal_path
    )
    retained_df = flagged_df.filter("outranked IS NOT TRUE").drop("outranked")
    partitions.rewrite_partitions(
        retained_df, lake_root, partitions.store_months(flagged_df)
    )
