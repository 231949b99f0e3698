"""Queries that replay the tables through the streaming jobs and return the final state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tendertill.queries.inputs import REPORTING_YEAR, read_product_masters
from tendertill.runtime import new_scratch_path
from tendertill.sources.lake import read_lake
from tendertill.sources.tables import read_tables
from tendertill.streaming import ingest, notices, revenue
from tendertill.streaming.control import replay

# Each replay batch contains a third of all notices, so more shards would not reduce the data read.
_BACKFILL_SHARDS = 1


def stream_till_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the till exports in arrival order and return the resulting lake."""
    lake_root = new_scratch_path(spark, "lake")
    source_tables = read_tables(spark, tables, "till_files", "till_rows")
    replay(
        partial(ingest.track_exports, lake_root=lake_root),
        source_tables,
        arrived_at="received_at",
    )
    return read_lake(spark, lake_root)


def stream_daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the line items in arbitrary order and return daily revenue per store."""
    folder = new_scratch_path(spark, "daily")
    job = partial(revenue.track_daily_revenue, folder=folder)
    replay(job, read_tables(spark, tables, "lake_lines"))
    return revenue.get_daily_revenue_table(spark, folder).read()


def stream_dashboard_revenue(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Stream the line items into the fact and dashboard tables and return the dashboard."""
    folder = new_scratch_path(spark, "warehouse")
    masters = read_product_masters(spark, tables)
    job = partial(revenue.track_dashboard, masters=masters, year=year, folder=folder)
    replay(job, read_tables(spark, tables, "lake_lines"))
    return revenue.get_dashboard_table(spark, folder).read().drop("exact_revenue")


def stream_bill_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Stream each bill's line items across micro-batches and return its totals and status."""
    folder = new_scratch_path(spark, "bills")
    replay(
        partial(revenue.track_bills, folder=folder),
        read_tables(spark, tables, "lake_lines"),
    )
    return revenue.get_bill_table(spark, folder).read()


def stream_finance_reconciliation(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Stream the line items and ledger rows and return the monthly reconciliation."""
    folder = new_scratch_path(spark, "reconciliation")
    job = partial(revenue.track_reconciliation, year=year, folder=folder)
    replay(job, read_tables(spark, tables, "lake_lines", "finance_ledger"))
    return revenue.get_reconciliation_table(spark, folder).read()


def stream_lsh_index(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the notices in publication order and return the LSH index with bucket sizes."""
    folder = new_scratch_path(spark, "index")
    job = partial(notices.track_index, folder=folder, shards=_BACKFILL_SHARDS)
    replay(job, read_tables(spark, tables, "notices"), arrived_at="published_at")
    return notices.read_memberships_with_sizes(spark, folder)


def stream_duplicate_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the notices in publication order and return the reported near-duplicate pairs."""
    folder = new_scratch_path(spark, "alerts")
    job = partial(notices.track_duplicates, folder=folder, shards=_BACKFILL_SHARDS)
    replay(job, read_tables(spark, tables, "notices"), arrived_at="published_at")
    return notices.alerts(spark, folder).drop("batch")
