"""Incrementally update revenue tables from a stream of bill lines.

Each job reuses the batch operator, so streaming and batch results stay consistent. No job sets a
watermark, because exports can arrive months late and must still be counted. The state holds exact
sums; only the output is rounded.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.functions.amounts import round_money
from tendertill.functions.dates import Period, year_and_month
from tendertill.operators.sales import bills, reconciliation, revenue, star
from tendertill.operators.sales.masters import Masters
from tendertill.runtime import settings
from tendertill.streaming.control import Queries, for_each_batch, start
from tendertill.streaming.keyed_table import KeyedTable

# Bills are never evicted from the state store, so keep it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_daily_revenue_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_daily_revenue``."""
    return KeyedTable(spark, f"{folder}/daily_revenue", ("store_id", "business_date"))


def get_dashboard_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_dashboard``, including the unrounded ``exact_revenue``."""
    return KeyedTable(spark, f"{folder}/dashboard_revenue", star.DASHBOARD_DIMENSIONS)


def get_bill_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_bills``."""
    return KeyedTable(spark, f"{folder}/bill_totals", bills.BILL_KEY)


def get_reconciliation_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``track_reconciliation``."""
    return KeyedTable(spark, f"{folder}/reconciliation", ("month_number",))


def track_daily_revenue(
    lines: DataFrame, folder: str, every: str | None = None
) -> Queries:
    """Incrementally update each store's daily line count and net revenue."""
    return _upsert_changes(
        revenue.compute_daily_revenue(lines),
        get_daily_revenue_table(lines.sparkSession, folder),
        every,
    )


def track_dashboard(
    lines: DataFrame, masters: Masters, year: int, folder: str, every: str | None = None
) -> Queries:
    """Append the year's lines to ``fact_sales`` and update the dashboard aggregates.

    Facts are partitioned by month only; also partitioning by store would create many small files
    per batch. Both queries are stateless in Spark, so adaptive query execution can optimize their
    product joins and split skewed product codes.
    """
    lines = Period.year(year).of(lines)
    fact_writer = (
        star.fact_rows(lines, masters["products"])
        .select("*", *year_and_month())
        .writeStream.partitionBy("year", "month")
        .format("parquet")
        .option("path", f"{folder}/fact_sales")
    )
    table = get_dashboard_table(lines.sparkSession, folder)
    dashboard_writer = for_each_batch(lines, partial(_add_to_dashboard, masters, table))
    return [
        *start(fact_writer, f"{folder}/fact_sales/_checkpoint", every),
        *start(dashboard_writer, table.checkpoint, every),
    ]


def track_bills(
    lines: DataFrame,
    folder: str,
    state_partitions: int | None = None,
    every: str | None = None,
) -> Queries:
    """Update each bill's totals and settlement status, even if its lines span multiple batches.

    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle
    partition count.
    """
    spark = lines.sparkSession
    totals_df = bills.compute_bill_totals(lines).drop("business_date", "difference")
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with settings(spark, _ROCKSDB_STATE_SETTINGS | shuffle_conf):
        return _upsert_changes(totals_df, get_bill_table(spark, folder), every)


def track_reconciliation(
    lines: DataFrame,
    ledger: DataFrame,
    year: int,
    folder: str,
    explained: Mapping[int, str] = reconciliation.EXPLAINED_MONTHS,
    every: str | None = None,
) -> Queries:
    """Update the monthly reconciliation as lines and ledger rows arrive in any order."""
    postings_df = reconciliation.parse_ledger_postings(ledger)
    monthly_df = reconciliation.reconcile(lines, postings_df, year, explained)
    return _upsert_changes(
        monthly_df, get_reconciliation_table(lines.sparkSession, folder), every
    )


def _add_to_dashboard(
    masters: Masters, table: KeyedTable, lines: DataFrame, batch_id: int
) -> None:
    """Add a batch to the totals as of the previous batch, so replays cannot double-count."""
    aggregates_df = star.dashboard_cells(star.categorize(lines, masters))
    increments_df = aggregates_df.withColumnRenamed("revenue", "exact_revenue")
    totals_df = (
        increments_df.withColumn("is_new", F.lit(True))
        .unionByName(
            table.read_before(batch_id, like=increments_df), allowMissingColumns=True
        )
        .groupBy(*table.keys)
        .agg(
            F.sum("exact_revenue").alias("exact_revenue"),
            F.bool_or("is_new").alias("changed"),
        )
    )
    rounded = round_money(F.col("exact_revenue")).alias("revenue")
    table.upsert(
        totals_df.filter("changed").select(*table.keys, rounded, "exact_revenue"),
        batch_id,
    )


def _upsert_changes(
    aggregates_df: DataFrame, table: KeyedTable, every: str | None
) -> Queries:
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(writer, table.checkpoint, every)
