"""Queries on net revenue, bills, missing days and the finance ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.functions.dates import Period
from tendertill.operators.sales import baskets, bills, coverage, reconciliation, revenue
from tendertill.plans import reports
from tendertill.queries.inputs import (
    REPORTING_YEAR,
    read_all_lines,
    read_archived_exports,
    stage_ledger_file,
    stage_lake,
)
from tendertill.runtime import materialize, new_scratch_path
from tendertill.sources.ledger import read_ledger
from tendertill.sources.tables import read_table, read_tables

# Days of the month held out of training to measure the revenue model's prediction error.
HELD_OUT_DAYS = (10, 20)


def store_month_revenue(
    spark: SparkSession,
    tables: str,
    store_id: str = "S05",
    period: Period = Period.month(REPORTING_YEAR, 10),
) -> DataFrame:
    """Compute net revenue for one store and month, reading only that lake partition."""
    return reports.store_period_revenue(
        spark, stage_lake(spark, tables), store_id, period
    )


def monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Compute chain-wide net revenue per calendar month, excluding tax and payment lines."""
    return revenue.compute_monthly_revenue(read_all_lines(spark, tables))


def store_performance(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compare stores by monthly revenue, growth and revenue per square foot."""
    return revenue.compute_store_performance(
        *read_tables(spark, tables, "lake_lines", "stores"), year
    )


def top_products_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten products by revenue for each category and month."""
    return revenue.rank_top_products(*_read_lines_and_products(spark, tables))


def revenue_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Break down the monthly difference between product-level revenue and net revenue."""
    return revenue.build_revenue_bridge(*_read_lines_and_products(spark, tables))


def reissued_code_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Split each reissued code's revenue by product.

    Also report the revenue that would be misattributed by a join that ignores validity dates.
    """
    return revenue.compute_reissued_code_revenue(
        *_read_lines_and_products(spark, tables)
    )


def bill_balance_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find bills whose payment is missing or differs from revenue plus tax."""
    return bills.find_unsettled_bills(read_all_lines(spark, tables))


def unmatched_voids(spark: SparkSession, tables: str) -> DataFrame:
    """Find voids that exceed the quantity sold on their bill and so understate revenue."""
    return bills.find_unmatched_voids(read_all_lines(spark, tables))


def approx_bill_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median and upper percentiles of bill value, per store and chain-wide."""
    return bills.estimate_bill_value_quantiles(read_all_lines(spark, tables))


def approx_distinct_bills(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct bill count for each category, per month and overall."""
    return bills.estimate_distinct_bills(*_read_lines_and_products(spark, tables))


def frequent_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Find frequent product itemsets with a minimum support of 5 bills and 0.1% of all bills."""
    return baskets.find_frequent_itemsets(*_read_lines_and_products(spark, tables))


def missing_export_days(spark: SparkSession, tables: str) -> DataFrame:
    """Find date ranges for which an open store has no bill lines in the lake."""
    return coverage.find_missing_date_ranges(
        *_load_daily_revenue_and_stores(spark, tables)
    )


def estimate_missing_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate revenue for missing days and for held-out days with known actuals."""
    is_held_out = F.dayofmonth("business_date").isin(*HELD_OUT_DAYS)
    return coverage.estimate_missing_revenue(
        *_load_daily_revenue_and_stores(spark, tables), is_held_out
    )


def read_finance_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ledger from CSV and return its valid postings with typed columns."""
    return read_ledger(spark, stage_ledger_file(spark, tables))


def finance_reconciliation(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Reconcile monthly till revenue against the ledger and classify the differences."""
    ledger_path = stage_ledger_file(spark, tables)
    results_path = new_scratch_path(spark, "reconciliation")
    return reports.reconcile_ledger(
        read_all_lines(spark, tables), ledger_path, year, results_path
    )


def explain_ledger_differences(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Break down each month's difference from the ledger by likely cause."""
    lines, ledger, stores = read_tables(
        spark, tables, "lake_lines", "finance_ledger", "stores"
    )
    postings = reconciliation.parse_ledger_postings(ledger)
    records = read_archived_exports(spark, tables).records
    return reconciliation.explain_differences(lines, postings, stores, records, year)


def _read_lines_and_products(spark: SparkSession, tables: str) -> list[DataFrame]:
    return read_tables(spark, tables, "lake_lines", "products")


def _load_daily_revenue_and_stores(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    daily_revenue = revenue.compute_daily_revenue(read_all_lines(spark, tables)).drop(
        "line_count", "last_ts"
    )
    return materialize(daily_revenue), read_table(spark, tables, "stores")
