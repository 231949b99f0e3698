"""Reader for the finance ledger, a manually maintained CSV file of month names and amounts."""

from pyspark.sql import DataFrame, SparkSession

from tendertill.operators.sales.reconciliation import parse_ledger_postings
from tendertill.schemas import TABLE_SCHEMAS
from tendertill.sources.csv_files import csv_reader


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse ledger postings, dropping rows with the wrong field count or no amount."""
    reader = csv_reader(spark, TABLE_SCHEMAS["finance_ledger"])
    return parse_ledger_postings(reader.csv(path, mode="DROPMALFORMED"))
