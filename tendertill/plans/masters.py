"""Validate and load the retail master tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.operators.sales.masters import rule_violations, with_defaults
from tendertill.runtime import materialize, run_concurrently
from tendertill.sources.database import Database
from tendertill.sources.tables import read_masters, table_path


def load_masters(
    spark: SparkSession, source: str | Database, target: str | Database
) -> DataFrame:
    """Overwrite the four master tables in a directory or database, only if all pass validation.

    Returns the violation counts per table and whether the tables were loaded.
    """
    masters = with_defaults(read_masters(spark, source))
    report = materialize(rule_violations(masters))
    is_valid = report.filter("repeated_keys + null_rows + orphan_rows > 0").isEmpty()
    if is_valid:
        run_concurrently(
            spark,
            *(partial(_write_master, masters[name], target, name) for name in masters)
        )
    return report.withColumn("loaded", F.lit(is_valid))


def _write_master(table: DataFrame, target: str | Database, name: str) -> None:
    if isinstance(target, Database):
        target.write(table, name)
    else:
        table.write.mode("overwrite").parquet(table_path(target, name))
