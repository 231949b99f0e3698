"""Readers for the input tables, stored as ``<name>.parquet`` in a single folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tendertill.operators.sales.masters import MASTER_RULES, Masters
from tendertill.schemas import TABLE_SCHEMAS
from tendertill.sources.database import Database

# By default, a file stream ignores files more than a week older than the latest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table in ``folder``."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, folder, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream a table from the Parquet files arriving in ``path``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**ANY_FILE_AGE)
        .parquet(path)
    )


def read_masters(
    spark: SparkSession, source: str | Database, *table_names: str
) -> Masters:
    """Read the given master tables (all four by default) from a folder or a database."""

    def read_master(table_name: str) -> DataFrame:
        if isinstance(source, Database):
            return source.read(spark, table_name).to(
                StructType.fromDDL(TABLE_SCHEMAS[table_name])
            )
        return read_table(spark, source, table_name)

    return {
        table_name: read_master(table_name)
        for table_name in table_names or MASTER_RULES
    }
