"""Read and write CSV files with headers, using options that round-trip values losslessly."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tendertill.operators.joins import prepare_lookup_table
from tendertill.runtime import materialize, run_concurrently

Reports = dict[str, DataFrame]

# Use standard CSV quoting. By default, Spark escapes with backslashes, trims whitespace on write
# and drops NUL characters next to quotes.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def csv_reader(
    spark: SparkSession, schema: str, keep_empty_text: bool = True
) -> DataFrameReader:
    """Return a CSV reader that parses unquoted empty fields as null.

    With ``keep_empty_text``, quoted empty fields stay empty strings. Spark reads both as null
    unless given a different null marker, so a random one that will not occur in the data is used.
    """
    null_marker = uuid.uuid4().hex if keep_empty_text else ""
    return spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, nullValue=null_marker
    )


def write_csv(frame: DataFrame, folder: str) -> None:
    """Create or overwrite a folder of CSV files, one per partition, named in partition order."""
    frame.write.mode("overwrite").options(**_DIALECT).csv(
        folder, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def read_in_order(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a report, adding a 1-based row ``position`` across its files in file name order.

    Empty strings are read as null. A single task reads each file, so its row IDs are consecutive.
    """
    df = csv_reader(spark, schema, keep_empty_text=False).csv(folder)
    metadata_columns = {
        "file": F.col("_metadata.file_name"),
        "number": F.monotonically_increasing_id(),
    }
    numbered_df = materialize(df.withColumns(metadata_columns))
    file_stats = numbered_df.groupBy("file").agg(
        F.count("*").alias("count"), F.max("number").alias("last")
    )
    offset = F.sum("count").over(Window.orderBy("file")) - F.col("last")
    joined_df = numbered_df.join(
        prepare_lookup_table(file_stats.select("file", offset.alias("shift"))), "file"
    )
    return joined_df.select(
        (F.col("number") + F.col("shift")).alias("position"), *df.columns
    )


def write_reports(reports: Reports, folder: str) -> None:
    """Write each report as CSV to a subfolder named after it, concurrently as most are small."""
    spark = next(iter(reports.values())).sparkSession
    write_actions = (
        partial(write_csv, report, f"{folder}/{name}")
        for name, report in reports.items()
    )
    run_concurrently(spark, *write_actions)
