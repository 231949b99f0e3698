"""Validate, parse and deduplicate raw till exports into typed sales lines.

A *raw record* has ``file_name``, ``row_no`` and the seven till fields as strings. A *typed record*
has those fields cast to their types, plus the ``store_id`` and ``business_date`` of its file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertill.functions import delimited, parsing
from tendertill.functions.amounts import line_revenue, coalesce_zero
from tendertill.operators.joins import never_broadcast, null_safe_join_condition
from tendertill.runtime import materialize, get_shuffle_partitions, repartition_if_small
from tendertill.schemas import LINE_KEY, TILL_FIELDS

# Captures the store ID and business date from an export's file name.
EXPORT_NAME_PATTERN = r"SALES_(S[0-9]{2})_([0-9]{8})"

# Maps the alternative column names used by some tills to the canonical field names.
FIELD_ALIASES = {
    "item_code": "product_code",
    "quantity": "qty",
    "rate": "unit_price",
    "type": "line_type",
    "txn_time": "ts",
}

FILE_COLUMNS = ("file_name", "file_format", "store_id", "business_date", "status")

OK = "OK"
IGNORED = "IGNORED"

# Deduplication keeps the first record in this order, so originals take precedence over resends.
DEDUP_ORDER = ("file_name", "row_no")

_CONTENT_COLUMNS = (
    "product_code",
    "qty",
    "unit_price",
    "line_type",
    "ts",
    "business_date",
)

_LINES_PER_CHUNK = 1000
_LONG_TEXT_BYTES = 64 * 2**10


class Exports(NamedTuple):
    """Export files with their validation status, and the typed records of the valid files."""

    files: DataFrame
    records: DataFrame


def from_archive(csv_files: DataFrame, parquet_rows: DataFrame) -> Exports:
    """Build ``Exports`` from a table of CSV file contents and a table of Parquet file rows."""
    header = delimited.first_line(F.col("csv_text")).alias("header")
    csv_meta = csv_files.select("file_name", F.lit("csv").alias("file_format"), header)
    parquet_meta = parquet_rows.select(
        "file_name", F.lit("parquet"), F.lit(None)
    ).distinct()
    files = with_statuses(
        csv_meta.union(parquet_meta).withColumn("defect", F.lit(None))
    )
    parquet_raw = parquet_rows.withColumn("instant", F.lit(None).cast("timestamp"))
    return Exports(
        files.select(*FILE_COLUMNS),
        build_typed_records(parse_csv_records(csv_files), parquet_raw),
    )


def parse_header_layout(header: Column) -> Column:
    """Parse a CSV header into its separator and the positions of the seven till fields."""
    return delimited.header_layout(header, TILL_FIELDS, FIELD_ALIASES)


def with_statuses(files: DataFrame) -> DataFrame:
    """Add the remaining ``FILE_COLUMNS`` to ``(file_name, file_format, header, defect)``.

    ``header`` is a CSV file's first line, and ``defect`` is a Parquet file's validation error.
    """
    is_missing_column = (F.col("file_format") == "csv") & ~delimited.is_complete(
        parse_header_layout(F.col("header"))
    )
    status = (
        F.when(~F.endswith("file_name", F.concat(F.lit("."), "file_format")), IGNORED)
        .when(F.isnull("store_id"), "BAD_NAME")
        .when(F.isnull("business_date"), "BAD_DATE")
        .when(is_missing_column, "MISSING_COLUMN")
        .otherwise(F.coalesce("defect", F.lit(OK)))
    )
    return _with_store_and_date(files).withColumn("status", status)


def parse_csv_records(csv_files: DataFrame) -> DataFrame:
    """Parse ``(file_name, csv_text)`` rows into raw records, detecting each file's dialect.

    Large files are split into chunks of lines and repartitioned so they are parsed in parallel.
    """
    file_lines = csv_files.select(
        "file_name", delimited.text_lines(F.col("csv_text")).alias("lines")
    )
    chunk_starts = F.sequence(F.lit(0), F.size("lines") - 1, F.lit(_LINES_PER_CHUNK))

    def chunk_files(predicate: Column) -> DataFrame:
        valid_starts = F.when(delimited.is_complete(F.col("layout")), chunk_starts)
        return (
            file_lines.filter(predicate)
            .withColumn("layout", parse_header_layout(F.get("lines", 0)))
            .withColumn("first_row", F.explode(valid_starts))
            .withColumn(
                "lines", F.slice("lines", F.col("first_row") + 1, _LINES_PER_CHUNK)
            )
        )

    is_large = F.octet_length("csv_text") > _LONG_TEXT_BYTES
    large_file_chunks = chunk_files(is_large).repartition(
        get_shuffle_partitions(csv_files.sparkSession)
    )
    return extract_fields(
        repartition_if_small(chunk_files(~is_large)).union(large_file_chunks)
    )


def extract_fields(chunks: DataFrame) -> DataFrame:
    """Extract raw records from ``(file_name, layout, first_row, lines)``; row 0 is the header."""
    lines = chunks.select(
        "*", F.posexplode_outer("lines").alias("offset", "line")
    ).withColumn("row_no", F.col("first_row") + F.col("offset"))
    tokenized = lines.filter(F.col("row_no") > 0).withColumn(
        "fields", delimited.split_fields(F.col("line"), F.col("layout.separator"))
    )
    values = F.transform(
        "layout.positions", lambda pos: delimited.unquote(F.get("fields", pos - 1))
    )
    return tokenized.withColumn("values", values).select(
        "file_name",
        F.col("row_no").cast("bigint"),
        *(
            F.col("values")[index].alias(field)
            for index, field in enumerate(TILL_FIELDS)
        ),
    )


def cast_fields(raw: DataFrame) -> DataFrame:
    """Cast the numeric fields and trim the codes. ``bill_no`` is left unchanged."""
    return raw.withColumns(
        {
            "line_no": parsing.to_whole_number(F.col("line_no")),
            "product_code": parsing.trim(F.col("product_code")),
            "qty": parsing.to_decimal(F.col("qty"), "decimal(12,3)"),
            "unit_price": parsing.to_decimal(F.col("unit_price"), "decimal(12,2)"),
            "line_type": F.upper(parsing.trim(F.col("line_type"))),
        }
    )


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Parse ``ts`` as a UTC timestamp, detecting the format per row."""
    return raw.withColumn("ts", parsing.to_instant(F.col("ts")))


def line_key() -> Column:
    """Return the composite key ``bill_no|line_no``, or null if either part is null."""
    return F.concat("bill_no", F.lit("|"), F.col("line_no").cast("string"))


def build_typed_records(csv_raw: DataFrame, parquet_raw: DataFrame) -> DataFrame:
    """Build typed records from files with valid names, keeping rows but nulling invalid values.

    Parquet records also have an ``instant``, which is used if the file stores a native timestamp.
    """
    from_csv = csv_raw.filter(F.col("file_name").endswith(".csv"))
    from_parquet = parquet_raw.filter(F.col("file_name").endswith(".parquet"))
    raw = from_csv.unionByName(
        from_parquet.select(*DEDUP_ORDER, *TILL_FIELDS, "instant"), True
    )
    typed = parse_timestamps(
        cast_fields(_with_store_and_date(raw).filter(F.isnotnull("business_date")))
    )
    return typed.withColumn("ts", F.coalesce("instant", "ts")).drop("instant")


def get_records_and_rejects(exports: Exports) -> DataFrame:
    """Return every record with status OK, plus one status-only row per rejected or ignored file."""
    records = exports.records.select(
        *DEDUP_ORDER, F.lit(OK).alias("status"), *TILL_FIELDS
    )
    rejects = exports.files.filter(F.col("status") != OK).select("file_name", "status")
    return records.unionByName(rejects, allowMissingColumns=True)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return the first record for each line key, with the key's record count as ``copies``.

    Uses an aggregate rather than a window, so each task shuffles only one record per key no matter
    how often a line was resent.
    """
    first_record = F.min_by(
        F.struct(*DEDUP_ORDER, *_CONTENT_COLUMNS), F.struct(*DEDUP_ORDER)
    )
    return (
        records.groupBy(*LINE_KEY)
        .agg(first_record.alias("first"), F.count("*").alias("copies"))
        .select(*LINE_KEY, "first.*", "copies")
    )


def audit_files(exports: Exports) -> DataFrame:
    """Count raw, kept, removed and bad-value rows per valid file; a null name marks the total."""
    has_bad_value = (
        F.isnull("line_no") | F.isnull("qty") | F.isnull("unit_price") | F.isnull("ts")
    )
    records = materialize(
        exports.records.select(*LINE_KEY, "file_name", has_bad_value.alias("damaged"))
    )
    valid_files = exports.files.filter(F.col("status") == OK).select(
        "file_name", F.lit(1).alias("file")
    )
    input_rows = records.select("file_name", "damaged")
    deduped = records.groupBy(*LINE_KEY).agg(F.min("file_name").alias("file_name"))
    events = (
        valid_files.unionByName(input_rows, allowMissingColumns=True)
        .unionByName(
            deduped.select("file_name", F.lit(1).alias("kept")),
            allowMissingColumns=True,
        )
        .withColumn("file_name", F.explode(F.array("file_name", F.lit(None))))
    )
    total_placeholder = records.sparkSession.range(1, numPartitions=1).select()
    return (
        events.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("file").alias("files"),
            F.count("damaged").alias("raw_rows"),
            F.count("kept").alias("kept_rows"),
            (F.count("damaged") - F.count("kept")).alias("removed_rows"),
            F.count_if("damaged").alias("bad_value_rows"),
        )
    )


def find_resend_conflicts(records: DataFrame) -> DataFrame:
    """Return dropped duplicates that differ from the kept record, with their revenue delta.

    ``kept_business_date`` is the date under which the line is stored in the lake.
    """
    records = materialize(records)
    revenue = coalesce_zero(line_revenue())
    deduped = (
        deduplicate_records(records)
        .filter(F.col("copies") > 1)
        .withColumn("revenue", revenue)
    )
    changed_fields = [
        F.when(~null_safe_join_condition("copy", "kept", [field]), field)
        for field in _CONTENT_COLUMNS
    ]
    return (
        records.withColumn("revenue", revenue)
        .alias("copy")
        .join(
            never_broadcast(deduped).alias("kept"),
            null_safe_join_condition("copy", "kept", LINE_KEY),
        )
        .select(
            *(f"copy.{name}" for name in DEDUP_ORDER + LINE_KEY),
            F.col("kept.file_name").alias("kept_file_name"),
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
            (F.col("copy.revenue") - F.col("kept.revenue")).alias("revenue_delta"),
            F.col("kept.business_date").alias("kept_business_date"),
        )
        .filter(F.col("changed_fields") != "")
    )


def _with_store_and_date(df: DataFrame) -> DataFrame:
    """Add the store and date from the file name, not ``ts``, since bills can run past midnight."""
    store_id, date_str = (
        F.regexp_extract("file_name", EXPORT_NAME_PATTERN, group) for group in (1, 2)
    )
    return df.withColumns(
        {
            "store_id": F.nullif(store_id, F.lit("")),
            "business_date": parsing.to_compact_date(date_str),
        }
    )
