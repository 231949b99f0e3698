"""Checksums for comparing two loads of the lake, and line key uniqueness checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertill.functions.amounts import coalesce_zero
from tendertill.functions.dates import year_and_month
from tendertill.schemas import LINE_KEY, STORE_MONTH_KEY

# The business columns of a line, excluding the till timestamp.
CHECKSUM_COLUMNS = (
    *LINE_KEY,
    "product_code",
    "qty",
    "unit_price",
    "line_type",
    "business_date",
)

# Number of independent 64-bit hashes computed for each row.
_HASHES_PER_ROW = 2


def checksum() -> Column:
    """Return an aggregate expression that hashes a multiset of lines into 64 hex digits.

    Row hashes are summed, so the checksum needs no sort and is independent of row order and file
    layout, while every duplicate row still contributes to it.
    """
    return _digest(_digest_parts())


def compute_lake_checksums(lines: DataFrame) -> DataFrame:
    """Compute the row count and checksum per store-month, plus a grand total with null keys."""
    part_names = ["row_count", *(f"lane_{index}" for index in range(_HASHES_PER_ROW))]
    monthly_parts = lines.groupBy("store_id", *year_and_month()).agg(
        *(part.alias(name) for part, name in zip(_digest_parts(), part_names))
    )
    grouping_keys = F.inline(F.array(F.struct(*STORE_MONTH_KEY), F.lit(None)))
    total_placeholder = lines.sparkSession.range(1, numPartitions=1).select()
    parts = [coalesce_zero(F.sum(name)) for name in part_names]
    return (
        monthly_parts.select(grouping_keys, *part_names)
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(*STORE_MONTH_KEY)
        .agg(parts[0].alias("row_count"), _digest(parts).alias("checksum"))
    )


def compute_lake_fingerprint(lines: DataFrame) -> DataFrame:
    """Return one row with the lake's row count, distinct line key count and checksum."""
    return lines.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct(*LINE_KEY)).alias("unique_line_keys"),
        checksum().alias("checksum"),
    )


def check_key_uniqueness(lines: DataFrame) -> DataFrame:
    """Return one row counting rows, distinct keys, duplicate keys and keys with conflicting rows."""
    content_hash = _row_hash(
        [name for name in lines.columns if name not in LINE_KEY], seed=0
    )
    key_stats = lines.groupBy(*LINE_KEY).agg(
        F.count("*").alias("rows"),
        (F.min(content_hash) != F.max(content_hash)).alias("conflicting"),
    )
    return key_stats.agg(
        coalesce_zero(F.sum("rows")).alias("total_rows"),
        F.count("*").alias("unique_line_keys"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.count_if("conflicting").alias("conflicting_keys"),
    )


def _row_hash(columns: list[str], seed: int) -> Column:
    """Hash the columns along with their null flags, because Spark's hash skips nulls."""
    return F.xxhash64(F.lit(seed), *columns, *(F.isnull(name) for name in columns))


def _digest_parts() -> list[Column]:
    hashes = (
        _row_hash(list(CHECKSUM_COLUMNS), seed) for seed in range(_HASHES_PER_ROW)
    )
    return [
        F.count("*"),
        *(coalesce_zero(F.sum(row_hash.cast("decimal(20,0)"))) for row_hash in hashes),
    ]


def _digest(parts: list[Column]) -> Column:
    return F.sha2(F.concat_ws("|", *parts), 256)
