"""Point-in-time joins and validation for SCD Type 2 tables with inclusive start and end dates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertill.operators.joins import broadcast_if_small, row_bytes
from tendertill.runtime import materialize, materialize_with_metrics


class HistoryColumns(NamedTuple):
    """Column names of a versioned table: row ID, entity key (``owner``) and validity period."""

    row_id: str
    owner: str
    start: str
    end: str


class HistoryStats(NamedTuple):
    """The maximum version count per entity, and the total size of all versions in bytes."""

    longest_history: int
    size: int


PRODUCT_HISTORY = HistoryColumns("product_sk", "product_code", "valid_from", "valid_to")
PRICE_HISTORY = HistoryColumns(
    "revision_id", "product_sk", "effective_from", "effective_to"
)

# Entities with more versions than this are binned by date to limit the comparisons per fact.
LONG_HISTORY_THRESHOLD = 100


def materialize_versions(
    versions: DataFrame, history: HistoryColumns
) -> tuple[DataFrame, HistoryStats]:
    """Materialize an expensive-to-read master and collect its stats for ``join_point_in_time``."""
    with_counts = versions.withColumn(
        "versions", F.count("*").over(Window.partitionBy(history.owner))
    )
    materialized, metrics = materialize_with_metrics(
        with_counts, longest_history=F.max("versions"), size=F.sum(row_bytes(versions))
    )
    return materialized.drop("versions"), HistoryStats(
        *(metrics[name] or 0 for name in HistoryStats._fields)
    )


def join_point_in_time(
    facts: DataFrame,
    versions: DataFrame,
    history: HistoryColumns,
    how: str = "inner",
    day: str = "business_date",
    extent: HistoryStats | None = None,
) -> DataFrame:
    """Join each fact to every version of its entity that is valid on the fact's ``day``.

    This is an equi-join on the entity key with the period as a residual filter. Master tables grow
    with the business, so their size is checked first: small ones are broadcast, and large ones use
    a sort-merge join, where AQE splits skewed partitions. Pass only the required columns, since all
    count towards that size, and pass precomputed stats as ``extent`` if available.
    """
    entity_stats = versions.groupBy(history.owner).agg(
        F.count("*").alias("versions"),
        F.sum(row_bytes(versions)).alias("bytes"),
        F.min(history.start).alias("first_start"),
        F.max(history.start).alias("last_start"),
    )
    table_stats = entity_stats.agg(F.max("versions"), F.sum("bytes")).fillna(0)
    longest_history, size_bytes = extent or table_stats.first()
    join_keys = [history.owner]
    if longest_history > LONG_HISTORY_THRESHOLD:
        facts, versions = _with_time_slots(facts, versions, entity_stats, history, day)
        join_keys, size_bytes = [*join_keys, "time_slot"], None

    lookup = versions.withColumnsRenamed({key: f"its_{key}" for key in join_keys})
    join_conditions = [F.col(key) == F.col(f"its_{key}") for key in join_keys]
    join_conditions.append(F.col(day).between(F.col(history.start), F.col(history.end)))
    joined = facts.join(broadcast_if_small(lookup, size_bytes), join_conditions, how)
    return joined.drop("time_slot", *(f"its_{key}" for key in join_keys))


def with_products(
    lines: DataFrame,
    products: DataFrame,
    *extra_columns: str,
    how: str = "inner",
    extent: HistoryStats | None = None,
) -> DataFrame:
    """Join each line to the product versions valid on its date, including ``extra_columns``."""
    versions = products.select(*PRODUCT_HISTORY, *extra_columns)
    return join_point_in_time(lines, versions, PRODUCT_HISTORY, how, extent=extent)


def with_prices(
    lines_with_products: DataFrame, prices: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add ``selling_price`` to ``with_products`` output; a price can expire after its product."""
    versions = prices.select(*PRICE_HISTORY, "selling_price", *extra_columns)
    return join_point_in_time(lines_with_products, versions, PRICE_HISTORY)


def resolve_overlaps(versions: DataFrame, history: HistoryColumns) -> DataFrame:
    """Split periods so each day has one version, preferring the latest start, then the highest ID.

    Resolving overlaps in the master table means each fact matches at most one version, which
    avoids shuffling the facts to deduplicate them after the join.
    """
    row_id, entity_key, start, end = history
    boundaries = versions.select(
        entity_key, F.explode(F.array(start, F.date_add(end, 1))).alias("first_day")
    ).distinct()
    next_boundary = F.lead("first_day").over(
        Window.partitionBy(entity_key).orderBy("first_day")
    )
    intervals = boundaries.withColumn("last_day", F.date_sub(next_boundary, 1))
    attributes = [
        name for name in versions.columns if name not in (entity_key, start, end)
    ]
    return (
        join_point_in_time(intervals, versions, history, day="first_day")
        .groupBy(entity_key, "first_day", "last_day")
        .agg(F.max_by(F.struct(*attributes), F.struct(start, row_id)).alias("winner"))
        .select(
            entity_key,
            F.col("first_day").alias(start),
            F.col("last_day").alias(end),
            "winner.*",
        )
    )


def find_period_issues(versions: DataFrame, history: HistoryColumns) -> DataFrame:
    """Return the rows whose period is inverted, overlaps an earlier one or follows a gap."""
    periods = versions.select(
        F.col(history.row_id).alias("row_id"),
        F.col(history.owner).cast("string").alias("owner"),
        F.col(history.start).alias("start"),
        F.col(history.end).alias("end"),
    )
    start = F.col("start")
    end = F.col("end")
    max_prior_end = F.col("reach")

    # The window runs over distinct periods, so it is bounded by the date range, not the row count.
    # A row that duplicates an earlier row's period uses its own end date as the max prior end.
    preceding_window = (
        Window.partitionBy("owner")
        .orderBy("start", "row_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_periods = (
        periods.filter(start <= end)
        .groupBy("owner", "start", "end")
        .agg(F.min("row_id").alias("row_id"))
        .select(
            "row_id",
            F.max(end).over(preceding_window).alias("reach"),
            F.lit(True).alias("is_first"),
        )
    )
    with_prior_end = periods.join(distinct_periods, "row_id", "left").withColumn(
        "reach", F.when(F.col("is_first"), max_prior_end).otherwise(end)
    )

    def build_issue(issue_type: str, from_date: Column, to_date: Column) -> Column:
        return F.struct(
            F.lit(issue_type).alias("issue"),
            from_date.alias("from_date"),
            to_date.alias("to_date"),
        )

    issue = (
        F.when(start > end, build_issue("INVERTED", start, end))
        .when(
            start <= max_prior_end,
            build_issue("OVERLAP", start, F.least(end, max_prior_end)),
        )
        .when(
            start > max_prior_end + 1, build_issue("GAP", max_prior_end + 1, start - 1)
        )
    )
    return (
        with_prior_end.withColumn("found", issue)
        .filter(F.isnotnull("found"))
        .select("row_id", "owner", "found.*")
    )


def _with_time_slots(
    facts: DataFrame,
    versions: DataFrame,
    entity_stats: DataFrame,
    history: HistoryColumns,
    day: str,
) -> tuple[DataFrame, DataFrame]:
    """Bin long histories into time slots of about ten versions; all other entities use slot 0."""
    span_days = F.datediff("last_start", "first_start") + 1
    widths = entity_stats.withColumn(
        "width", F.ceil(10 * span_days / F.col("versions"))
    )
    slot_specs = broadcast_if_small(
        materialize(widths.filter(F.col("versions") > LONG_HISTORY_THRESHOLD))
    )

    def get_slot(date_col: str) -> Column:
        offset = F.datediff(F.least(date_col, "last_start"), "first_start")
        return F.coalesce(F.floor(offset / F.col("width")), F.lit(0))

    def assign_slots(df: DataFrame, slot_expr: Column) -> DataFrame:
        joined = df.join(slot_specs, history.owner, "left")
        return joined.select(*df.columns, slot_expr.alias("time_slot"))

    covered_slots = F.explode(
        F.sequence(get_slot(history.start), get_slot(history.end))
    )
    valid_versions = versions.filter(F.col(history.start) <= F.col(history.end))
    return assign_slots(facts, get_slot(day)), materialize(
        assign_slots(valid_versions, covered_slots)
    )
