"""Bill-level totals, data quality checks and distribution statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertill.functions.amounts import (
    REVENUE_LINE_TYPES,
    line_amount,
    round_money,
    coalesce_zero,
)
from tendertill.operators.joins import (
    prepare_lookup_table,
    semi_join,
    null_safe_join_condition,
)
from tendertill.operators.sales.periods import with_products
from tendertill.runtime import materialize

BILL_KEY = ("store_id", "bill_no")
SETTLED = "SETTLED"

# A payment may be off by this much, since tax is rounded on the till.
SETTLEMENT_TOLERANCE = "0.01"

# Theta sketches of 2^14 entries are exact below that many bills and within about 1% above.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_EXACT_DOUBLE_LIMIT = 10**13


def compute_bill_totals(lines: DataFrame) -> DataFrame:
    """Compute each bill's revenue, tax, payment and settlement status. Supports streaming input."""
    by_bill = _filter_billed_lines(lines).groupBy(*BILL_KEY)
    totals = by_bill.agg(
        F.min("business_date").alias("business_date"),
        F.count("*").alias("line_count"),
        round_money(_sum_for_line_types(line_amount(), *REVENUE_LINE_TYPES)).alias(
            "revenue"
        ),
        round_money(_sum_for_line_types(line_amount(), "TAX")).alias("tax"),
        round_money(_sum_for_line_types(line_amount(), "TENDER")).alias("tendered"),
        F.count_if(F.col("line_type") == "TENDER").alias("payments"),
    )
    difference = round_money(F.col("tendered") - F.col("revenue") - F.col("tax"))
    status = (
        F.when(F.col("payments") == 0, "NO_TENDER")
        .when(
            F.abs(difference) > round_money(F.lit(SETTLEMENT_TOLERANCE)), "UNBALANCED"
        )
        .otherwise(SETTLED)
    )
    return totals.withColumns({"difference": difference, "status": status}).drop(
        "payments"
    )


def find_unsettled_bills(lines: DataFrame) -> DataFrame:
    """Return bills with a missing or mismatched payment, a sign of lost or duplicate lines."""
    return (
        compute_bill_totals(lines)
        .filter(F.col("status") != SETTLED)
        .drop("line_count")
        .withColumnRenamed("status", "issue")
    )


def find_unmatched_voids(lines: DataFrame) -> DataFrame:
    """Return items whose voided quantity exceeds the quantity sold on that bill at that price.

    Voids are rare, so they are aggregated first and only the sales of voided items are grouped.
    """
    item_key = (*BILL_KEY, "product_code", "unit_price")

    def sum_quantity(df: DataFrame, line_type: str, sign: int, alias: str) -> DataFrame:
        total = coalesce_zero(F.sum(F.col("qty") * sign)).cast("decimal(38,3)")
        return (
            df.filter(F.col("line_type") == line_type)
            .groupBy(*item_key)
            .agg(total.alias(alias))
        )

    voided = materialize(
        sum_quantity(_filter_billed_lines(lines), "VOID", -1, "voided_qty")
    )
    sold = sum_quantity(semi_join(lines, voided, item_key), "SALE", 1, "sold_qty")
    return (
        voided.alias("voided")
        .join(
            sold.alias("sold"),
            null_safe_join_condition("voided", "sold", item_key),
            "left",
        )
        .select(*(f"voided.{name}" for name in item_key), "sold_qty", "voided_qty")
        .withColumn("sold_qty", coalesce_zero("sold_qty"))
        .filter(F.col("voided_qty") > F.col("sold_qty"))
    )


def estimate_bill_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of bill value, per store and overall.

    Each result is the exact value of a bill. Spark's sketch stores doubles, which lose cent
    precision on very large bills. If an estimate is that large, a second pass ranks the bills by
    their offset from it.
    """
    scope = F.explode(F.array("store_id", F.lit(None))).alias("store_id")
    bill_values = materialize(
        compute_bill_totals(lines).select("store_id", "revenue")
    ).select(scope, "revenue")
    quantiles = materialize(
        _find_quantile_bills(
            bill_values.withColumns(dict.fromkeys(_QUANTILES, F.lit(0)))
        )
    )
    if quantiles.filter(
        F.greatest(*map(F.abs, _QUANTILES)) > _EXACT_DOUBLE_LIMIT
    ).isEmpty():
        return quantiles
    return _find_quantile_bills(_join_on_scope(bill_values, quantiles.drop("bills")))


def get_purchase_lines(
    lines: DataFrame, products: DataFrame, *product_columns: str
) -> DataFrame:
    """Return sale lines that have a bill number, joined to the products their codes referred to."""
    return with_products(
        _filter_billed_lines(lines).filter(F.col("line_type") == "SALE"),
        products,
        *product_columns,
    )


def estimate_distinct_bills(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct bills per category and month, with subtotals under null keys.

    Distinct counts are not additive, but sketches are mergeable: they are built once at the finest
    grain and merged to produce the subtotals.
    """
    sketches = (
        get_purchase_lines(lines, products, "category_id")
        .groupBy("category_id", F.trunc("business_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.theta_sketch_agg(F.xxhash64(*BILL_KEY), _SKETCH_BITS).alias("sketch"),
        )
    )
    return sketches.cube("category_id", "month_start").agg(
        F.sum("line_count").alias("line_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "bills"
        ),
    )


def _find_quantile_bills(bill_values: DataFrame) -> DataFrame:
    """Find the bill value at each quantile by sketching offsets from that quantile's column."""
    revenue = F.col("revenue")
    offsets = {name: (revenue - F.col(name)).cast("double") for name in _QUANTILES}
    approx_offsets = (
        F.percentile_approx(offsets[name], quantile, _QUANTILE_ACCURACY).alias(
            f"{name}_offset"
        )
        for name, quantile in _QUANTILES.items()
    )
    exact_values = (
        F.min(F.when(offset >= F.col(f"{name}_offset"), revenue)).alias(name)
        for name, offset in offsets.items()
    )
    with_estimates = _join_on_scope(
        bill_values, bill_values.groupBy("store_id").agg(*approx_offsets)
    )
    return with_estimates.groupBy("store_id").agg(
        F.count("*").alias("bills"), *exact_values
    )


def _join_on_scope(bill_values: DataFrame, scope_stats: DataFrame) -> DataFrame:
    lookup = prepare_lookup_table(scope_stats.withColumnRenamed("store_id", "scope"))
    return bill_values.join(lookup, F.col("store_id").eqNullSafe(F.col("scope"))).drop(
        "scope"
    )


def _filter_billed_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.isnotnull("bill_no"))


def _sum_for_line_types(value: Column, *line_types: str) -> Column:
    return coalesce_zero(F.sum(F.when(F.col("line_type").isin(*line_types), value)))
