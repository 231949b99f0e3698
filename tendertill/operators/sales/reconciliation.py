"""Reconcile till revenue with the finance ledger and explain any differences."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertill.functions import parsing
from tendertill.functions.amounts import line_revenue, round_money, coalesce_zero
from tendertill.functions.dates import Period, month_name, month_number
from tendertill.operators.joins import anti_join
from tendertill.operators.sales import coverage, exports, revenue
from tendertill.runtime import materialize, run_concurrently
from tendertill.schemas import LINE_KEY

MATCH = "MATCH"
UNEXPLAINED = "INVESTIGATE PIPELINE"

# Months whose difference finance has already explained, mapped to the reason.
EXPLAINED_MONTHS = {3: "REVENUE DEFINITION DIFFERENCE", 7: "SOURCE-DATA ISSUE"}

# A monthly difference below one currency unit is attributed to rounding.
_ROUNDING_LIMIT = 1


def parse_ledger_postings(ledger: DataFrame) -> DataFrame:
    """Parse the manually maintained ledger, dropping malformed rows. Supports streaming input."""
    amount = parsing.to_decimal(
        F.col("finance_revenue"), "decimal(18,2)", exponent=False
    )
    return ledger.select(
        "month_name",
        month_number("month_name").alias("month_number"),
        amount.alias("finance_revenue"),
    ).filter((F.col("month_name") != "") & F.isnotnull("finance_revenue"))


def reconcile(
    lines: DataFrame,
    postings: DataFrame,
    year: int,
    explained_months: Mapping[int, str] = EXPLAINED_MONTHS,
) -> DataFrame:
    """Classify the difference (finance minus till revenue) for each month present in both inputs.

    Ledger months have no year, so one year is reconciled at a time. Both inputs may be streaming
    DataFrames.
    """
    reasons = F.lit(
        [explained_months.get(month, UNEXPLAINED) for month in range(1, 13)]
    )
    classification = F.when(F.col("difference") == 0, MATCH).otherwise(
        F.element_at(reasons, F.col("month_number"))
    )
    return (
        _compute_monthly_totals(lines, postings, year)
        .filter(F.col("has_lines") & F.isnotnull("finance_revenue"))
        .drop("has_lines")
        .withColumn(
            "difference", round_money(F.col("finance_revenue") - F.col("lake_revenue"))
        )
        .withColumn("classification", classification)
    )


def explain_differences(
    lines: DataFrame,
    postings: DataFrame,
    stores: DataFrame,
    records: DataFrame,
    year: int,
) -> DataFrame:
    """Break down each month's difference by cause; ``attributed`` sums to that difference.

    ``evidence`` is the monthly amount of a till data discrepancy, signed as finance minus lake.
    Discrepancies also occur in months that reconcile, so only the excess over the range seen in
    those months is attributed, and only if it has the same sign as the difference. The residual is
    flagged ``is_remainder``. It has no supporting data, so its cause is assumed from its sign:
    invoices outside the tills if finance is higher, and missing postings if it is lower.
    """
    revenue_diff = round_money(
        coalesce_zero("finance_revenue") - coalesce_zero("lake_revenue")
    )
    monthly_totals = _compute_monthly_totals(lines, postings, year).withColumn(
        "difference", revenue_diff
    )
    discrepancies = (
        Period.year(year)
        .of(_find_till_discrepancies(lines, stores, records))
        .groupBy(F.month("business_date").alias("month_number"), "cause")
        .agg(round_money(F.sum("amount")).alias("evidence"))
    )
    difference = F.col("difference")
    is_reconciled = F.abs(difference) < _ROUNDING_LIMIT
    attributions = _attribute_differences(
        monthly_totals.join(discrepancies, "month_number", "left"), is_reconciled
    )

    month_columns = ("month_number", "month_name", "difference")
    remainder_cause = F.when(is_reconciled, "ROUNDING").when(
        difference > 0, "OUTSIDE_TILLS"
    )
    remainder = attributions.groupBy(*month_columns).agg(
        remainder_cause.otherwise("NOT_POSTED").alias("cause"),
        round_money(difference - F.sum("attributed")).alias("attributed"),
    )
    return (
        attributions.filter(F.isnotnull("cause"))
        .select(*month_columns, "cause", "evidence", "attributed")
        .unionByName(remainder, allowMissingColumns=True)
        .withColumn("is_remainder", F.isnull("evidence"))
    )


def _attribute_differences(
    discrepancies: DataFrame, is_reconciled: Column
) -> DataFrame:
    """Add ``attributed``: each monthly discrepancy's excess over the year's tolerance range.

    If a month's total excess is larger than its difference, the amounts are scaled down pro rata.
    """
    difference = F.col("difference")
    evidence = F.col("evidence")
    abs_revenue = F.abs(coalesce_zero("lake_revenue")).cast("double")
    cause_window = Window.partitionBy("cause")
    month_window = Window.partitionBy("month_number")

    tolerated_ratio = F.when(is_reconciled, F.try_divide(evidence, abs_revenue))
    lower_bound = (
        F.least(F.min(tolerated_ratio).over(cause_window), F.lit(0)) * abs_revenue
    )
    upper_bound = (
        F.greatest(F.max(tolerated_ratio).over(cause_window), F.lit(0)) * abs_revenue
    )
    excess = F.when(difference > 0, evidence - upper_bound).otherwise(
        lower_bound - evidence
    )
    with_excess = discrepancies.withColumn(
        "claim", F.greatest(F.when(~is_reconciled, excess), F.lit(0))
    )

    denominator = F.greatest(F.sum("claim").over(month_window), F.abs(difference))
    attributed = round_money(
        coalesce_zero(difference * F.try_divide("claim", denominator))
    )
    return materialize(with_excess.withColumn("attributed", attributed))


def _compute_monthly_totals(
    lines: DataFrame, postings: DataFrame, year: int
) -> DataFrame:
    """Sum lake and finance revenue by month, using a union rather than a join to allow streaming."""
    till_side = (
        Period.year(year)
        .of(lines)
        .select(
            F.month("business_date").alias("month_number"),
            line_revenue().alias("lake_revenue"),
            F.lit(True).alias("is_line"),
        )
    )
    finance_side = postings.select("month_number", "finance_revenue").dropna()
    return (
        till_side.unionByName(finance_side, allowMissingColumns=True)
        .groupBy("month_number")
        .agg(
            month_name("month_number").alias("month_name"),
            round_money(F.sum("lake_revenue")).alias("lake_revenue"),
            round_money(F.sum("finance_revenue")).alias("finance_revenue"),
            (F.count("is_line") > 0).alias("has_lines"),
        )
    )


def _find_till_discrepancies(
    lines: DataFrame, stores: DataFrame, records: DataFrame
) -> DataFrame:
    """Return ``(business_date, cause, amount)`` for revenue missing or overcounted in the lake."""
    records, daily_revenue = run_concurrently(
        lines.sparkSession,
        lambda: materialize(records),
        lambda: materialize(revenue.compute_daily_revenue(lines)),
    )
    unloaded = anti_join(
        materialize(exports.deduplicate_records(records)), lines, LINE_KEY
    )
    landed_days = records.select("store_id", "business_date").distinct()
    missing_exports = coverage.estimate_missing_revenue(daily_revenue, stores).join(
        landed_days, landed_days.columns, "left_anti"
    )
    corrections = (
        exports.find_resend_conflicts(records)
        .groupBy(*LINE_KEY, F.col("kept_business_date").alias("business_date"))
        .agg(
            F.max_by("revenue_delta", F.struct(*exports.DEDUP_ORDER)).alias(
                "last_delta"
            )
        )
    )
    duplicates = (
        lines.dropna(subset=LINE_KEY)
        .groupBy(*LINE_KEY, "business_date", "qty", "unit_price", "line_type")
        .count()
        .filter(F.col("count") > 1)
    )

    def to_discrepancies(df: DataFrame, cause: str, amount: Column) -> DataFrame:
        decimal_amount = coalesce_zero(amount).cast("decimal(38,5)")
        return df.select(
            "business_date", F.lit(cause).alias("cause"), decimal_amount.alias("amount")
        )

    return (
        to_discrepancies(missing_exports, "MISSING_EXPORTS", F.col("estimate"))
        .union(to_discrepancies(unloaded, "UNLOADED_EXPORTS", line_revenue()))
        .union(
            to_discrepancies(corrections, "DISCARDED_CORRECTIONS", F.col("last_delta"))
        )
        .union(
            to_discrepancies(
                duplicates, "REPEATED_LINES", line_revenue() * (1 - F.col("count"))
            )
        )
    )
