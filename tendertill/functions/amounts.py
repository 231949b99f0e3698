"""Billing rules for line amounts, revenue and monetary rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line types that count as revenue. TAX and TENDER (payment) lines do not.
REVENUE_LINE_TYPES = ("SALE", "RETURN", "DISCOUNT", "VOID")


def line_amount(price_col: str = "unit_price") -> Column:
    """Return quantity times price. Returns, voids and discounts are already negative."""
    return F.col("qty") * F.col(price_col)


def amount_if_revenue(value: Column) -> Column:
    """Return ``value`` for revenue line types and 0 for all others, including unknown types."""
    return F.when(F.col("line_type").isin(*REVENUE_LINE_TYPES), value).otherwise(0)


def line_revenue() -> Column:
    """Return unrounded line revenue, or null for a revenue line missing its quantity or price."""
    return amount_if_revenue(line_amount())


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def round_money(amount: Column) -> Column:
    """Round an exact amount to two decimal places, half away from zero."""
    return amount.cast("decimal(38,2)")
