"""Detect days with a missing store export and impute their revenue.

The input is the result of ``revenue.compute_daily_revenue``, which has one row per store and day
regardless of line count. Materialize it first, as it is read several times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HELD_OUT = "HELD_OUT"
MISSING = "MISSING"

# Shrinkage strength: with this many observed days, a factor and its neutral prior have equal weight.
_PRIOR_DAYS = 10


def find_missing_date_ranges(daily_revenue: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the maximal date ranges, within the lake's span, in which an open store has no lines."""
    lake_start, lake_end = (
        daily_revenue.select(agg_func("business_date")).scalar()
        for agg_func in (F.min, F.max)
    )
    expected = stores.select(
        "store_id", F.greatest("opened_on", lake_start).alias("since")
    )
    observed = daily_revenue.join(expected, "store_id").filter(
        F.col("business_date") >= F.col("since")
    )

    # A sentinel day after the lake's last date closes each store's trailing gap.
    days = observed.select(
        "store_id", "since", F.col("business_date").alias("day")
    ).unionByName(expected.withColumn("day", lake_end + 1))
    previous_day = F.lag("day").over(Window.partitionBy("store_id").orderBy("day"))
    return (
        days.select(
            "store_id",
            F.coalesce(previous_day + 1, "since").alias("first_day"),
            (F.col("day") - 1).alias("last_day"),
        )
        .withColumn("days", F.datediff("last_day", "first_day") + 1)
        .filter(F.col("days") > 0)
    )


def estimate_missing_revenue(
    daily_revenue: DataFrame, stores: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Estimate revenue for missing days and observed days that ``held_out`` excludes from training.

    The model multiplies a baseline daily revenue by store, weekday and month factors. Each is a
    median, so that an outlier such as one institutional order does not distort a store's level.
    """
    observed = daily_revenue.join(stores, "store_id", "left_semi").select(
        "store_id",
        "business_date",
        F.when(F.lit(False) if held_out is None else held_out, HELD_OUT).alias("kind"),
        F.coalesce("revenue", F.lit(0)).alias("actual"),
    )
    missing = find_missing_date_ranges(daily_revenue, stores).select(
        "store_id",
        F.explode(F.sequence("first_day", "last_day")).alias("business_date"),
        F.lit(MISSING).alias("kind"),
    )
    training_revenue = F.when(F.isnull("kind"), F.col("actual").cast("double"))
    baseline_revenue = F.coalesce(
        observed.select(F.median(training_revenue)).scalar(), F.lit(0.0)
    )

    days = observed.unionByName(missing, allowMissingColumns=True).withColumn(
        "estimate",
        _shrunk_median(training_revenue, F.col("store_id"), baseline_revenue),
    )
    for seasonal_key in (F.weekday("business_date"), F.trunc("business_date", "month")):
        factor = _shrunk_median(
            F.try_divide(training_revenue, "estimate"), seasonal_key, F.lit(1.0)
        )
        days = days.withColumn("estimate", F.col("estimate") * factor)
    return days.filter(F.isnotnull("kind"))


def _shrunk_median(value: Column, group_key: Column, prior: Column) -> Column:
    """Return the group median shrunk towards ``prior``, more strongly for smaller samples."""
    window = Window.partitionBy(group_key)
    weight = F.count(value).over(window) / (F.count(value).over(window) + _PRIOR_DAYS)
    return prior + F.coalesce(
        weight * (F.percentile(value, 0.5).over(window) - prior), F.lit(0.0)
    )
