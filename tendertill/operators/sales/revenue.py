"""Net revenue by store, period and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertill.functions.amounts import line_revenue, round_money, coalesce_zero
from tendertill.functions.dates import Period, month_name, year_and_month
from tendertill.operators.joins import prepare_lookup_table
from tendertill.operators.sales.periods import with_products
from tendertill.runtime import materialize

DISCOUNT_CODE = "DISC"


def compute_store_revenue(lines: DataFrame) -> DataFrame:
    """Compute net revenue per store."""
    return lines.groupBy("store_id").agg(_net_revenue())


def compute_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Compute net revenue per calendar month."""
    return (
        lines.groupBy(*year_and_month())
        .agg(month_name("month").alias("month_name"), _net_revenue())
        .withColumnRenamed("month", "month_number")
    )


def compute_daily_revenue(lines: DataFrame) -> DataFrame:
    """Compute line count, net revenue and latest ``ts`` per store-day. Supports streaming input."""
    return lines.groupBy("store_id", "business_date").agg(
        F.count("*").alias("line_count"), _net_revenue(), F.max("ts").alias("last_ts")
    )


def compute_store_performance(
    lines: DataFrame, stores: DataFrame, year: int
) -> DataFrame:
    """Compute each store's monthly revenue, change, YTD and regional rank by revenue per sq ft."""
    monthly_revenue = (
        Period.year(year)
        .of(lines)
        .groupBy("store_id", F.month("business_date").alias("month_number"))
        .agg(_net_revenue())
    )
    store_months = stores.withColumn(
        "month_number", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    revenue = F.col("revenue")
    area = F.col("floor_area_sqft")
    # Both operands are whole numbers, so equal ratios give identical doubles and share a rank.
    per_sqft = F.when(area > 0, (revenue * 100).cast("double") / (area * 100.0))
    store_window = Window.partitionBy("store_id").orderBy("month_number")
    rank_window = Window.partitionBy("region", "month_number").orderBy(per_sqft.desc())
    return (
        store_months.join(monthly_revenue, ["store_id", "month_number"], "left")
        .withColumn("revenue", coalesce_zero(revenue))
        .select(
            "store_id",
            "month_number",
            "region",
            "revenue",
            round_money(revenue - F.lag(revenue).over(store_window)).alias(
                "month_change"
            ),
            round_money(F.sum(revenue).over(store_window)).alias("year_to_date"),
            per_sqft.alias("revenue_per_sqft"),
            F.when(area > 0, F.rank().over(rank_window)).alias("region_rank"),
        )
    )


def rank_top_products(
    lines: DataFrame, products: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top products by revenue per category and month; ties go to the lower key."""
    product_revenue = (
        with_products(_aggregate_by_code_and_day(lines), products, "category_id")
        .groupBy(*year_and_month(), "category_id", "product_sk")
        .agg(round_money(F.sum("revenue")).alias("revenue"))
    )
    # Spark applies the row_number limit in each task before the shuffle, so even a skewed category
    # shuffles only the top N rows from each task.
    rank_window = Window.partitionBy("year", "month", "category_id").orderBy(
        F.desc("revenue"), "product_sk"
    )
    product_columns = ("product_sk", "product_code", "product_name")
    return (
        product_revenue.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(products.select(*product_columns), "product_sk")
        .select("year", "month", "category_id", "place", *product_columns, "revenue")
    )


def build_revenue_bridge(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build a monthly bridge from net revenue to the revenue shown in product-level reports."""
    version_counts = prepare_lookup_table(
        products.groupBy("product_code").agg(F.count("*").alias("versions"))
    )
    match_counts = (
        with_products(_aggregate_by_code_and_day(lines), products, how="left")
        .groupBy("product_code", "business_date", "revenue")
        .agg(F.count("product_sk").alias("matches"))
        .join(version_counts, "product_code", "left")
    )
    revenue = F.col("revenue")
    matches = F.col("matches")
    is_known_code = F.isnotnull("versions")
    is_discount = F.col("product_code").eqNullSafe(DISCOUNT_CODE)
    # Use low-precision operands so the multiplication preserves all five decimal places.
    matched_revenue = revenue.cast("decimal(30,5)") * matches.cast("decimal(7,0)")
    steps = {
        "net_revenue": revenue,
        "discount_revenue": F.when((matches == 0) & is_discount, revenue),
        "unknown_code_revenue": F.when(~is_known_code & ~is_discount, revenue),
        "out_of_period_revenue": F.when(
            (matches == 0) & is_known_code & ~is_discount, revenue
        ),
        "overlap_revenue": F.when(matches > 1, matched_revenue - revenue),
        "product_revenue": matched_revenue,
    }
    return match_counts.groupBy(*year_and_month()).agg(
        *(
            coalesce_zero(F.sum(step)).cast("decimal(38,5)").alias(name)
            for name, step in steps.items()
        )
    )


def compute_reissued_code_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue per product with a shared code, and what a code-only join misattributes."""
    reissued_codes = prepare_lookup_table(
        products.groupBy("product_code").count().filter(F.col("count") > 1)
    )
    daily_sales = materialize(
        _aggregate_by_code_and_day(
            lines.join(reissued_codes, "product_code", "left_semi")
        )
    )
    reissued_products = products.join(reissued_codes, "product_code", "left_semi")
    product_totals = (
        with_products(daily_sales, reissued_products)
        .groupBy("product_sk")
        .agg(F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue"))
    )
    code_totals = daily_sales.groupBy("product_code").agg(
        F.sum("revenue").alias("code_revenue")
    )
    return (
        reissued_products.join(product_totals, "product_sk", "left")
        .join(code_totals, "product_code", "left")
        .select(
            "product_sk",
            "product_code",
            "category_id",
            coalesce_zero("line_count").alias("line_count"),
            round_money(coalesce_zero("revenue")).alias("revenue"),
            round_money(coalesce_zero("code_revenue") - coalesce_zero("revenue")).alias(
                "misattributed_revenue"
            ),
        )
    )


def _net_revenue() -> Column:
    return round_money(F.sum(line_revenue())).alias("revenue")


def _aggregate_by_code_and_day(lines: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per product code and day to avoid join skew from hot keys."""
    return lines.groupBy("product_code", "business_date").agg(
        F.count("*").alias("line_count"),
        coalesce_zero(F.sum(line_revenue())).alias("revenue"),
    )
