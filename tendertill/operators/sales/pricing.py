"""Compare sales with the list prices in effect on their business date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertill.functions.amounts import amount_if_revenue, line_amount, round_money
from tendertill.functions.dates import Period, year_and_month
from tendertill.operators.joins import never_broadcast
from tendertill.operators.sales.periods import (
    PRICE_HISTORY,
    PRODUCT_HISTORY,
    join_point_in_time,
    with_prices,
    with_products,
    resolve_overlaps,
)
from tendertill.runtime import materialize, run_concurrently
from tendertill.schemas import LINE_KEY


def join_historical_prices(
    lines: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Join each line to its product and list price, dropping lines that are missing either."""
    lines_with_products = with_products(
        _filter_by_period(lines, period), products, "product_name"
    )
    return with_prices(lines_with_products, prices).select(
        *LINE_KEY,
        "product_code",
        "business_date",
        "product_sk",
        "product_name",
        F.col("selling_price").alias("historical_price"),
        "effective_from",
        "effective_to",
    )


def compute_list_price_revenue(
    lines: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Compute monthly revenue at list prices.

    Prices depend only on product code and date, so quantities are aggregated before the joins.
    """
    daily_quantities = (
        _filter_by_period(lines, period)
        .groupBy("product_code", "business_date")
        .agg(F.sum(amount_if_revenue(F.col("qty"))).alias("qty"))
    )
    return (
        with_prices(with_products(daily_quantities, products), prices)
        .groupBy(*year_and_month())
        .agg(
            round_money(F.sum(line_amount("selling_price"))).alias("historical_revenue")
        )
    )


def compute_price_variance(
    lines: DataFrame, products: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compare till prices with list prices and legal maximum prices (MRP) per store and month."""
    sales = lines.filter(F.col("line_type") == "SALE").dropna(
        subset=["qty", "unit_price"]
    )
    products, prices = _resolve_history_overlaps(products, prices)
    priced_sales = with_prices(with_products(sales, products), prices, "mrp")
    markup = F.col("unit_price") - F.col("selling_price")
    return priced_sales.groupBy("store_id", *year_and_month()).agg(
        F.count("*").alias("priced_lines"),
        F.count_if(markup < 0).alias("lines_under"),
        F.count_if(markup > 0).alias("lines_over"),
        F.count_if(F.col("unit_price") > F.col("mrp")).alias("lines_above_mrp"),
        round_money(F.sum(F.col("qty") * markup)).alias("price_variance"),
    )


def build_price_timeline(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Build each code's maximal date ranges with the same product and price revision, if any.

    Overlaps are resolved by latest start, then highest ID; the overridden version resumes when the
    overlap ends. A code's ranges never overlap, so a point-in-time join to them cannot fan out.
    """
    products, prices = _resolve_history_overlaps(products, prices)
    product_codes = never_broadcast(
        products.select("product_sk", "product_code").distinct()
    )

    def get_boundaries(periods: DataFrame, start_col: str, end_col: str) -> DataFrame:
        boundary = F.explode(F.array(start_col, F.date_add(end_col, 1))).alias(
            "from_date"
        )
        return periods.select("product_code", boundary)

    price_boundaries = get_boundaries(
        prices.join(product_codes, "product_sk"), "effective_from", "effective_to"
    )
    boundaries = price_boundaries.union(
        get_boundaries(products, "valid_from", "valid_to")
    ).distinct()
    for versions, history in ((products, PRODUCT_HISTORY), (prices, PRICE_HISTORY)):
        boundaries = join_point_in_time(
            boundaries, versions, history, "left", day="from_date"
        )

    # Each code has one row per distinct date, so window partitions are bounded by the date range.
    date_window = Window.partitionBy("product_code").orderBy("from_date")
    state = F.struct("product_sk", "revision_id")
    price_columns = ("revision_id", "selling_price", "mrp")
    return (
        boundaries.withColumn(
            "is_change", ~state.eqNullSafe(F.lag(state).over(date_window))
        )
        .filter("is_change")
        .withColumn("to_date", F.date_sub(F.lead("from_date").over(date_window), 1))
        .filter(F.isnotnull("product_sk"))
        .select("product_code", "from_date", "to_date", "product_sk", *price_columns)
    )


def _resolve_history_overlaps(
    products: DataFrame, prices: DataFrame
) -> list[DataFrame]:
    """Resolve overlaps in the product and price histories and materialize both."""
    return run_concurrently(
        products.sparkSession,
        lambda: materialize(
            resolve_overlaps(products.select(*PRODUCT_HISTORY), PRODUCT_HISTORY)
        ),
        lambda: materialize(resolve_overlaps(prices, PRICE_HISTORY)),
    )


def _filter_by_period(lines: DataFrame, period: Period | None) -> DataFrame:
    return period.of(lines) if period else lines
