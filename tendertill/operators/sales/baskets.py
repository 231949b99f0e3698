"""Market basket analysis: find products that are frequently bought together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertill.operators.joins import prepare_lookup_table
from tendertill.operators.sales.bills import BILL_KEY, get_purchase_lines
from tendertill.runtime import create_local_dataframe, materialize, repartition_if_small

_UNLIMITED_ITEMSET_SIZE = 2**31 - 1

# Baskets that share a product are mined in a single task only if they total at most this many items.
_ITEMS_PER_TASK = 1_000_000


def find_frequent_itemsets(
    lines: DataFrame,
    products: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return the itemsets of two or more products that meet ``min_baskets`` and ``min_support``.

    Infrequent products are filtered out before each bill's items are collected. This bounds the
    basket size by the number of frequent products, however many lines the bill has.
    """
    items = materialize(
        get_purchase_lines(lines, products).select(*BILL_KEY, "product_sk").distinct()
    )
    total_baskets = items.select(*BILL_KEY).distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))

    frequent_products = (
        items.groupBy("product_sk").count().filter(F.col("count") >= min_count)
    )
    baskets = (
        items.join(prepare_lookup_table(frequent_products), "product_sk", "left_semi")
        .groupBy(*BILL_KEY)
        .agg(F.collect_list("product_sk").alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )
    itemsets = _mine_itemsets(materialize(baskets), min_count).filter(
        F.size("items") > 1
    )
    return itemsets.select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "product_sks"
        ),
        F.size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def _mine_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets that occur in at least ``min_count`` baskets.

    PrefixSpan on single-element sequences finds the same itemsets as FP-growth. Unlike FP-growth,
    it keeps the baskets of a very frequent product distributed, and builds no FP-tree that could
    overflow the stack on a long bill.
    """
    basket_count = baskets.count()
    if basket_count < min_count:
        return create_local_dataframe(
            baskets.sparkSession, [], "items array<bigint>, baskets bigint"
        )

    # PrefixSpan rounds minSupport up to a count; subtracting 0.5 makes that count exactly min_count.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / basket_count,
        maxPatternLength=_UNLIMITED_ITEMSET_SIZE,
        maxLocalProjDBSize=_ITEMS_PER_TASK,
    )
    sequences = repartition_if_small(baskets).select(F.array("items").alias("sequence"))
    patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    return patterns.select(
        F.col("sequence")[0].alias("items"), F.col("freq").alias("baskets")
    )
