"""Test revenue rules on synthetic sales lines and approximate reports against exact results."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tendertill.operators.sales import (
    baskets,
    bills,
    coverage,
    exports,
    reconciliation,
    revenue,
)
from tendertill.queries import revenue_sql, warehouse_sql
from tendertill.queries import revenue as queries
from tendertill.runtime import materialize
from tendertill.sources.ledger import read_ledger
from tendertill.sources.tables import read_tables
from tests.support import (
    SqlTables,
    assert_rows,
    make_export_csv,
    write_text_files,
    make_table,
    collect_row_counts,
)


def make_ledger_postings(spark, **amounts):
    rows = (
        {"month_name": month, "finance_revenue": amount}
        for month, amount in amounts.items()
    )
    return reconciliation.parse_ledger_postings(
        make_table(spark, "finance_ledger", *rows)
    )


def test_revenue_preserves_signs_and_rounds_after_aggregation(spark):
    lines = make_table(
        spark,
        "lake_lines",
        *[{"qty": "0.333", "unit_price": "0.05"}] * 3,
        {"line_type": "RETURN", "qty": "-1"},
        {"line_type": "DISCOUNT", "unit_price": "-2"},
        *(
            {"line_type": excluded_type}
            for excluded_type in ("TAX", "TENDER", "sale", None)
        ),
        {"store_id": "S02", "qty": None},
        {"store_id": "S03", "qty": "-0.5", "unit_price": "0.01"},
    )
    assert_rows(
        revenue.compute_store_revenue(lines),
        [("S01", Decimal("-11.95")), ("S02", None), ("S03", Decimal("-0.01"))],
    )


def test_reconciliation_prioritizes_matches_and_flags_one_cent_differences(spark):
    rows = ({"business_date": f"2024-{month:02d}-01"} for month in (1, 3, 5, 7))
    lines = make_table(spark, "lake_lines", *rows, {"business_date": "2023-03-01"})
    ledger = make_ledger_postings(
        spark, JANUARY="10.01", march="10.004", July="12", August="1"
    )
    assert_rows(
        reconciliation.reconcile(lines, ledger, 2024).select(
            "month_name", "classification"
        ),
        [
            ("January", "INVESTIGATE PIPELINE"),
            ("March", "MATCH"),
            ("July", "SOURCE-DATA ISSUE"),
        ],
    )


def test_malformed_ledger_rows_are_skipped(spark, tmp_path):
    # Synthetic ledger with typical manual data entry errors.
    rows = [
        "month,finance_revenue",
        "May,1.005",
        "May",
        "May,12,400.00",
        "May,1e3",
        ",5",
        " May, 2 ",
    ]
    data_dir = write_text_files(
        tmp_path, {"ledger.csv": "\r\n".join([*rows, rows[0], 'June,"3"'])}
    )
    assert_rows(
        read_ledger(spark, f"{data_dir}/ledger.csv"),
        [("May", 5, Decimal("1.01")), (" May", None, 2), ("June", 6, 3)],
    )


def test_attributes_each_injected_discrepancy_to_its_cause(spark):
    rows = [
        {"business_date": f"2024-{month:02d}-01", "line_no": month}
        for month in range(1, 7)
    ]
    lines = make_table(spark, "lake_lines", *rows, rows[3])
    texts = {
        "SALES_S01_20240201.csv": make_export_csv(("NEW", 1, 7)),
        "SALES_S01_20240301.csv": make_export_csv(("B1", 3, 10)),
        "SALES_S01_20240301__R1.csv": make_export_csv(("B1", 3, 14)),
    }
    files = make_table(
        spark,
        "till_files",
        *({"file_name": n, "csv_text": t} for n, t in texts.items()),
    )
    records = exports.from_archive(files, make_table(spark, "till_rows")).records
    ledger = make_ledger_postings(
        spark, January="10.01", February="20", March="14", April="10", May="510"
    )
    attributions = reconciliation.explain_differences(
        lines, ledger, make_table(spark, "stores"), records, 2024
    )
    assert_rows(
        attributions.filter("attributed != 0").select(
            "month_number", "cause", "attributed"
        ),
        [
            (1, "ROUNDING", Decimal("0.01")),
            (2, "UNLOADED_EXPORTS", 7),
            (2, "OUTSIDE_TILLS", 3),
            (3, "DISCARDED_CORRECTIONS", 4),
            (4, "REPEATED_LINES", -10),
            (5, "OUTSIDE_TILLS", 500),
            (6, "NOT_POSTED", -10),
        ],
    )


def test_detects_missing_store_days_and_estimates_their_revenue(spark):
    days = (date(2024, 6, 1) + timedelta(n) for n in range(61))
    missing_store_days = {("S02", date(2024, 7, day)) for day in (9, 10, 11)}
    lines = (
        {
            "store_id": store,
            "business_date": day,
            "bill_no": str(day),
            "unit_price": "100",
        }
        for day in days
        for store in ("S01", "S02")
        if (store, day) not in missing_store_days
    )
    empty_archive = make_table(spark, "till_files"), make_table(spark, "till_rows")
    attributions = reconciliation.explain_differences(
        make_table(spark, "lake_lines", *lines),
        make_ledger_postings(spark, June="6000", July="6250"),
        make_table(spark, "stores", {}, {"store_id": "S02"}),
        exports.from_archive(*empty_archive).records,
        2024,
    )
    assert_rows(
        attributions.filter("month_number = 7").select(
            "cause", "attributed", "is_remainder"
        ),
        [("MISSING_EXPORTS", 300, False), ("OUTSIDE_TILLS", 50, True)],
    )


def test_attributions_sum_to_monthly_difference(spark, tables):
    by_month = queries.explain_ledger_differences(spark, tables).groupBy(
        "month_number", "difference"
    )
    totals = by_month.agg(F.sum("attributed").alias("attributed")).collect()
    assert len(totals) == 12 and all(
        month.attributed == month.difference for month in totals
    )


def test_bill_quantiles_preserve_precision_for_large_values(spark):
    bill = make_table(
        spark, "lake_lines", {"qty": "99999.001", "unit_price": "9999999999.99"}
    )
    value = Decimal("999990009999000.01")
    assert_rows(
        bills.estimate_bill_value_quantiles(bill),
        [(s, 1, *[value] * 3) for s in ("S01", None)],
    )


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_bill_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    values = defaultdict(list)
    tables = request.getfixturevalue(folder)
    for store, value in SqlTables(tables).fetch(
        f"SELECT store_id, revenue FROM ({revenue_sql.BILL_TOTALS}) ORDER BY 2"
    ):
        values[store].append(value)
        values[None].append(value)
    rows = queries.approx_bill_quantiles(spark, tables).collect()
    assert {row.store_id: row.bills for row in rows} == {
        s: len(v) for s, v in values.items()
    }
    for store, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = (
                rank for rank, value in enumerate(values[store], 1) if value == estimate
            )
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)


def test_approx_distinct_bills_are_close_to_exact_counts(spark, tables, sql):
    exact_counts = sql.fetch(f"""
        SELECT category_id, date_trunc('month', business_date)::DATE AS month_start, count(*),
               count(DISTINCT (store_id, bill_no))
        FROM lake_lines l JOIN {warehouse_sql.PRODUCT_POINT_IN_TIME_JOIN}
        WHERE line_type = 'SALE' AND bill_no IS NOT NULL GROUP BY CUBE (category_id, month_start)
    """)
    estimates = {
        row[:2]: row for row in queries.approx_distinct_bills(spark, tables).collect()
    }
    assert len(estimates) == len(exact_counts)
    for category, month, line_count, bill_count in exact_counts:
        assert estimates[category, month].line_count == line_count
        assert abs(estimates[category, month].bills - bill_count) <= 0.05 * bill_count


def test_high_cardinality_bill_estimate_ignores_duplicates_and_partitioning(spark):
    line = make_table(spark, "lake_lines", {})
    products = make_table(spark, "products", {})
    bill_numbers = F.sequence(F.lit(1), F.lit(100_000)).cast("array<string>")
    lines = line.withColumn("bill_no", F.explode(bill_numbers))
    baseline = bills.estimate_distinct_bills(lines, products).first().bills
    assert abs(baseline - 100_000) < 3_000
    assert (
        bills.estimate_distinct_bills(lines.union(lines).repartition(7), products)
        .first()
        .bills
        == baseline
    )


def test_frequent_itemset_support_includes_very_large_baskets(spark):
    codes = [f"P{key}" for key in range(1500)]
    products = (
        {"product_sk": key, "product_code": code} for key, code in enumerate(codes)
    )
    transactions = [
        codes,
        ["P2", "P9", "P10"],
        *(codes[i : i + 2] for i in range(0, 1500, 2)),
    ]
    lines = (
        {"bill_no": str(n), "product_code": c}
        for n, bill in enumerate(transactions)
        for c in bill
    )
    itemsets = baskets.find_frequent_itemsets(
        make_table(spark, "lake_lines", *lines),
        make_table(spark, "products", *products),
        2,
    )
    expected = [
        "2,9",
        "2,10",
        "9,10",
        "2,9,10",
        *(f"{i},{i + 1}" for i in range(0, 1500, 2)),
    ]
    assert_rows(
        itemsets,
        [(keys, keys.count(",") + 1, 2, 2 / len(transactions)) for keys in expected],
    )


def test_revenue_model_outperforms_store_mean_without_holdout_leakage(
    spark, tables, sql
):
    estimates = materialize(queries.estimate_missing_revenue(spark, tables))
    [(baseline_error, held_out_days, missing_days)] = sql.fetch(f"""
        SELECT avg(abs(revenue - usual)), count(*),
               (SELECT sum(days) FROM ({revenue_sql.MISSING_DATE_RANGES}))
        FROM (SELECT day(business_date) IN (10, 20) AS held_out, revenue,
                     avg(revenue) FILTER (NOT held_out) OVER (PARTITION BY store_id) AS usual
              FROM ({revenue_sql.DAILY_REVENUE}) SEMI JOIN stores USING (store_id))
        WHERE held_out
    """)
    counts_by_kind = collect_row_counts(
        estimates.filter("estimate IS NOT NULL"), "kind"
    )
    assert counts_by_kind == {("HELD_OUT",): held_out_days, ("MISSING",): missing_days}
    assert (
        estimates.selectExpr("avg(abs(actual - estimate))").first()[0] < baseline_error
    )

    lines, stores = read_tables(spark, tables, "lake_lines", "stores")
    is_held_out = F.dayofmonth("business_date").isin(*queries.HELD_OUT_DAYS)
    perturbed_lines = lines.withColumn(
        "qty", F.when(is_held_out, 500).otherwise(F.col("qty"))
    )
    daily_revenue = materialize(revenue.compute_daily_revenue(perturbed_lines))
    refit_estimates = coverage.estimate_missing_revenue(
        daily_revenue, stores, is_held_out
    )
    assert collect_row_counts(refit_estimates.drop("actual")) == collect_row_counts(
        estimates.drop("actual")
    )
