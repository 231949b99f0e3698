"""One hand-calculated test case per report, to validate both the code and its SQL."""

from datetime import date

import pytest

from tendertill.functions.dates import OPEN_END_DATE
from tendertill.operators.notices import boilerplate, labels
from tendertill.operators.sales import bills, coverage, pricing, revenue
from tendertill.runtime import create_local_dataframe, materialize, settings
from tests.support import assert_rows, make_table


def day(month, day_of_month=1):
    return date(2024, month, day_of_month)


def make_sales(spark, *rows):
    """Build sales lines from ``(product_code, business_date, unit_price[, store_id])`` tuples."""
    columns = "product_code", "business_date", "unit_price", "store_id"
    return make_table(spark, "lake_lines", *(dict(zip(columns, row)) for row in rows))


def make_price_revisions(spark, *rows):
    columns = (
        "revision_id",
        "product_sk",
        "effective_from",
        "effective_to",
        "selling_price",
    )
    return make_table(
        spark, "price_revisions", *(dict(zip(columns, row)) for row in rows)
    )


@pytest.fixture(scope="module")
def reissued(spark):
    """Return products where code P1 maps to product 1 through March and product 2 from March on."""
    original_product = {"valid_from": day(2), "valid_to": day(3, 31)}
    return make_table(
        spark, "products", original_product, {"product_sk": 2, "valid_from": day(3)}
    )


@pytest.fixture(scope="module")
def scores(spark):
    january_rows = [
        ("same", 0.9),
        ("different", 0.6),
        ("same", 0.4),
        ("different", 0.1),
    ]
    december_rows = [("same", 0.45), ("same", 0.5), ("different", 0.2)]
    dated_rows = [(*row, day(1)) for row in january_rows] + [
        (*row, day(12)) for row in december_rows
    ]
    scores_df = create_local_dataframe(
        spark, dated_rows, "label string, jaccard_5 double, adjudicated_on date"
    )
    return scores_df.selectExpr("*", "0d AS jaccard_3")


def test_store_performance(spark):
    stores_df = make_table(
        spark, "stores", {}, {"store_id": "S02", "floor_area_sqft": 10}
    )
    lines_df = make_sales(
        spark, ("P1", day(1), "50"), ("P1", day(2), "80"), ("P1", day(2), "20", "S02")
    )
    february_df = revenue.compute_store_performance(lines_df, stores_df, 2024).filter(
        "month_number = 2"
    )
    assert_rows(
        february_df.drop("month_number", "region"),
        [("S01", 80, 30, 130, 0.8, 2), ("S02", 20, 20, 20, 2.0, 1)],
    )


def test_top_products(spark):
    product_rows = ({"product_sk": n, "product_code": f"P{n}"} for n in (1, 2, 3))
    lines_df = make_sales(
        spark, ("P1", day(1), "5"), ("P2", day(1), "5"), *[("P3", day(1), "3")] * 2
    )
    top_products_df = revenue.rank_top_products(
        lines_df, make_table(spark, "products", *product_rows), places=2
    )
    assert_rows(
        top_products_df.select("place", "product_sk", "revenue"), [(1, 3, 6), (2, 1, 5)]
    )


def test_revenue_bridge(spark, reissued):
    march_rows = ("P1", day(3), "100"), ("DISC", day(3), "-7"), ("P9", day(3), "20")
    bridge_df = revenue.build_revenue_bridge(
        make_sales(spark, ("P1", day(1), "3"), *march_rows), reissued
    )
    assert_rows(
        bridge_df, [(2024, 1, 3, 0, 0, 3, 0, 0), (2024, 3, 113, -7, 20, 0, 100, 200)]
    )


def test_reissued_code_revenue(spark, reissued):
    lines_df = make_sales(
        spark, ("P1", day(2), "1"), ("P1", day(3), "20"), ("P1", day(4), "300")
    )
    revenue_df = revenue.compute_reissued_code_revenue(lines_df, reissued).drop(
        "product_code", "category_id"
    )
    assert_rows(revenue_df, [(1, 2, 21, 300), (2, 2, 320, 1)])


def test_unmatched_voids(spark):
    rows = [
        ("SALE", "2", "10"),
        ("VOID", "-3", "10"),
        ("VOID", "-1", "9"),
        ("SALE", "1", "8"),
    ]
    rows += [("VOID", "-1", "8")]
    line_rows = (dict(zip(("line_type", "qty", "unit_price"), row)) for row in rows)
    unmatched_df = bills.find_unmatched_voids(
        make_table(spark, "lake_lines", *line_rows)
    )
    assert_rows(
        unmatched_df.select("unit_price", "sold_qty", "voided_qty"),
        [(10, 2, 3), (9, 0, 1)],
    )


def test_till_price_variance(spark, reissued):
    prices_df = make_price_revisions(
        spark, (1, 1, day(1), OPEN_END_DATE, "99"), (2, 2, day(1), OPEN_END_DATE, "10")
    )
    lines_df = make_sales(
        spark, *(("P1", day(3), price) for price in ("9", "10", "11", "15"))
    )
    assert_rows(
        pricing.compute_price_variance(lines_df, reissued, prices_df),
        [("S01", 2024, 3, 4, 1, 2, 1, 5)],
    )


def test_price_timeline(spark, reissued):
    regular_revision = (2, 2, day(4), OPEN_END_DATE, "10")
    promo_revision = (3, 2, day(5), day(5, 7), "8")
    prices_df = make_price_revisions(
        spark, (1, 1, day(1), day(6), "99"), regular_revision, promo_revision
    )
    assert_rows(
        pricing.build_price_timeline(reissued, prices_df).drop("product_code", "mrp"),
        [
            (day(2), day(2, 29), 1, 1, 99),
            (day(3), day(3, 31), 2, None, None),
            (day(4), day(4, 30), 2, 2, 10),
            (day(5), day(5, 7), 2, 3, 8),
            (day(5, 8), OPEN_END_DATE, 2, 2, 10),
        ],
    )


def test_missing_export_days(spark):
    stores_df = make_table(
        spark, "stores", {}, {"store_id": "S02", "opened_on": day(1, 4)}
    )
    daily_revenue_df = revenue.compute_daily_revenue(
        make_sales(spark, *(("P1", day(1, n), "1") for n in (1, 2, 5)))
    )
    assert_rows(
        coverage.find_missing_date_ranges(materialize(daily_revenue_df), stores_df),
        [("S01", day(1, 3), day(1, 4), 2), ("S02", day(1, 4), day(1, 5), 2)],
    )


def test_label_conflicts(spark):
    labelled_pairs = [
        "B C same",
        "A B SAME",
        "A C different",
        "C A different",
        "A D different",
    ]
    columns = "notice_id_a", "notice_id_b", "label"
    pairs_df = make_table(
        spark,
        "labelled_pairs",
        *(dict(zip(columns, pair.split())) for pair in labelled_pairs),
    )
    assert_rows(labels.label_conflicts(pairs_df), [("A", "C", 2, "A", 3)])


def test_portal_boilerplate(spark):
    boilerplate_text = "sealed bids are invited today"
    bodies_by_portal = {
        "half": [boilerplate_text] * 5 + ["x"] * 5,
        "less": [boilerplate_text] * 5 + ["x"] * 6,
    }
    notice_rows = (
        {"notice_id": f"{portal_id}{n}", "portal_id": portal_id, "body": body}
        for portal_id, bodies in (
            bodies_by_portal | {"few": [boilerplate_text] * 4}
        ).items()
        for n, body in enumerate(bodies)
    )
    boilerplate_df = boilerplate.find_portal_boilerplate(
        make_table(spark, "notices", *notice_rows)
    )
    assert_rows(boilerplate_df, [("half", boilerplate_text, 5, 10, 0.5)])
