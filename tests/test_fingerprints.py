"""Test that the lake checksum depends only on the multiset of sales lines."""

import re
from datetime import datetime

from tendertill.operators.sales import fingerprints
from tests.support import assert_rows, make_table


def compute_checksum(spark, *lines):
    return (
        make_table(spark, "lake_lines", *lines).agg(fingerprints.checksum()).first()[0]
    )


def test_checksum_ignores_row_order_and_timestamp(spark):
    later_line = {"line_no": 2, "ts": datetime(2024, 1, 2)}
    assert compute_checksum(spark, {}, {"line_no": 2}) == compute_checksum(
        spark, later_line, {}
    )


def test_checksum_detects_content_changes(spark):
    datasets = [
        [],
        [{}],
        [{}, {}],
        [{}, {}, {}],
        [{"qty": "1.001"}],
        [{"bill_no": None}],
        [{"bill_no": ""}],
        [{"store_id": "S0", "bill_no": "1B1"}],
        [{"bill_no": "X", "line_no": None, "product_code": None}],
        [{"bill_no": None, "line_no": None, "product_code": "X"}],
    ]
    digests = {compute_checksum(spark, *lines) for lines in datasets}
    assert len(digests) == len(datasets)
    assert all(re.fullmatch("[0-9a-f]{64}", digest) for digest in digests)


def test_key_uniqueness_check_distinguishes_duplicates_from_conflicts(spark):
    lines = [{}, {}, {"line_no": None}, {"line_no": None, "qty": None}, {"line_no": 2}]
    assert_rows(
        fingerprints.check_key_uniqueness(make_table(spark, "lake_lines", *lines)),
        [(5, 3, 2, 1)],
    )
    assert_rows(
        fingerprints.check_key_uniqueness(make_table(spark, "lake_lines")),
        [(0, 0, 0, 0)],
    )
