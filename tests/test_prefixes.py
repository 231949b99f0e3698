"""Test that the exact join's prefix buckets are independent of notice and shingle partitioning."""

import random

import pytest
from tendertill.operators.notices import prefixes
from tendertill.runtime import create_local_dataframe, materialize

SHINGLE_SETS_SCHEMA = "notice_id string, shingles array<bigint>"


@pytest.mark.parametrize("rows", [[], [("A", [])], [("A", [1]), ("B", [2])]])
def test_disjoint_shingle_sets_have_no_prefix_entries(spark, rows):
    assert prefixes.build_prefix_entries(
        materialize(create_local_dataframe(spark, rows, SHINGLE_SETS_SCHEMA)), 0.5
    ).isEmpty()
