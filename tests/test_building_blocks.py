"""Test connected components and exact order statistics against pure Python implementations."""

import random
import statistics
from itertools import pairwise

import numpy as np
import pytest

from tendertill.operators.components import connected_components
from tendertill.runtime import create_local_dataframe, settings
from tests import brute_force
from tests.support import assert_rows


@pytest.mark.parametrize("links_in_memory", [25, 1_000_000])
def test_components_of_chains_stars_and_loops(spark, links_in_memory):
    rng = random.Random(5)
    chain = rng.sample([f"c{n}" for n in range(600)], 600)
    edges = [
        *pairwise(chain),
        *pairwise(f"sorted{n:03d}" for n in range(200)),
        *(("hub5", f"hub{n}") for n in range(500)),
        *((f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)),
        *[
            ("é", "z"),
            ("z", "é"),
            ("😀", "\N{FULLWIDTH DIGIT ONE}"),
            ("alone", "alone"),
        ],
    ]
    small_task_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 10,
    }
    with settings(spark, small_task_conf):
        result = connected_components(
            create_local_dataframe(spark, edges, "a string, b string"), links_in_memory
        )
    assert_rows(
        result, [(a, b) for a, b in brute_force.components(edges).items() if a != b]
    )


def test_empty_graph_returns_no_rows(spark):
    assert_rows(
        connected_components(create_local_dataframe(spark, [], "a string, b string")),
        [],
    )
