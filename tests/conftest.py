"""Fixtures shared by all tests."""

import os

import pytest

from tendertill.session import build_session
from tests import brute_force
from tests.odd_tables import write_edge_case_tables
from tests.support import SqlTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The recovery tests drop a stage's input often enough to exceed the default retry limit.
        "spark.stage.maxConsecutiveAttempts": "20",
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    """Return the folder containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """Return a folder of small edge-case tables with nulls, duplicates and extreme values."""
    folder = str(tmp_path_factory.mktemp("odd_tables"))
    write_edge_case_tables(spark, folder, seed=1)
    return folder


@pytest.fixture(scope="module")
def sql(tables):
    """Return a DuckDB query helper for the sample tables."""
    return SqlTables(tables)


@pytest.fixture(scope="module")
def sample_sets(sql):
    """Map each notice ID to its 5-word shingles, computed in pure Python."""
    notices = sql.fetch("SELECT notice_id, title, body FROM notices")
    return {
        notice_id: brute_force.shingles(title, body)
        for notice_id, title, body in notices
    }


@pytest.fixture(scope="module")
def sample_pairs(sql):
    """Return the labelled pairs as ``(notice_id_a, notice_id_b, lowercase label)``."""
    return sql.fetch(
        "SELECT notice_id_a, notice_id_b, lower(label) FROM labelled_pairs"
    )
