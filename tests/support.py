"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tendertill.operators.notices import neighbours
from tendertill.schemas import TABLE_SCHEMAS

HEADER = "bill_no,line_no,product_code,qty,unit_price,line_type,ts"

_DEFAULTS = {
    "lake_lines": {
        "store_id": "S01",
        "business_date": "2024-01-01",
        "bill_no": "B1",
        "line_no": 1,
        "product_code": "P1",
        "qty": "1",
        "unit_price": "10",
        "line_type": "SALE",
    },
    "products": {
        "product_sk": 1,
        "product_code": "P1",
        "product_name": "Tea",
        "category_id": "C1",
        "valid_from": "2020-01-01",
        "valid_to": "9999-12-31",
        "is_current": True,
    },
    "price_revisions": {
        "revision_id": 1,
        "product_sk": 1,
        "mrp": "12",
        "selling_price": "10",
        "effective_from": "2020-01-01",
        "effective_to": "9999-12-31",
    },
    "product_categories": {
        "category_id": "C1",
        "category_name": "Drinks",
        "department": "Food",
        "gst_rate": "0.05",
    },
    "stores": {
        "store_id": "S01",
        **dict.fromkeys(
            ["store_name", "address_line", "city", "state", "region"], "North"
        ),
        "floor_area_sqft": 100,
        "opened_on": "2020-01-01",
    },
}

_CONVERTERS = {"date": date.fromisoformat, "decimal": Decimal}


def make_table(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Create a table from partial rows and column defaults; dates and decimals may be strings."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])

    def resolve_value(row, field):
        value = {**_DEFAULTS.get(table_name, {}), **row}.get(field.name)
        convert = _CONVERTERS.get(field.dataType.typeName())
        return convert(value) if convert and isinstance(value, str) else value

    return spark.createDataFrame(
        [[resolve_value(row, field) for field in schema] for row in rows], schema
    )


def make_reposted_notices(spark: SparkSession) -> DataFrame:
    """Create synthetic notices: a cross-portal near-duplicate pair, one unrelated and one empty."""
    return make_table(
        spark,
        "notices",
        {
            "notice_id": "A",
            "portal_id": "P1",
            "body": "lay new pipes along the old canal",
        },
        {
            "notice_id": "B",
            "portal_id": "P2",
            "body": "lay new pipes along the old canal soon",
        },
        {
            "notice_id": "C",
            "portal_id": "P1",
            "body": "paint the fence of the town hall",
        },
        {"notice_id": "D"},
    )


def track_compared_columns(monkeypatch: pytest.MonkeyPatch) -> set[str]:
    """Return a set that records the columns shuffled for subsequent exact comparisons."""
    columns = set()
    original_with_sets = neighbours._with_sets

    def with_sets_spy(*args):
        tiles = original_with_sets(*args)
        columns.update(tiles.columns)
        return tiles

    monkeypatch.setattr(neighbours, "_with_sets", with_sets_spy)
    return columns


def make_export_csv(*lines: tuple[str, int, int]) -> str:
    """Build a CSV export with a single-unit P1 sale for each ``(bill_no, line_no, unit_price)``."""
    return "\n".join(
        [
            HEADER,
            *(
                f"{bill_no},{line_no},P1,1,{price},SALE,0"
                for bill_no, line_no, price in lines
            ),
        ]
    )


def write_text_files(folder: Path, file_contents: dict[str, str]) -> str:
    """Write text files to ``folder``, creating it if needed, and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in file_contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping(owner: object, step: str, after: bool = False) -> Iterator[None]:
    """Inject a crash just before (or ``after``) ``owner.step`` and assert the block raises it."""
    original = getattr(owner, step)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("killed by the test")

    with mock.patch.object(owner, step, crash), pytest.raises(
        Exception, match="killed by the test"
    ):
        yield


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples over the given columns (all columns by default)."""
    return _to_multiset((df.select(*columns) if columns else df).toArrow())


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert collect_row_counts(df) == Counter(map(_normalize_row, expected))


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free query and return the number of rows scanned after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


class SqlTables:
    """Exposes a directory's Parquet tables as DuckDB views."""

    def __init__(self, folder: str, names: Iterable[str] = TABLE_SCHEMAS):
        self.connection = duckdb.connect()
        for name in names:
            self.connection.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def fetch(self, statement: str) -> list[tuple]:
        return self.connection.sql(statement).fetchall()

    def assert_matches(self, df: DataFrame, statement: str) -> None:
        """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
        actual = df.toArrow()
        expected = pa.table(self.connection.sql(statement))
        assert _schema_signature(actual) == _schema_signature(expected)
        actual_rows = _to_multiset(actual)
        expected_rows = _to_multiset(expected)
        assert (
            list(actual_rows - expected_rows)[:3],
            list(expected_rows - actual_rows)[:3],
        ) == ([], [])


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(", tz=")[0]) for field in table.schema]


def _normalize_row(row: tuple) -> tuple:
    return tuple(
        float(f"{value:.11g}") if isinstance(value, float) else value for value in row
    )


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(
        map(_normalize_row, zip(*(column.to_pylist() for column in table.columns)))
    )
