"""Array algorithms as column expressions, for per-row computations that must stay in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def json_literal(json_text: str, schema: DataType | str) -> Column:
    """Build a literal from JSON. ``F.lit`` would make one JVM call per element of a long array."""
    return F.from_json(F.lit(json_text), schema)


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of integers; ``combine`` must be associative with identity 0.

    Appending to an array copies it, so a plain fold is quadratic. Stride doubling is O(n log n).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        values, lambda arr: F.aggregate(_bit_positions(F.size(arr)), arr, scan_step)
    )


def find_floor_entry(entries: Column, key: Column) -> Column:
    """Binary-search sorted ``entries`` for the last with a key <= ``key``; default to the first."""

    def search_step(index: Column, step: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), step)
        return F.when(F.get(entries, candidate)["key"] <= key, candidate).otherwise(
            index
        )

    steps = F.reverse(_bit_positions(F.size(entries)))
    return F.get(entries, F.aggregate(steps, F.lit(0), search_step))


def _bit_positions(number: Column) -> Column:
    return F.sequence(F.lit(0), F.length(F.bin(number)) - 1)
