"""Global prefix sums and balanced range splits, without moving the table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertill.llm.arrays import json_literal
from tendertill.runtime import materialize


def running_totals(
    rows: DataFrame, order: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add one column per named measure with its exclusive prefix sum over ``order``.

    Rows are range-partitioned, and each partition is summed independently and offset by the totals
    of the preceding ones. The offset table has one row per shuffle partition. Ties are ordered
    arbitrarily, and a hot key is split by input partition. ``rows`` is evaluated twice.
    """
    with_partition_id = rows.withColumn("range", F.spark_partition_id())
    partitioned = with_partition_id.repartitionByRange(*order, "range").withColumn(
        "range", F.spark_partition_id()
    )
    ranges = materialize(partitioned.withColumns(measures))

    global_window = Window.orderBy("range")
    local_window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_totals = ranges.groupBy("range").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offset = F.struct(
        *(
            (F.sum(name).over(global_window) - F.col(name)).alias(name)
            for name in measures
        )
    )
    prefix_sums = {
        name: F.col(f"start.{name}") + F.sum(name).over(local_window) - F.col(name)
        for name in measures
    }
    offsets = F.broadcast(range_totals.select("range", offset.alias("start")))
    return ranges.join(offsets, "range").withColumns(prefix_sums).drop("range", "start")


class Histogram:
    """Exact sums of measures by sorted key, used to compute balanced range boundaries.

    ``totals`` maps each measure to its sum over the table, and ``peaks`` to its largest per-key sum.
    """

    def __init__(self, df: DataFrame, key: Column, **measures: Column):
        sums = (F.sum(measure).alias(name) for name, measure in measures.items())
        by_key = materialize(df.groupBy(key.alias("key")).agg(*sums))
        stats = by_key.agg(
            *(F.struct(F.sum(name), F.max(name)) for name in measures)
        ).first()
        self.totals = {name: total or 0 for name, (total, _) in zip(measures, stats)}
        self.peaks = {name: peak or 0 for name, (_, peak) in zip(measures, stats)}
        prefix_columns = {f"{name}_before": F.col(name) for name in measures}
        self._entry_fields = ["part", "key", *prefix_columns]
        self._keys = running_totals(by_key, ["key"], **prefix_columns)

    def cuts(self, measure: str, num_parts: int) -> Column:
        """Return an array literal of range boundaries, balanced by ``measure``.

        Each entry holds a ``part``, its first ``key`` and that key's ``<measure>_before`` prefix
        sums. A key is assigned to the part that contains the midpoint of its measure. Empty parts
        are omitted.
        """
        doubled_midpoint = 2 * F.col(f"{measure}_before") + F.col(measure)
        part = scale_exact(doubled_midpoint, num_parts, 2 * self.totals[measure]).cast(
            "int"
        )
        first_entry = F.min(F.struct(*self._entry_fields)).alias("entry")
        boundaries = (
            self._keys.withColumn("part", part).groupBy("part").agg(first_entry)
        )
        entries = boundaries.agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        return json_literal(
            entries.select(F.to_json("entries")).first()[0], entries.schema[0].dataType
        )


def scale_exact(
    value: Column, numerator: int, denominator: int, round_up: bool = False
) -> Column:
    """Return ``value * numerator / denominator`` as an integer.

    The result is exact even if the intermediate product exceeds 64 bits.
    """
    denominator = max(denominator, 1)
    product = value.cast("decimal(19,0)") * numerator + (
        denominator - 1 if round_up else 0
    )
    return F.call_function("div", product, F.lit(denominator))
