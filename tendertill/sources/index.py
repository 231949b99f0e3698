"""Persistent LSH index with one row per notice and band, plus the settings used to build it."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.errors import SettingsError
from tendertill.functions.settings import SketchSettings
from tendertill.operators.joins import is_small, semi_join, never_broadcast
from tendertill.runtime import create_local_dataframe, run_concurrently
from tendertill.schemas import BUCKET_COLUMNS, BUCKET_COLUMNS_KEY_FIRST
from tendertill.sources.sharded import ShardedTable

_COLUMNS = ("notice_id", *BUCKET_COLUMNS)
_SCHEMA = "notice_id string, bucket_key string, band int"


class IndexLoadStats(NamedTuple):
    """Row counts for a single index load."""

    rows_before: int
    rows_offered: int
    rows_inserted: int
    rows_after: int


@dataclass(frozen=True)
class StoredIndex:
    """A persistent LSH index that supports one writer at a time.

    Jobs use the stored settings. If ``expected`` is given, a new index adopts those settings and an
    existing index raises ``SettingsError`` on a mismatch. Each band of a new or replaced index is
    split into ``shards`` folders. A lookup opens at most one of them per notice, so use many shards
    for a large index that is queried in small batches.
    """

    spark: SparkSession
    path: str
    expected: SketchSettings | None = None
    shards: int = 1

    def settings(self) -> SketchSettings:
        """Return the sketch settings this index requires, validated against ``expected``."""
        stored_settings = self._table.settings()
        settings = (
            SketchSettings(**stored_settings)
            if stored_settings
            else self.expected or SketchSettings()
        )
        if self.expected not in (None, settings):
            raise SettingsError(f"The index {self.path} was built with other settings.")
        return settings

    def read(self) -> DataFrame:
        """Return all bucket memberships, or an empty DataFrame before the first load."""
        self.settings()
        return self._table.read().select(*_COLUMNS)

    def lookup(self, band: int, bucket_key: str) -> DataFrame:
        """Return a bucket's members, listing one folder and reading only pages spanning the key."""
        keys_df = create_local_dataframe(
            self.spark, [(band, bucket_key)], "band int, bucket_key string"
        )
        return self.lookup_all(keys_df).filter(F.col("bucket_key") == bucket_key)

    def lookup_all(self, memberships: DataFrame) -> DataFrame:
        """Return the stored rows that share a bucket with ``memberships``."""
        self.settings()
        return self._table.lookup(memberships).select(*_COLUMNS)

    def covering(self, memberships: DataFrame) -> DataFrame:
        """Return the ``lookup_all`` result, or a superset if that avoids shuffling the index."""
        self.settings()
        return self._table.covering(memberships).select(*_COLUMNS)

    def insert(
        self,
        memberships: DataFrame,
        existing_df: DataFrame | None = None,
        by_band: bool = False,
    ) -> None:
        """Insert the ``memberships`` not already in the index. Input rows must be distinct.

        Deduplication is per row, not per notice, so a rerun completes a load interrupted between
        bands. Unless the index is new, ``memberships`` is read twice and should derive from a
        checkpoint. Pass a precomputed ``lookup_all`` result as ``existing_df`` to avoid a scan.
        Set ``by_band`` if the input is already partitioned by band, to reuse that partitioning
        unless ``existing_df`` is too large to broadcast.
        """
        new_df = memberships.select(*_COLUMNS)
        if self._table.settings():
            if existing_df is None:
                notice_ids = new_df.select("notice_id").distinct()
                existing_df = semi_join(self.read(), notice_ids, ["notice_id"])
            by_band = by_band and is_small(existing_df)
            lookup_df = (
                F.broadcast(existing_df) if by_band else never_broadcast(existing_df)
            )
            new_df = new_df.join(
                lookup_df, [*BUCKET_COLUMNS_KEY_FIRST, "notice_id"], "left_anti"
            )
        self._table.append(new_df, self.settings().as_json(), by_band)

    def load(self, memberships: DataFrame) -> IndexLoadStats:
        """Insert ``memberships`` and return the before, input, inserted and after row counts."""
        count_before, input_count = run_concurrently(
            self.spark, self.read().count, memberships.count
        )
        self.insert(memberships)
        count_after = self.read().count()
        return IndexLoadStats(
            count_before, input_count, count_after - count_before, count_after
        )

    def replace(
        self, memberships: DataFrame, settings: SketchSettings, by_band: bool = False
    ) -> None:
        """Overwrite the index with ``memberships`` built using new ``settings``."""
        self._table.replace(memberships.select(*_COLUMNS), settings.as_json(), by_band)

    @property
    def _table(self) -> ShardedTable:
        return ShardedTable(
            self.spark, self.path, _SCHEMA, "bucket_key", self.shards, ["band"]
        )
