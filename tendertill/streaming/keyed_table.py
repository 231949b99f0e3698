"""A merge-on-read Parquet table that supports micro-batch upserts.

Parquet files are immutable, and rewriting the table for every batch would cost far more than the
batch itself. Instead, each batch writes only its changed rows to its own folder, and readers take
the latest row per key. A replayed batch overwrites its own folder and uncommitted folders are
ignored, which makes every upsert atomic and idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.sources import storage

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per value of ``keys``.

    A full snapshot is written every ``snapshot_every`` batches to bound the cost of reads.
    Folders older than the latest snapshot are no longer read and can be left to expire.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    snapshot_every: int = 20

    @property
    def checkpoint(self) -> str:
        """Checkpoint path of the table's only writer. The query and table batch IDs must match."""
        return f"{self.path}/_checkpoint"

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. Keys must be unique within ``changes_df``."""
        output_df = changes_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        kind = _CHANGES
        previous_folders = self._folders(batch_id)
        if len(previous_folders) >= self.snapshot_every:
            versions_df = self.spark.read.parquet(*previous_folders).unionByName(
                output_df
            )
            output_df = self._latest(versions_df)
            kind = _SNAPSHOT
        output_df.write.mode("overwrite").parquet(f"{self.path}/{batch_id:012d}-{kind}")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        if not (folders := self._folders()):
            raise FileNotFoundError(f"No batch has been committed to {self.path}")
        return self._current(folders)

    def read_before(self, batch_id: int, like: DataFrame) -> DataFrame:
        """Read the table as it was before ``batch_id``, even if that batch is being replayed.

        The result has the same columns as ``like``.
        """
        folders = self._folders(batch_id)
        return self._current(folders).select(like.columns) if folders else like.limit(0)

    def _current(self, folders: Sequence[str]) -> DataFrame:
        return self._latest(self.spark.read.parquet(*folders)).drop("batch_id")

    def _folders(self, before: int | None = None) -> list[str]:
        """List the committed folders for the latest snapshot and all subsequent changes.

        If ``before`` is given, only batches with a lower ID are considered.
        """
        folders = []
        for name in reversed(storage.child_names(self.spark, self.path)):
            batch_id, _, kind = name.partition("-")
            is_earlier = batch_id.isdigit() and (
                before is None or int(batch_id) < before
            )
            if is_earlier and storage.is_committed(self.spark, f"{self.path}/{name}"):
                folders.append(f"{self.path}/{name}")
                if kind == _SNAPSHOT:
                    break
        return folders

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        values = F.struct(*versions_df.drop(*self.keys).columns)
        latest_df = versions_df.groupBy(*self.keys).agg(
            F.max_by(values, "batch_id").alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*")
