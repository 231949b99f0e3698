"""An appendable Parquet table for key lookups, with a manifest of its build settings.

Rows are hash-partitioned into folders by key and sorted by key within each file. A lookup lists
and opens only the folders for the requested keys, so its cost scales with the number of keys
rather than the table size.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.errors import SettingsError
from tendertill.operators.joins import is_small, semi_join
from tendertill.sources import storage


@dataclass(frozen=True)
class ShardedTable:
    """A single-writer table partitioned by the ``partitions`` columns and then by ``shard``.

    ``shards`` applies when the table is created or replaced; otherwise the stored count is used.
    Writers set ``grouped`` when the input is already grouped by partition, which skips the shuffle
    unless there are multiple shards.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    shards: int
    partitions: Sequence[str] = ()

    def settings(self) -> dict | None:
        """Return the settings used to build the table, or None if the table is new."""
        manifest = self._manifest()
        return manifest and manifest["settings"]

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame before the first write."""
        self._manifest()
        return self._scan([self._rows_folder])

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching a key and partition in ``keys_df``, which is read multiple times."""
        if not (manifest := self._manifest()):
            return self._scan([])
        return semi_join(
            self._scan_for(keys_df, manifest), keys_df, [*self.partitions, self.key]
        )

    def covering(self, keys_df: DataFrame) -> DataFrame:
        """Return the ``lookup`` result, or the matching shards in full if that avoids a shuffle."""
        if not (manifest := self._manifest()):
            return self._scan([])
        if is_small(keys_df.select(*self.partitions, self.key)):
            return self.lookup(keys_df)
        return self._scan_for(keys_df, manifest)

    def append(self, df: DataFrame, settings: Mapping, grouped: bool = False) -> None:
        """Append rows built with ``settings``, which must match the stored settings."""
        manifest = self._manifest() or self._save_manifest(settings)
        if manifest["settings"] != settings:
            raise SettingsError(
                f"{self.path} holds rows that were made with other settings."
            )
        self._write(df, manifest, "append", grouped)

    def replace(self, df: DataFrame, settings: Mapping, grouped: bool = False) -> None:
        """Overwrite all rows and settings. If interrupted, the table is unusable until a rerun."""
        storage.write_text(self.spark, self._manifest_file, "")
        self._write(df, {"shards": self.shards}, "replace_table", grouped)
        self._save_manifest(settings)

    @property
    def _rows_folder(self) -> str:
        return f"{self.path}/rows"

    @property
    def _manifest_file(self) -> str:
        return f"{self.path}/manifest.json"

    def _manifest(self) -> dict | None:
        try:
            return json.loads(
                storage.read_text(self.spark, self._manifest_file, missing="null")
            )
        except json.JSONDecodeError:
            raise SettingsError(
                f"{self.path} was left half built; build it again."
            ) from None

    def _save_manifest(self, settings: Mapping) -> dict:
        manifest = {"shards": self.shards, "settings": settings}
        storage.write_text(
            self.spark, self._manifest_file, json.dumps(manifest, indent=1)
        )
        return manifest

    def _with_shards(self, df: DataFrame, manifest: Mapping) -> DataFrame:
        shard = F.pmod(F.xxhash64(self.key), F.lit(manifest["shards"]))
        return df.withColumn("shard", shard.cast("int"))

    def _scan_for(self, keys_df: DataFrame, manifest: Mapping) -> DataFrame:
        partitions_df = (
            self._with_shards(keys_df, manifest)
            .select(*self.partitions, "shard")
            .distinct()
        )
        folders = [
            storage.partition_folder(self.spark, self._rows_folder, partition.asDict())
            for partition in partitions_df.collect()
        ]
        return self._scan(folders)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, shard int"
        return storage.read_folders(
            self.spark, self._rows_folder, folders, schema
        ).drop("shard")

    def _write(
        self, df: DataFrame, manifest: Mapping, mode: storage.WriteMode, grouped: bool
    ) -> None:
        sharded_df = self._with_shards(df, manifest)
        partition_columns = [*self.partitions, "shard"]
        rebalance = not grouped or manifest["shards"] > 1
        storage.write_partitioned(
            sharded_df,
            self._rows_folder,
            partition_columns,
            mode,
            [self.key],
            rebalance,
        )
