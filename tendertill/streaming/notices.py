"""Index notices as they are crawled, and emit an alert for each near-duplicate pair.

The stored index serves as the state, so a notice can match others of any age. Batches are
idempotent: each step either skips existing rows or overwrites the batch's own folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.errors import SettingsError
from tendertill.functions import sketches
from tendertill.functions.settings import SketchSettings
from tendertill.operators.joins import (
    broadcast_if_small,
    prefilter_by_key,
    prepare_lookup_table,
    semi_join,
    never_broadcast,
)
from tendertill.operators.notices import buckets, corpus, duplicates
from tendertill.operators.notices.neighbours import build_index_entries
from tendertill.operators.notices.shared_buckets import deduplicate_buckets
from tendertill.runtime import materialize, run_concurrently, repartition_by_keys
from tendertill.schemas import BUCKET_COLUMNS, BUCKET_COLUMNS_KEY_FIRST
from tendertill.sources import storage
from tendertill.sources.index import StoredIndex
from tendertill.sources.sharded import ShardedTable
from tendertill.streaming.control import Queries, for_each_batch, start
from tendertill.streaming.keyed_table import KeyedTable

# A batch reads at most one shard per notice and band, so the shard count should exceed the number
# of notices per batch.
SHARDS = 16

# Shingle sets are stored as their cleaned source text. Legacy folders store the hashes instead.
_SHINGLE_SETS_SCHEMA = (
    "notice_id string, shingles array<bigint>, text string, batch bigint"
)
_ALERTS_SCHEMA = "notice_id_a string, notice_id_b string, jaccard double, batch bigint"


def get_stored_index(
    spark: SparkSession,
    folder: str,
    settings: SketchSettings | None = None,
    shards: int = SHARDS,
) -> StoredIndex:
    """Return the index maintained in ``folder`` by ``track_index`` or ``track_duplicates``."""
    return StoredIndex(spark, f"{folder}/index", settings, shards)


def get_bucket_size_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``bucket_size`` and ``over_cap`` table maintained by ``track_index``."""
    return KeyedTable(spark, f"{folder}/bucket_sizes", BUCKET_COLUMNS_KEY_FIRST)


def read_memberships_with_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the memberships indexed by ``track_index``, joined with their current bucket sizes."""
    index_df = get_stored_index(spark, folder).read()
    sizes_df = get_bucket_size_table(spark, folder).read()
    joined_df = _encode_keys_as_binary(index_df).join(
        prepare_lookup_table(_encode_keys_as_binary(sizes_df)), list(BUCKET_COLUMNS)
    )
    return _encode_keys_as_hex(joined_df).select(
        *index_df.columns, "bucket_size", "over_cap"
    )


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pairs reported by ``track_duplicates``, with the ``batch`` that detected each."""
    return storage.read_or_empty(spark, f"{folder}/alerts", _ALERTS_SCHEMA)


def track_index(
    notices: DataFrame,
    folder: str,
    cap: int = buckets.BUCKET_CAP,
    every: str | None = None,
    settings: SketchSettings | None = None,
    shards: int = SHARDS,
) -> Queries:
    """Add incoming notices to the stored index and update their bucket sizes."""
    index = get_stored_index(notices.sparkSession, folder, settings, shards)
    index.settings()
    writer = for_each_batch(notices, partial(_index_batch, folder, index, cap))
    return start(
        writer, get_bucket_size_table(notices.sparkSession, folder).checkpoint, every
    )


def track_duplicates(
    notices: DataFrame,
    folder: str,
    threshold: float = duplicates.SIMILARITY_THRESHOLD,
    every: str | None = None,
    settings: SketchSettings | None = None,
    shards: int = SHARDS,
) -> Queries:
    """Report each near-duplicate pair once, in the batch where its second notice arrives."""
    index = get_stored_index(notices.sparkSession, folder, settings, shards)
    stored_sets = ShardedTable(
        notices.sparkSession,
        f"{folder}/shingles",
        _SHINGLE_SETS_SCHEMA,
        "notice_id",
        shards,
    )
    if stored_sets.settings() not in (None, index.settings().as_json()):
        raise SettingsError(
            f"The index in {folder} was rebuilt; track duplicates in a new folder."
        )
    writer = for_each_batch(
        notices,
        partial(_detect_batch_duplicates, folder, index, stored_sets, threshold),
    )
    return start(writer, f"{folder}/alerts/_checkpoint", every)


def _index_batch(
    folder: str, index: StoredIndex, cap: int, notices: DataFrame, batch_id: int
) -> None:
    """Index a batch of notices and update their bucket sizes.

    Sizes are recounted from the memberships rather than incremented, so replays cannot double-count.
    """
    spark = notices.sparkSession
    sketches_df = corpus.sketch_notices(
        _deduplicate_notices(notices), settings=index.settings()
    )
    sketches_df = materialize(sketches_df.drop("shingles"))
    incoming_df = corpus.bucket_memberships(sketches_df)
    index_df = index.covering(incoming_df)
    existing_df = _get_existing_rows(index_df, sketches_df)
    sizes_df = _recount_bucket_sizes(incoming_df, index_df, existing_df).withColumn(
        "over_cap", F.col("bucket_size") > cap
    )
    run_concurrently(
        spark,
        lambda: index.insert(
            corpus.bucket_memberships_by_band(sketches_df), existing_df, by_band=True
        ),
        lambda: get_bucket_size_table(spark, folder).upsert(sizes_df, batch_id),
    )


def _recount_bucket_sizes(
    incoming_df: DataFrame, index_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Compute ``bucket_size`` for each bucket in ``incoming_df`` with a single aggregation.

    Incoming rows found in ``existing_df`` also appear in ``index_df``, so they are subtracted to
    avoid double-counting.
    """

    def to_deltas(rows: DataFrame, delta: int, is_affected: bool) -> DataFrame:
        delta_columns = F.lit(delta).alias("change"), F.lit(is_affected).alias(
            "is_touched"
        )
        return _encode_keys_as_binary(rows).select(*BUCKET_COLUMNS, *delta_columns)

    sizes_df = (
        to_deltas(incoming_df, 1, True)
        .union(to_deltas(index_df, 1, False))
        .union(
            to_deltas(
                semi_join(incoming_df, existing_df, incoming_df.columns), -1, True
            )
        )
        .groupBy(*BUCKET_COLUMNS)
        .agg(
            F.sum("change").alias("bucket_size"),
            F.bool_or("is_touched").alias("is_touched"),
        )
    )
    return _encode_keys_as_hex(sizes_df.filter("is_touched").drop("is_touched"))


def _detect_batch_duplicates(
    folder: str,
    index: StoredIndex,
    stored_sets: ShardedTable,
    threshold: float,
    notices: DataFrame,
    batch_id: int,
) -> None:
    """Find near-duplicates within the batch and against earlier batches.

    Notice IDs seen in an earlier batch are ignored.
    """
    settings = index.settings()
    is_earlier = F.col("batch") < batch_id
    seen_ids_df = materialize(stored_sets.lookup(notices).select("notice_id", "batch"))
    previous_ids_df = never_broadcast(seen_ids_df.filter(is_earlier))
    new_notices_df = _deduplicate_notices(notices).join(
        previous_ids_df, "notice_id", "left_anti"
    )
    shingles = sketches.shingle_hashes(
        "text", settings.shingle_words, settings.passages
    )
    shingled_df = corpus.clean_notices(new_notices_df, settings=settings).withColumn(
        "shingles", shingles
    )
    sketches_df = materialize(
        corpus.with_buckets(shingled_df, settings).drop("shingles")
    )
    incoming_df = corpus.bucket_memberships(sketches_df)
    incoming_sets_df = sketches_df.select("notice_id", "text")

    # On replay, the index may already contain this batch's notices.
    index_df = index.covering(incoming_df)
    existing_df = _get_existing_rows(index_df, sketches_df)
    previous_df = index_df.join(
        broadcast_if_small(existing_df.select("notice_id")), "notice_id", "left_anti"
    )
    entries_df = deduplicate_buckets(
        build_index_entries(incoming_df).union(
            build_index_entries(previous_df, seeks=False)
        )
    )
    previous_sets_df = (
        stored_sets.covering(entries_df.filter("NOT seeks"))
        .filter(is_earlier)
        .drop("batch")
    )

    def write_alerts() -> None:
        texts_df = previous_sets_df.unionByName(
            incoming_sets_df, allowMissingColumns=True
        )
        pairs_df = duplicates.confirm_texts(entries_df, texts_df, settings, threshold)
        storage.publish(
            duplicates.in_id_order(pairs_df), f"{folder}/alerts/batch={batch_id}"
        )

    def append_shingle_sets() -> None:
        new_sets_df = incoming_sets_df.join(
            broadcast_if_small(seen_ids_df), "notice_id", "left_anti"
        )
        inserts_df = new_sets_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        stored_sets.append(inserts_df, settings.as_json(), grouped=True)

    def insert_memberships() -> None:
        index.insert(
            corpus.bucket_memberships_by_band(sketches_df), existing_df, by_band=True
        )

    run_concurrently(
        notices.sparkSession, write_alerts, append_shingle_sets, insert_memberships
    )


def _get_existing_rows(index_df: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the materialized index rows for ``notices``, prefiltering to reduce the shuffle."""
    candidates_df = prefilter_by_key(index_df, notices, "notice_id")
    return materialize(semi_join(candidates_df, notices, ["notice_id"]))


def _encode_keys_as_binary(rows: DataFrame) -> DataFrame:
    """Convert bucket keys from hex to binary, halving their size in a shuffle."""
    return rows.withColumn("bucket_key", F.unhex("bucket_key"))


def _encode_keys_as_hex(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket_key", F.lower(F.hex("bucket_key")))


def _deduplicate_notices(notices: DataFrame) -> DataFrame:
    """Deduplicate by ``notice_id``, since a crawler may deliver a notice twice.

    The choice is deterministic, so every replay keeps the same row.
    """
    min_content = F.min(F.struct("title", "body")).alias("first")
    grouped_by_id = repartition_by_keys(notices, "notice_id").groupBy("notice_id")
    return grouped_by_id.agg(min_content).select("notice_id", "first.*")
