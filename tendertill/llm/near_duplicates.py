"""Near-duplicate detection: circulant MinHash LSH candidates, verified on full shingle sets.

Only the connected components are needed, not every edge, so buckets are never self-joined:

1. Collapse exact duplicates into one node. Nodes that share no bucket need no further work.
2. Partition the remaining nodes into bounded-size blocks of likely matches and compare each block
   in one task. Members of an oversized bucket are also assigned to a second block, which links the
   bucket's blocks. This has linear cost and connects even very large near-duplicate clusters.
3. A bucket is unresolved if it still spans multiple blocks and components. A small one is compared
   in one task. In an oversized one, nodes outside the largest component are compared with all
   members, one pair of blocks per task, so no candidate is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertill.llm.corpus import deduplicate_by_key, text_hash, sanitized_text
from tendertill.llm.minhash import (
    SimilaritySettings,
    merge_similar,
    shingle_set,
    sketch,
)
from tendertill.operators.components import connected_components, with_components
from tendertill.operators.joins import prepare_lookup_table, semi_join, never_broadcast
from tendertill.runtime import materialize, new_scratch_path, settings
from tendertill.sources.storage import publish

BLOCK_SHINGLES = 2**19

# Fixed cost added to each text's shingle count, which bounds the number of pairs in a block.
_ROW_OVERHEAD_SHINGLES = 256
# Computing shingle document frequencies costs about as much as copying each text to this many tiles.
_SHINGLE_COUNT_TILE_THRESHOLD = 4
# Keep Arrow batches small: the JVM and Python hold several copies of each batch, all off-heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20}


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and rows with that id are
    marked ``kept``. A text without words matches nothing. Ids are only labels: rows that share an
    id are linked only if their texts match, and ``component_id`` is null only if all ids in the
    component are. ``block_shingles`` bounds per-task memory and does not affect the result.
    """
    texts = docs.select(
        "doc_id", text_hash().alias("text_hash"), sanitized_text().alias("text")
    )
    sketched = texts.withColumn("sketch", sketch("text", similarity))
    with settings(docs.sparkSession, _SMALL_BATCH_CONF):
        sketches = _materialize_columnar(
            sketched.select("doc_id", "text_hash", "sketch.*")
        )
    nodes = _materialize_columnar(
        sketches.filter("n_shingles > 0")
        .groupBy("text_hash")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "n_shingles", "bands")))
        .withColumn("node", F.monotonically_increasing_id())
    )

    components = _ComponentFinder(nodes, texts, similarity, block_shingles).components()
    node_components = with_components(
        nodes.drop("bands"), components, "node", "component"
    )
    min_ids = node_components.groupBy("component").agg(
        F.min("doc_id").alias("name"), F.count("*").alias("n")
    )
    with_min_id = node_components.join(
        prepare_lookup_table(min_ids.filter("n > 1").drop("n")), "component", "left"
    )
    groups = with_min_id.select(
        "text_hash", F.coalesce("name", "doc_id").alias("group")
    )

    component_id = F.coalesce("group", "doc_id")
    return sketches.join(never_broadcast(groups), "text_hash", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept``, deduplicated by id and text."""
    groups = near_duplicate_groups(docs, similarity)
    duplicate_keys = groups.filter("NOT kept").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    unique_rows = deduplicate_by_key(
        docs, F.struct("doc_id", text_hash().alias("text_hash"))
    )
    return unique_rows.join(
        never_broadcast(duplicate_keys.distinct()), "key", "left_anti"
    ).select("row.*")


class _ComponentFinder:
    """Finds the connected components among nodes with distinct texts."""

    def __init__(
        self,
        nodes: DataFrame,
        texts: DataFrame,
        similarity: SimilaritySettings,
        capacity: int,
    ):
        self._similarity = similarity
        self._capacity = capacity
        self._candidates = materialize(self._sharing_a_bucket(nodes))
        candidate_texts = semi_join(texts, self._candidates, ["doc_id", "text_hash"])
        unique_texts = deduplicate_by_key(candidate_texts, F.col("text_hash"))
        node_texts = unique_texts.join(
            never_broadcast(self._candidates), F.col("key") == F.col("text_hash")
        )
        self._texts = _materialize_columnar(
            node_texts.select("node", "bands", "row.text")
        )

    def components(self) -> DataFrame:
        """Return ``(node, component)`` in the same format as ``connected_components``."""
        blocking_keys = F.posexplode(F.array_compact(F.array("anchor", "crowd"))).alias(
            "turn", "table"
        )
        keyed_nodes = self._candidates.select(
            "node", "n_shingles", "buckets", blocking_keys
        )
        assignments = materialize(self._in_blocks(keyed_nodes))
        tiles = assignments.select(
            "node", F.col("node").alias("component"), F.col("block").alias("tile")
        )
        components = connected_components(self._links_within(tiles))

        primary_assignments = with_components(
            assignments.filter("turn = 0"), components, "node", "component"
        )
        members = materialize(primary_assignments).withColumn(
            "bucket", F.explode("buckets")
        )
        unresolved = _unresolved_bucket_members(members)
        if unresolved.isEmpty():
            return components
        edges = self._links_within(self._meetings(self._within_reach(unresolved)))
        return (
            components
            if edges.isEmpty()
            else connected_components(edges.union(components))
        )

    def _sharing_a_bucket(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share at least one LSH bucket with another node.

        Adds ``buckets`` (the shared buckets), ``anchor`` (the smallest node id in any of them) and
        ``crowd`` (the largest of them, if it exceeds the block capacity).
        """
        members = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
        bucket_stats = members.groupBy("bucket").agg(
            F.min("node").alias("least"),
            _total_load().alias("load"),
            F.count("*").alias("n"),
        )
        shared = members.join(
            prepare_lookup_table(bucket_stats.filter("n > 1").drop("n")), "bucket"
        )
        oversized_bucket = F.when(
            F.col("load") > self._capacity, F.struct("load", "bucket")
        )
        node_buckets = shared.groupBy("node").agg(
            F.collect_list("bucket").alias("buckets"),
            F.min("least").alias("anchor"),
            F.max(oversized_bucket)["bucket"].alias("crowd"),
        )
        return nodes.join(never_broadcast(node_buckets), "node")

    def _in_blocks(self, keyed_nodes: DataFrame) -> DataFrame:
        """Hash the nodes of each blocking key (``table``) into enough blocks for their load."""
        block_counts = keyed_nodes.groupBy("table").agg(
            F.ceil(_total_load() / self._capacity).alias("blocks")
        )
        salt = F.pmod(F.xxhash64("table", "node"), F.col("blocks"))
        with_counts = keyed_nodes.join(
            prepare_lookup_table(block_counts.filter("blocks > 1")), "table", "left"
        )
        return with_counts.withColumn("block", F.xxhash64("table", salt)).drop("blocks")

    def _links_within(self, tiles: DataFrame) -> DataFrame:
        """Compare the texts in each ``tile`` and return the edges between their components."""
        similarity = self._similarity
        tile_texts = tiles.join(never_broadcast(self._texts), "node").drop("node")
        edges = tile_texts.groupBy("tile").applyInArrow(
            lambda tile: merge_similar(tile, similarity),
            "node bigint, component bigint",
        )
        # Materialize, as pipelining into the next Python UDF would need a second worker per core.
        return materialize(edges)

    def _within_reach(self, members: DataFrame) -> DataFrame:
        """Prune members whose Jaccard upper bound within their bucket is below the threshold.

        Runs only if some bucket has many nodes outside its largest component, which happens when
        otherwise different texts share a passage or template. The bound holds because shingles
        unique to one text count towards every union with it but never towards an intersection.
        """
        outsider_loads = (
            members.filter("is_outsider")
            .groupBy("bucket")
            .agg(_total_load().alias("load"))
        )
        if outsider_loads.filter(
            F.col("load") > _SHINGLE_COUNT_TILE_THRESHOLD * self._capacity
        ).isEmpty():
            return members

        texts = self._texts.join(never_broadcast(members), "node", "left_semi")
        shingles = texts.select(
            "node", F.explode(shingle_set("text", self._similarity)).alias("hash")
        )
        doc_frequencies = shingles.groupBy("hash").agg(
            F.min("node").alias("node"), F.count("*").alias("n")
        )
        unique_counts = (
            doc_frequencies.filter("n = 1")
            .groupBy("node")
            .agg(F.count("*").alias("private"))
        )
        with_counts = members.join(
            never_broadcast(unique_counts), "node", "left"
        ).fillna({"private": 0})
        with_counts = materialize(with_counts)

        bucket_minimums = with_counts.groupBy("bucket").agg(
            F.min("private").alias("fewest"), F.min("n_shingles").alias("smallest")
        )
        max_intersection = F.col("n_shingles") - F.col("private")
        min_union = F.col("n_shingles") + F.greatest(
            "fewest", F.col("smallest") - max_intersection
        )
        candidates = with_counts.join(
            prepare_lookup_table(bucket_minimums), "bucket"
        ).filter(100 * max_intersection >= self._similarity.percent * min_union)
        return _unresolved_bucket_members(candidates)

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Return ``(node, component, tile)`` assignments for comparing unresolved buckets.

        Each ``is_outsider`` node shares a tile with every member of its bucket. A bucket that fits
        in one block becomes a single tile, deduplicated across buckets with the same members.
        """
        is_oversized = F.col("load") > self._capacity
        tiles = members.filter(~is_oversized).select(
            "node", "component", F.col("roll").alias("tile")
        )
        oversized = members.filter(is_oversized)
        return (
            tiles if oversized.isEmpty() else tiles.union(self._visits(oversized))
        ).distinct()

    def _visits(self, members: DataFrame) -> DataFrame:
        """Build the comparison tiles for oversized buckets.

        Splits the ``is_outsider`` nodes into probe blocks (``party``) and creates one tile for each
        pair of a probe block and a member block that share a bucket.
        """
        outsiders = members.filter("is_outsider")
        blocking_key = F.max_by("largest", F.struct("load", "bucket")).alias("table")
        keyed_nodes = materialize(
            outsiders.groupBy("node", "component", "n_shingles").agg(blocking_key)
        )
        probe_nodes = self._in_blocks(keyed_nodes).select(
            "node", "component", F.col("block").alias("party")
        )
        target_nodes = members.select("node", "component", "block").distinct()

        probe_blocks = outsiders.join(never_broadcast(probe_nodes), "node").select(
            "bucket", "party"
        )
        target_blocks = never_broadcast(members.select("bucket", "block").distinct())
        block_pairs = (
            probe_blocks.distinct()
            .join(target_blocks, "bucket")
            .select("party", "block")
            .distinct()
        )
        tiles = prepare_lookup_table(
            block_pairs.withColumn("tile", F.xxhash64("party", "block"))
        )
        tile_members = probe_nodes.join(tiles, "party").unionByName(
            target_nodes.join(tiles, "block")
        )
        return tile_members.select("node", "component", "tile")


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple blocks and multiple components.

    Adds the bucket's ``load``, ``roll`` (a hash of its member set), ``largest`` (its largest
    component) and ``is_outsider`` (whether the node is outside that component).
    """
    members = members.select("bucket", "node", "n_shingles", "component", "block")
    component_stats = members.groupBy("bucket", "component").agg(
        _total_load().alias("part"),
        F.bit_xor(F.xxhash64("node")).alias("roll"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("part").alias("load"),
        F.bit_xor("roll").alias("roll"),
        F.max(F.struct("part", "component"))["component"].alias("largest"),
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
    )
    unresolved = members.join(
        prepare_lookup_table(bucket_stats.filter("is_open").drop("is_open")), "bucket"
    )
    return materialize(
        unresolved.withColumn("is_outsider", F.col("component") != F.col("largest"))
    )


def _total_load() -> Column:
    return F.sum(F.col("n_shingles") + _ROW_OVERHEAD_SHINGLES)


def _materialize_columnar(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but in a compressed format that supports column pruning."""
    return publish(df, new_scratch_path(df.sparkSession, "near-duplicates"))
