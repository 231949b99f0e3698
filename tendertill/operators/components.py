"""Connected components of a graph with string or numeric node ids.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), taking a number of iterations logarithmic in the longest
path. The small-star step runs union-find over each partition's edges. It also acts as a map-side
combiner, so even a node with a third of all edges sends only one edge per task to the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertill.operators.joins import prepare_lookup_table, never_broadcast
from tendertill.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

# Approximate limit on the number of edges a task buffers in memory.
MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    graph: DataFrame, buffer_size: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``(node, component)`` for ``graph``, a two-column edge list.

    A component's id is its minimum node. That node has no row; ``with_components`` fills it in.
    """

    def contract(edges: DataFrame) -> DataFrame:
        return edges.mapInArrow(
            lambda batches: _contract_edges(batches, buffer_size), edges.schema
        )

    edges = graph.toDF("node", "component")
    while True:
        by_node = contract(edges).repartition("node").sortWithinPartitions("node")
        edges = materialize(contract(by_node))
        if _is_star_forest(edges):
            return edges
        edges = _large_star(edges)


def with_components(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add each node's component id as ``output_col``. An isolated node is its own component."""
    lookup = never_broadcast(components.toDF(node_col, output_col))
    return df.join(lookup, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def with_component_sizes(
    df: DataFrame, components: DataFrame, component_col: str, output_col: str
) -> DataFrame:
    """Add the node count of the component in ``component_col`` as ``output_col``."""
    sizes = (
        components.groupBy("component")
        .agg(F.count("*") + 1)
        .toDF(component_col, output_col)
    )
    joined = df.join(prepare_lookup_table(sizes), component_col, "left")
    return joined.withColumn(output_col, F.coalesce(output_col, F.lit(1)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple outgoing edges, or both outgoing and incoming edges."""
    outgoing = edges.select("node", F.lit(True).alias("out"))
    endpoints = outgoing.union(edges.select("component", F.lit(False)))
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("out") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum parent. Edges always point to smaller nodes."""
    parents = edges.groupBy("node").agg(F.min("component")).toDF("component", "onward")
    return edges.join(prepare_lookup_table(parents), "component", "left").select(
        "node", F.coalesce("onward", "component").alias("component")
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of about ``limit`` edges into a star forest, preserving connectivity."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered += len(batch)
        if num_buffered >= limit:
            stars = _build_star_forest(pa.concat_batches(buffer))
            # The last node's edges may continue in the next batch and must be merged into one edge.
            is_carryover = pc.equal(stars["node"], batch["node"][-1])
            yield stars.filter(pc.invert(is_carryover))
            buffer = [stars.filter(is_carryover)]
            num_buffered = 0
    if buffer:
        yield _build_star_forest(pa.concat_batches(buffer))


def _build_star_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Connect each node to the minimum node in its component using vectorized union-find."""
    nodes = pa.chunked_array(edges.columns).unique().sort()
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(
            root, np.maximum(left, right), np.minimum(left, right).astype(root.dtype)
        )
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(root[leaves])], schema=edges.schema
    )
