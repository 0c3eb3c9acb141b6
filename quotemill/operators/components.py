"""Connected components for graphs of any size and diameter.

Each iteration applies the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which shorten long paths geometrically, and contracts the components
within each Arrow batch. Leaf nodes are pruned and assigned to their parent's component at the end,
so each iteration processes a smaller graph than the previous one.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.skew import groups_fit_in_task, with_group_min
from quotemill.operators.tasks import register_pickle_by_value
from quotemill.sources.scratch import materialize

register_pickle_by_value(__name__)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, returned as `parent`.

    `input_edges` must have two non-null columns of the same type. Root nodes get no output row.
    """
    edges = materialize(input_edges.toDF("node", "parent").filter("node != parent"))
    pruned_leaves = []
    while not groups_fit_in_task(edges, []):
        marked = materialize(
            _mark_leaves(
                _contract_edges(_small_star(_large_star(_contract_edges(edges))))
            )
        )
        pruned_leaves.append(marked.filter("is_leaf").drop("is_leaf"))
        edges = marked.filter("NOT is_leaf").drop("is_leaf")

    roots = materialize(edges.groupBy().applyInArrow(_local_components, edges.schema))
    for leaves in reversed(pruned_leaves):
        roots = materialize(roots.union(_jump_pointers(leaves, roots)))
    return roots


def _jump_pointers(edges: DataFrame, parent_lookup: DataFrame) -> DataFrame:
    """Replace each edge's parent with that node's unique parent in `parent_lookup`, if any."""
    joined = edges.join(parent_lookup.toDF("parent", "next"), "parent", "left")
    return joined.select("node", F.coalesce("next", "parent").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _jump_pointers(
        edges, materialize(edges.groupBy("node").agg(F.min("parent").alias("parent")))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    grouped = with_group_min(edges.distinct(), ["node"], "parent", "smallest", "parent")
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return grouped.select(child.alias("node"), F.col("smallest").alias("parent"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each batch into star graphs and materialize distinct edges, larger node first."""

    def contract_batches(batches):
        for batch in batches:
            yield from _local_components(pa.Table.from_batches([batch])).to_batches()

    # Rebalance to co-locate edges by parent while splitting skewed parents. The sort is a total
    # order, so a retried task produces the same batches and star graphs.
    sorted_edges = edges.hint("rebalance", "parent").sortWithinPartitions(
        "parent", "node"
    )
    return materialize(
        sorted_edges.mapInArrow(contract_batches, edges.schema).distinct()
    )


def _mark_leaves(edges: DataFrame) -> DataFrame:
    """Add `is_leaf`, which is true when an edge's larger endpoint has degree 1."""
    endpoints = edges.select(F.explode(F.array("node", "parent")).alias("node"))
    internal_nodes = materialize(endpoints.groupBy("node").count().filter("count > 1"))
    joined = edges.join(internal_nodes, "node", "left")
    return joined.select("node", "parent", F.isnull("count").alias("is_leaf"))


def _local_components(edges: pa.Table) -> pa.Table:
    """Map each non-root node of a small in-memory graph to the smallest node in its component."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    src, dst = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table([nodes.take(leaves), nodes.take(root[leaves])], schema=edges.schema)
