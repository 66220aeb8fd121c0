"""Graph clustering of rows: task-local spanning forests and distributed connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from offerlens.llm.tasks import Batches, map_batches
from offerlens.operators.graph import resolve_components, merge_neighbours
from offerlens.operators.joins import materialize_join_side
from offerlens.scratch import scratch_table

# Spark config key for the maximum number of edges that a single task may hold.
LINKS_PER_TASK_CONF = "spark.offerlens.taskLinks"
_DEFAULT_LINKS_PER_TASK = 1_000_000


class UnionFind:
    """Union-find over the rows of a batch. Stores at most one edge per node, regardless of how many are added."""

    def __init__(self, node_by_row: np.ndarray):
        self.nodes, self._index_of_row = np.unique(node_by_row, return_inverse=True)
        self._parent = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union the nodes of ``left_rows`` and ``right_rows`` element-wise."""
        a = self._index_of_row[left_rows]
        b = self._index_of_row[right_rows]
        while (is_disjoint := self._parent[a] != self._parent[b]).any():
            a = self._parent[a[is_disjoint]]
            b = self._parent[b[is_disjoint]]
            np.minimum.at(self._parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparent := self._parent[self._parent], self._parent
            ):
                self._parent = grandparent

    def roots(self) -> np.ndarray:
        """Return the root (the smallest node in the component) for each of ``nodes``."""
        return self.nodes[self._parent]

    def spanning_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the edges of a spanning forest as arrays of roots and children."""
        is_child = self.roots() != self.nodes
        return self.roots()[is_child], self.nodes[is_child]


def find_duplicate_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes in multi-row components, with each component's smallest id as ``component_id``.

    A ``node`` represents ``n_rows`` identical rows, the first of which has ``first_id``. Most rows in a corpus are
    singletons, so excluding them keeps downstream joins small.
    """
    duplicates = nodes.join(
        materialize_join_side(find_connected_components(edges)), "node", "left"
    )
    duplicates = duplicates.filter(col("component").isNotNull() | (col("n_rows") > 1))
    duplicates = duplicates.withColumn("component", coalesce("component", "node"))
    component_ids = materialize_join_side(
        duplicates.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return duplicates.join(component_ids, "component").drop("component")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the integer edge list (``a``, ``b``) to the representative node of its ``component``.

    Each distributed pass contracts the graph by a constant factor until the edge count is within the per-task
    limit. A single task then resolves the remaining graph with union-find.
    """
    max_edges_per_task = int(
        edges.sparkSession.conf.get(LINKS_PER_TASK_CONF, str(_DEFAULT_LINKS_PER_TASK))
    )
    edges, mappings = scratch_table(edges), []
    while edges.count() > max_edges_per_task:
        mapping, edges = merge_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
    return resolve_components(
        [
            *mappings,
            map_batches(
                edges.coalesce(1), _find_local_roots, "node long, component long"
            ),
        ]
    )


def _find_local_roots(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        forest = UnionFind(np.concatenate([edges["a"], edges["b"]]))
        forest.link(*np.arange(2 * len(edges)).reshape(2, -1))
        yield pa.record_batch({"node": forest.nodes, "component": forest.roots()})
