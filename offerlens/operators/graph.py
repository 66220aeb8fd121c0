"""Iterative graph algorithms on edge tables, which are never collected to the driver."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from offerlens.operators.groups import aggregate_within, detect_skewed_groups
from offerlens.operators.joins import broadcast_if_small, estimate_row_bytes
from offerlens.scratch import scratch_table

# Steps per GMRES restart cycle; more would make the step vectors nearly linearly dependent.
_STEPS_PER_CYCLE = 8
_EDGES_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map every ``node`` in the edge list (``a``, ``b``) to a representative node of its ``component``.

    Each pass uses a new hash function and contracts every node into the neighbour, or itself, with the lowest hash.
    That shrinks any graph by a constant factor, so even a long chain needs only O(log n) passes
    (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    mappings: list[DataFrame] = []
    links = scratch_table(links)
    while not mappings or not links.isEmpty():
        mapping, links = merge_neighbours(links, seed=len(mappings))
        mappings.append(mapping)
    return resolve_components(mappings)


def merge_neighbours(links: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass, returning the ``node`` to ``component`` mapping and the edges between components."""
    endpoints = links.select(explode(array("a", "b")).alias("node"), "a", "b")
    neighbours = endpoints.select("node", explode(array("a", "b")).alias("neighbour"))
    neighbour_hash = xxhash64("neighbour", lit(seed))
    mapping = scratch_table(
        neighbours.groupBy("node").agg(
            min_by("neighbour", neighbour_hash).alias("component")
        )
    )
    remapped = (
        links.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
    )
    component_edges = remapped.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    )
    return mapping, scratch_table(component_edges.distinct())


def resolve_components(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-pass mappings to get the final ``component`` of each original ``node``."""

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("component", "final"), "component", "left")
        return joined.select("node", coalesce("final", "component").alias("component"))

    return reduce(compose_mappings, reversed(mappings))


def solve_fixed_point(
    constants: DataFrame, links: DataFrame, tolerance: float
) -> DataFrame:
    """Solve for each ``node``'s ``value``: its ``constant`` plus the contributions propagated to it through hubs.

    Each edge in ``links`` has a ``node``, a ``hub`` and two weights. A hub sums its nodes' values weighted by
    ``gives``, and a node sums its hubs' values weighted by ``takes``, so a hub with n nodes represents n * n direct
    edges. Repeated propagation must converge to zero. The equation then holds for every node within ``tolerance``.

    Each cycle propagates the residual for a few steps and adds the linear combination that minimizes the residual
    (restarted GMRES). If that stalls, all remaining cycles fall back to summing the steps, which always converges.
    """
    with _message_passing(constants, links) as propagate:
        return _solve(constants, propagate, tolerance)


def _solve(
    constants: DataFrame, propagate: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    names = [f"step_{i}" for i in range(_STEPS_PER_CYCLE + 1)]
    state = constants.select(
        "node", lit(0.0).alias("value"), col("constant").alias("residual")
    )
    use_gmres = True
    while (state.agg(F.max(F.abs("residual"))).first()[0] or 0) > tolerance:
        step = state.select("node", col("residual").alias("amount"))
        stacked = state.withColumnRenamed("residual", names[0])
        for name in names[1:]:
            step = scratch_table(propagate(step))
            stacked = stacked.unionByName(
                step.withColumnRenamed("amount", name), allowMissingColumns=True
            )
        steps = scratch_table(
            stacked.groupBy("node").agg(
                *(F.sum(name).alias(name) for name in ["value", *names])
            )
        )
        steps = steps.fillna(0.0, names)
        weights = _best_mix(steps, names) if use_gmres else None
        if weights is None:
            use_gmres, weights = False, np.eye(len(names))[-1]
        state = steps.select(
            "node",
            (col("value") + _weighted_sum(names, 1 - weights.cumsum())).alias("value"),
            _weighted_sum(names, weights).alias("residual"),
        )
    return state.select("node", (col("value") + col("residual")).alias("value"))


@contextmanager
def _message_passing(
    constants: DataFrame, links: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that propagates each node's ``amount`` one step through the hubs.

    The edges are partitioned by hub once and persisted. Each step broadcasts one value per node if these fit the
    broadcast limit, and otherwise uses a shuffle join.
    """
    nodes = constants.select("node", "constant")
    node_bytes = nodes.agg(F.sum(estimate_row_bytes(nodes))).first()[0] or 0
    is_skewed = detect_skewed_groups(links, ["hub"])
    n_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(links.count() / _EDGES_PER_TASK),
    )
    edges_by_hub = (
        links.repartition(n_partitions, "hub").sortWithinPartitions("hub").persist()
    )

    def propagate(amounts: DataFrame) -> DataFrame:
        messages = edges_by_hub.join(
            broadcast_if_small(amounts, node_bytes), "node", "left"
        )
        hub_totals = aggregate_within(
            messages, ["hub"], {"pool": F.sum(col("gives") * col("amount"))}, is_skewed
        )
        by_node = hub_totals.filter(col("takes") != 0).groupBy("node")
        return by_node.agg(F.sum(col("takes") * col("pool")).alias("amount"))

    try:
        edges_by_hub.count()
        yield propagate
    finally:
        edges_by_hub.unpersist()


def _best_mix(steps: DataFrame, names: list[str]) -> np.ndarray | None:
    """Return step weights summing to 1 that minimize the residual norm, or None if it is not at least halved."""
    index_pairs = list(combinations_with_replacement(range(len(names)), 2))
    dot_products = steps.selectExpr(
        *(f"sum({names[row]} * {names[column]})" for row, column in index_pairs)
    ).first()
    gram = np.zeros((len(names), len(names)))
    for (row, column), dot_product in zip(index_pairs, dot_products):
        gram[row, column] = gram[column, row] = dot_product
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return None
    # With few nodes the steps are linearly dependent, and rounding can push an eigenvalue to zero or below.
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    weights = (
        eigenvectors
        @ (eigenvectors.T @ (1 / norms) / np.maximum(eigenvalues, 1e-15))
        / norms
    )
    weights /= weights.sum()
    return weights if weights @ gram @ weights <= gram[0, 0] / 4 else None


def _weighted_sum(names: list[str], weights: np.ndarray) -> Column:
    return sum(col(name) * float(weight) for name, weight in zip(names, weights))
