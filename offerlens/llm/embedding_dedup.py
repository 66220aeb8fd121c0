"""Find near-duplicate embeddings with an inverted multi-index and verify them by exact cosine similarity.

Each vector is assigned to its nearest cell (as a resident) and probes all cells within a search radius, the reach (as
a visitor). The reach is calibrated against brute-force search to meet the target recall. Visitors are compared with
residents within each cell, so a pair is found if either vector probes the other's cell.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    first,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from offerlens.llm.components import UnionFind, find_duplicate_components
from offerlens.llm.multi_index import MultiIndex
from offerlens.llm.tasks import Batches, sizes_to_bounds, map_batches, concat_ranges
from offerlens.llm.tiles import assign_tiles
from offerlens.operators.joins import materialize_join_side
from offerlens.scratch import scratch_table

_BLOCK_ROWS = 1024
_REACH_STEP = 1e-4
_SAMPLE_ROWS_PER_CENTROID = 8
_SYNTHETIC_PAIRS = 4096


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the similarity search.

    Codebooks are fitted on at most ``sample_rows`` vectors, targeting ``cell_rows`` vectors per cell for the largest
    label. Recall is measured by comparing ``query_rows`` sampled vectors against all rows. Cells with more than
    ``tile_rows`` residents and visitors are split into tiles.
    """

    min_cosine: float = 0.98
    target_recall: float = 0.99
    sample_rows: int = 16_384
    query_rows: int = 1024
    cell_rows: int = 64
    tile_rows: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Calibration:
    """A fitted index, its search radius and the measured recall (None if there were no matching pairs to measure)."""

    index: MultiIndex
    reach: float
    recall: float | None


def find_embedding_duplicates(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Flag near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    The input has columns ``vec_id``, ``label`` and ``embedding``. Rows are linked if they have the same label and
    dimension and the search finds a cosine similarity of at least ``min_cosine``, in double precision.
    ``component_id`` is the smallest ``vec_id`` in the connected component, and that row is kept. The column
    ``measured_recall`` holds ``Calibration.recall``. Identical vectors are searched only once, and tasks emit counts
    and spanning edges rather than all pairs.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite element, are never
    linked. Duplicate rows are linked to each other. A null id is kept only if its component has no other id. Empty
    input produces empty output.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    # Use two 64-bit hashes as the join key to avoid shuffling the embeddings a second time.
    hash_keys = {
        f"name_{n}": when(is_valid, xxhash64(lit(n), "label", embedding))
        for n in range(2)
    }
    hashed = vectors.select("vec_id", "label", "embedding").withColumns(hash_keys)
    distinct_vectors = (
        hashed.filter(is_valid)
        .groupBy(*hash_keys)
        .agg(
            first(concat_ws(":", size(embedding), "label")).alias("kind"),
            first(embedding).alias("embedding"),
            F.min("vec_id").alias("first_id"),
            count("*").alias("n_rows"),
        )
    )
    nodes = scratch_table(
        distinct_vectors.withColumn("node", monotonically_increasing_id())
    )

    calibration = calibrate(nodes, config)
    matches = scratch_table(_find_similar_nodes(nodes, calibration, config))
    edges = matches.filter(col("root") != col("node")).select(
        col("root").alias("a"), col("node").alias("b")
    )
    counts = matches.groupBy("node").agg(F.sum("n_found").alias("n_found"))
    components = find_duplicate_components(
        nodes.select("node", "first_id", "n_rows", *hash_keys), edges
    ).join(counts, "node", "left")
    n_links = col("n_rows") - 1 + coalesce("n_found", lit(0))
    component_lookup = materialize_join_side(
        components.select(*hash_keys, n_links.alias("n_links"), "component_id")
    )
    component_id = coalesce("component_id", "vec_id")
    return hashed.join(component_lookup, list(hash_keys), "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(calibration.recall).cast("double").alias("measured_recall"),
    )


def calibrate(nodes: DataFrame, config: SearchConfig) -> Calibration:
    """Fit the index on a sample of the distinct vectors and find the reach that meets the target recall.

    The target must be met for the queries' true neighbours across all rows. Since a few dense clusters can dominate
    those pairs, it must also be met for synthetic neighbours at exactly the minimum cosine similarity.
    """
    kind_counts = nodes.groupBy("kind", size("embedding").alias("n_dimensions")).count()
    max_count, n_dimensions = kind_counts.agg(
        F.max(struct("count", "n_dimensions"))
    ).first()[0] or (0, 0)
    if not max_count:
        return Calibration(MultiIndex(np.zeros((1, 1)), np.zeros((1, 1))), 0.0, None)
    # Sort only the hash keys, since every task emits a full sample of its own before the global limit.
    sample_keys = nodes.select("name_0").orderBy("name_0").limit(config.sample_rows)
    sample = (
        nodes.join(F.broadcast(sample_keys), "name_0")
        .select("name_0", "node", "kind", "embedding")
        .toArrow()
    )
    [sample] = sample.sort_by("name_0").combine_chunks().to_batches()
    points = _normalize_vectors(sample["embedding"], n_dimensions)
    rng = np.random.default_rng(config.seed)
    n_centroids = math.ceil(
        min(
            math.sqrt(max_count / config.cell_rows),
            len(points) / _SAMPLE_ROWS_PER_CENTROID,
        )
    )
    # Training vectors are unusually close to their centroids, so calibrate the reach on a held-out set.
    n_held_out = len(points) // 4
    index = MultiIndex.fit(
        points[n_held_out:], n_centroids, math.sqrt(2 - 2 * config.min_cosine), rng
    )

    idx = np.arange(_SYNTHETIC_PAIRS)
    held_out = points[idx % max(n_held_out, 1)]
    synthetic_reaches = index.reach_needed(
        held_out, _generate_neighbours(config.min_cosine, held_out, rng), (idx, idx)
    )
    reach = float(np.quantile(synthetic_reaches, config.target_recall, method="higher"))
    queries = sample.take(np.arange(min(config.query_rows, len(sample))))
    reaches, n_pairs = _count_true_pairs_by_reach(
        nodes, queries, index, config.min_cosine
    )
    if not len(reaches):
        return Calibration(index, reach, None)
    reach = max(
        reach,
        float(
            np.quantile(
                reaches, config.target_recall, weights=n_pairs, method="inverted_cdf"
            )
        ),
    )
    return Calibration(
        index, reach, float(n_pairs[reaches <= reach].sum() / n_pairs.sum())
    )


def _count_true_pairs_by_reach(
    nodes: DataFrame, queries: pa.RecordBatch, index: MultiIndex, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the queries with all rows, in blocks, and return a histogram of matching pairs by required reach."""
    broadcast = nodes.sparkSession.sparkContext.broadcast((queries, index))

    def count_pairs(batches: Batches) -> Batches:
        queries, index = broadcast.value
        query_vectors = _normalize_vectors(queries["embedding"], index.n_dimensions)
        for block in _iter_blocks(batches):
            block_vectors = _normalize_vectors(block["embedding"], index.n_dimensions)
            query_idx, row_idx = np.nonzero(
                query_vectors @ block_vectors.T >= min_cosine
            )
            is_pair = (
                np.array(queries["kind"])[query_idx] == np.array(block["kind"])[row_idx]
            )
            is_pair &= (
                np.array(queries["node"])[query_idx] != np.array(block["node"])[row_idx]
            )
            pairs = query_idx[is_pair], row_idx[is_pair]
            steps = np.ceil(
                index.reach_needed(query_vectors, block_vectors, pairs) / _REACH_STEP
            )
            yield pa.record_batch(
                list(np.unique(steps, return_counts=True)), ["steps", "n"]
            )

    partial_counts = map_batches(
        nodes.select("node", "kind", "embedding"), count_pairs, "steps double, n long"
    )
    histogram = partial_counts.groupBy("steps").agg(F.sum("n").alias("n")).toArrow()
    return histogram["steps"].to_numpy() * _REACH_STEP, histogram["n"].to_numpy()


def _find_similar_nodes(
    nodes: DataFrame, calibration: Calibration, config: SearchConfig
) -> DataFrame:
    """Return the matched row count (``n_found``) and local component ``root`` of each linked ``node``, per tile."""
    broadcast = nodes.sparkSession.sparkContext.broadcast(calibration)

    def add_cells(batches: Batches) -> Batches:
        index = broadcast.value.index
        reach = broadcast.value.reach
        for block in _iter_blocks(batches):
            cells, counts = index.traverse(
                _normalize_vectors(block["embedding"], index.n_dimensions), reach
            )
            yield block.append_column(
                "cells", pa.ListArray.from_arrays(sizes_to_bounds(counts), cells)
            )

    vectors = nodes.select("node", "name_0", "kind", "n_rows", "embedding")
    routed = scratch_table(
        map_batches(vectors, add_cells, f"{vectors.schema.toDDL()}, cells array<long>")
    )
    is_resident = col("nearness") == 0
    roles = {
        "is_resident": is_resident,
        "home": get("cells", 0),
        "cells": when(is_resident, col("cells")),
    }
    members = (
        routed.select("*", posexplode("cells").alias("nearness", "cell"))
        .withColumns(roles)
        .drop("nearness")
    )
    tiles = assign_tiles(members, ["kind", "cell"], config.tile_rows).groupBy(
        "kind", "cell", "tile"
    )
    return tiles.applyInArrow(
        lambda tile: _verify_tile(tile, config.min_cosine),
        "node long, root long, n_found long",
    )


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    node_ids, hashes, n_rows = (
        tile[column].to_numpy() for column in ("node", "name_0", "n_rows")
    )
    residents, visitors = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_resident", "is_visitor")
    )
    vectors = _normalize_vectors(
        tile["embedding"].combine_chunks(), len(tile["embedding"][0])
    )
    union_find = UnionFind(node_ids)
    n_matches = np.zeros(len(node_ids), np.int64)
    visit_matrix, home_idx = _build_visit_matrix(tile)
    for block in np.array_split(
        residents, len(residents) * len(visitors) // _BLOCK_ROWS**2 + 1
    ):
        # Vectors that probe each other's cells are compared twice; count the pair only in the lower hash's cell.
        owns_pair = ~visit_matrix[block][:, home_idx[visitors]] | (
            hashes[block, None] < hashes[visitors]
        )
        is_match = (vectors[block] @ vectors[visitors].T >= min_cosine) & owns_pair
        n_matches[block] += is_match @ n_rows[visitors]
        n_matches[visitors] += n_rows[block] @ is_match
        left, right = np.nonzero(is_match)
        union_find.link(block[left], visitors[right])
    roots = union_find.roots()[np.searchsorted(union_find.nodes, node_ids)]
    return pa.table({"node": node_ids, "root": roots, "n_found": n_matches}).filter(
        n_matches > 0
    )


def _build_visit_matrix(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean matrix of the home cells each resident probes, and the column index of each row's home cell."""
    home_cells, home_idx = np.unique(tile["home"].to_numpy(), return_inverse=True)
    cell_lists = tile["cells"].combine_chunks()
    rows = cell_lists.value_parent_indices().to_numpy()
    cells = cell_lists.flatten().to_numpy()
    visit_matrix = np.zeros((len(tile), len(home_cells)), bool)
    is_home = np.isin(cells, home_cells)
    visit_matrix[rows[is_home], np.searchsorted(home_cells, cells[is_home])] = True
    return visit_matrix, home_idx


def _iter_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            yield batch[start : start + _BLOCK_ROWS]


def _normalize_vectors(embeddings: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """L2-normalize valid vectors in double precision, then truncate or zero-pad them to ``n_dimensions``."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    sizes = embeddings.value_lengths().to_numpy()
    starts = sizes_to_bounds(sizes)[:-1]
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), sizes)
    vectors = np.zeros((len(sizes), n_dimensions))
    vectors[np.arange(n_dimensions) < sizes[:, None]] = values[
        concat_ranges(starts, np.minimum(sizes, n_dimensions))
    ]
    return vectors


def _generate_neighbours(
    cosine: float, points: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Generate a random neighbour with the given cosine similarity for each unit vector."""
    orthogonal = rng.normal(size=points.shape)
    orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal
