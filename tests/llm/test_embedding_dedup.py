"""Tests for embedding near-duplicate detection against a brute-force reference."""

import math

import numpy as np
import pytest

from offerlens.llm import queries
from offerlens.llm.embedding_dedup import SearchConfig, find_embedding_duplicates
from offerlens.llm.multi_index import MultiIndex
from tests.llm.samples import min_component_ids, with_conflicting_columns
from tests.support import assert_same_rows, load


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "vec_id long, label int, embedding array<double>"
        ).coalesce(2)
    )


def build_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def test_traverse_visits_all_cells_within_reach_nearest_first():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    vectors = rng.normal(size=(50, 5))
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells, counts = index.traverse(vectors, reach=4)
    for vector, visited in zip(vectors, np.split(cells, counts.cumsum())):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert visited.tolist() == [
            cell
            for cell in np.argsort(distances)
            if distances[cell] <= distances.min() + 4
        ]


def test_recall_with_near_threshold_pairs_and_large_dense_cluster(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(500, 32))
    cluster = rng.normal(size=32) + 0.02 * rng.normal(size=(450, 32))
    vectors = np.vstack(
        [
            base_vectors,
            3 * (base_vectors + 0.19 * rng.normal(size=base_vectors.shape)),
            cluster,
            cluster[:50],
        ]
    )
    labels = (np.arange(1500) % 10 == 0).astype(int)
    rows = list(zip(range(1500), labels.tolist(), vectors.tolist()))

    config = SearchConfig(cell_rows=8, tile_rows=100, sample_rows=600, query_rows=200)
    result = find_embedding_duplicates(embeddings(spark, rows), config)

    _, n_links, component_id, kept, measured_recall = np.array(
        sorted(result.collect())
    ).T
    expected = build_adjacency_matrix(vectors, labels).sum(axis=1)
    assert (n_links <= expected).all() and 300 < expected[:1000].sum() < 900
    assert (
        n_links[:1000].sum() >= 0.97 * expected[:1000].sum()
        and n_links.sum() >= 0.99 * expected.sum()
    )
    assert measured_recall[0] == pytest.approx(n_links.sum() / expected.sum(), abs=0.01)
    assert (
        component_id[500:1000]
        == np.where(n_links[:500], np.arange(500), np.arange(500, 1000))
    ).all()
    assert set(component_id[1000:]) == {1000, 1001} and kept.sum() == len(
        set(component_id)
    )


def test_edge_cases(spark):
    def unit_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees)), 0.0]

    chain = [
        (5, 1, unit_vector(0), 1, 3),
        (4, 1, unit_vector(11), 2, 3),
        (3, 1, unit_vector(22), 1, 3),
        (2, 1, unit_vector(34), 0, 2),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    cases = [
        *chain,
        *(
            (10 + i, 1, vector, 0, 10 + i)
            for i, vector in enumerate(invalid_vectors * 2)
        ),
        *[
            (30, None, unit_vector(0), 0, 30),
            (31, None, unit_vector(0), 0, 31),
            (32, 2, unit_vector(0), 0, 32),
        ],
        *[(40, 3, [1e200, 0.0, 0.0], 3, 40)] * 2,
        *[
            (41, 3, [1e-200, 0.0, 0.0], 3, 40),
            (None, 3, unit_vector(0), 3, 40),
            (None, 4, unit_vector(0), 0, None),
        ],
        *[
            (50, 1, [1.0], 1, 50),
            (51, 1, [2.0], 1, 50),
            (52, 1, [1.0, 0.0, 0.0, 0.0], 0, 52),
        ],
    ]
    result = find_embedding_duplicates(
        embeddings(spark, [case[:3] for case in cases])
    ).drop("measured_recall")
    assert_same_rows(
        result,
        [
            (vec_id, n_links, component_id, vec_id == component_id)
            for vec_id, _, _, n_links, component_id in cases
        ],
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    ids, vectors, labels = zip(
        *(row.values() for row in load(sample_dir, "embeddings"))
    )
    adjacency = build_adjacency_matrix(np.array(vectors), np.array(labels))
    expected = zip(
        ids, adjacency.sum(axis=1).tolist(), min_component_ids(list(ids), adjacency)
    )
    assert_same_rows(
        queries.compute_embedding_components(spark, sample_dir).drop(
            "kept", "measured_recall"
        ),
        expected,
    )


def test_empty_input(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []
