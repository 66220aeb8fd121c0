"""Tests for SimHash fingerprints, covering codes and near-duplicate clustering."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from offerlens.llm import queries, simhash
from offerlens.llm.components import LINKS_PER_TASK_CONF, find_connected_components
from offerlens.llm.covering import choose_covering_codes, build_covering_codes
from offerlens.llm.tiles import assign_tiles
from tests.llm.samples import documents, edge_case_documents, min_component_ids
from tests.support import assert_same_rows, load


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def within(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.int64).view(np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def brute_force(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return [
        (*row, row[0] == row[2])
        for row in zip(
            ids, fingerprints, min_component_ids(ids, within(fingerprints, 4))
        )
    ]


def test_matches_brute_force_on_edge_cases(spark):
    rows = edge_case_documents()
    assert_same_rows(
        simhash.find_simhash_duplicates(documents(spark, rows)), brute_force(rows)
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in load(sample_dir, "documents")]
    )
    expected_hex = [
        (doc_id, f"{value % 2**64:016x}", *rest) for doc_id, value, *rest in expected
    ]
    assert_same_rows(
        queries.compute_simhash_components(spark, sample_dir), expected_hex
    )


@pytest.mark.parametrize(
    ("distance", "n_segments", "tile_rows"), [(4, 3, 8), (4, 2, 1024), (1, 1, 1024)]
)
def test_links_pairs_up_to_max_hamming_distance(
    spark, configure, distance, n_segments, tile_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng, fingerprints = random.Random(1), set()
    for cluster_size in [60, *[1] * 150]:
        center = rng.getrandbits(64)
        distances = rng.choices(
            [distance // 2, distance, distance, distance + 1], k=cluster_size
        )
        flips = (rng.sample(range(64), n_bits) for n_bits in distances)
        fingerprints |= {
            to_signed_int64(center),
            *(
                to_signed_int64(center ^ sum(1 << bit for bit in bits))
                for bits in flips
            ),
        }
    fingerprints = sorted(fingerprints)
    nodes = spark.createDataFrame(
        [(value,) for value in fingerprints], "node long"
    ).coalesce(2)

    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for a, b in simhash.link_similar_fingerprints(
        nodes, distance, build_covering_codes(distance, n_segments), tile_rows
    ).collect():
        adjacency[fingerprints.index(a), fingerprints.index(b)] = True
    assert min_component_ids(
        fingerprints, adjacency | adjacency.T
    ) == min_component_ids(fingerprints, within(fingerprints, distance))


def test_large_corpus_uses_fewer_segments():
    assert [
        len(choose_covering_codes(4, n_words)) for n_words in (0, 10**8, 10**9, 10**11)
    ] == [3, 3, 2, 2]


@pytest.mark.parametrize("n_words", [1, 10**11])
@pytest.mark.parametrize("distance", range(12))
def test_segments_cover_all_bits_and_split_distance_budget(distance, n_words):
    codes = choose_covering_codes(distance, n_words)
    assert [bit for code in codes for bit in code.bits] == list(range(64))
    assert sum(code.threshold + 1 for code in codes) == distance + 1


def test_tiling_splits_skewed_cell_and_yields_each_pair_once(spark):
    columns = "id as node", "if(id < 200, 0, id) as cell", "id % 2 = 0 as is_resident"
    members = spark.range(300, numPartitions=2).selectExpr(*columns)
    tiles = assign_tiles(members, ["cell"], 20)
    assert tiles.groupBy("cell", "tile").count().agg(F.max("count")).first()[0] <= 60
    pairs = tiles.filter("is_resident").select(
        "cell", "tile", col("node").alias("resident")
    )
    pairs = (
        pairs.join(tiles.filter("is_visitor"), ["cell", "tile"])
        .select("resident", "node")
        .collect()
    )
    assert len(pairs) == len(set(pairs)) == 100 * 200 + 50


def test_finds_components_when_edges_exceed_per_task_limit(spark, configure):
    configure({LINKS_PER_TASK_CONF: "150"})
    edges = (
        spark.range(300, numPartitions=2)
        .filter("id % 100 != 99")
        .selectExpr("id as a", "id + 1 as b")
    )
    roots = dict(find_connected_components(edges).collect())
    assert len(roots) == 300
    assert (
        len({(node // 100, root) for node, root in roots.items()})
        == len({*roots.values()})
        == 3
    )


def test_handles_empty_input(spark):
    assert simhash.find_simhash_duplicates(documents(spark, [])).collect() == []
