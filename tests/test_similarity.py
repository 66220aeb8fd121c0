"""Tests for the similarity join and title clustering against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from offerlens.operators import titles
from offerlens.operators.graph import connected_components
from offerlens.operators.joins import TILE_ROWS_SETTING
from offerlens.operators.similarity import find_spanning_pairs, with_token_set
from tests.support import assert_same_rows, create_dataframe, history


@pytest.fixture(scope="module")
def names() -> list[str]:
    """Generate titles of 1 to 300 tokens from vocabularies small enough that even the rarest tokens are frequent."""
    rng = random.Random(5)
    generated_titles = set()
    for vocab_size, lengths, n_titles in [
        (22, range(1, 13), 500),
        (40, range(15, 30), 120),
        (330, range(150, 300), 60),
    ]:
        vocab = [f"w{i}" for i in range(vocab_size)]
        for _ in range(n_titles // 2):
            tokens = rng.sample(vocab, rng.choice(lengths))
            generated_titles.add(" ".join(tokens))
            generated_titles.add(
                " ".join(
                    tokens[rng.randrange(len(tokens) // 3 + 1) :]
                    + rng.sample(vocab, rng.randrange(3))
                )
            )
    return sorted(generated_titles)


@pytest.fixture(scope="module")
def similarities(names) -> dict[tuple[str, str], Fraction]:
    tokens = {name: set(name.split()) for name in names}
    return {
        (a, b): Fraction(len(tokens[a] & tokens[b]), len(tokens[a] | tokens[b]))
        for a, b in combinations(names, 2)
    }


def create_offer_history(spark, names):
    return create_dataframe(
        spark, "offer_history", history((name, 1, "Shop", 1) for name in names)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return set(components.values())


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 5), Fraction(7, 10), Fraction(9, 10)]
)
def test_finds_all_pairs_meeting_similarity_threshold(
    spark, names, similarities, threshold
):
    expected = [
        (*pair, float(similarity))
        for pair, similarity in similarities.items()
        if similarity >= threshold
    ]
    assert_same_rows(
        titles.find_similar_titles(create_offer_history(spark, names), threshold),
        expected,
    )


@pytest.mark.parametrize("tile_rows", ["100000", "2"])
def test_matches_each_title_to_most_similar_catalog_name(
    spark, names, similarities, configure, tile_rows
):
    configure({TILE_ROWS_SETTING: tile_rows})
    catalog_names = names[::3]
    expected = [(name, name, 1.0) for name in catalog_names]
    for title in sorted(set(names) - set(catalog_names)):
        distance, name = min(
            (1 - similarities[min(title, name), max(title, name)], name)
            for name in catalog_names
        )
        expected.append(
            (title, name, float(1 - distance))
            if distance <= Fraction(2, 5)
            else (title, None, None)
        )
    catalog = create_dataframe(
        spark,
        "product_catalog",
        [(i, name, None, None, None) for i, name in enumerate(catalog_names)],
    )
    assert_same_rows(
        titles.match_titles(
            create_offer_history(spark, names), catalog, Fraction(3, 5)
        ),
        expected,
    )


def test_skewed_signature_optimization_preserves_clusters(
    spark, names, similarities, configure
):
    configure({TILE_ROWS_SETTING: "2"})
    clusters = find_connected_components(
        names,
        [
            pair
            for pair, similarity in similarities.items()
            if similarity >= Fraction(3, 4)
        ],
    )
    expected = [
        (title, min(cluster), len(cluster)) for cluster in clusters for title in cluster
    ]
    assert_same_rows(
        titles.cluster_titles(create_offer_history(spark, names), Fraction(3, 4)),
        expected,
    )


def test_near_duplicates_are_linked_without_enumerating_all_pairs(spark):
    near_duplicates = [f"a b c d e f g h i serial{i}" for i in range(3000)]
    tokenized = with_token_set(
        spark.createDataFrame(pa.table({"title": near_duplicates})), "title"
    )
    assert (
        find_spanning_pairs(tokenized, Fraction(4, 5)).count()
        == len(near_duplicates) - 1
    )


def test_near_duplicates_are_matched_without_enumerating_all_pairs(spark):
    """All 400 million (title, catalog name) pairs meet the similarity threshold."""
    names = [f"a b c d e f g h i no{i:05}" for i in range(20_000)]
    catalog = create_dataframe(
        spark,
        "product_catalog",
        [(i, name, None, None, None) for i, name in enumerate(names)],
    )
    expected = [(f"{name} new", name, 10 / 11) for name in names[::2]]
    expected += [(f"{name}x", names[0], 9 / 11) for name in names[1::2]]
    matches = titles.match_titles(
        create_offer_history(spark, [title for title, *_ in expected]),
        catalog,
        Fraction(3, 5),
    )
    assert_same_rows(matches, expected)


def test_connected_components_on_long_chain_star_and_single_edge(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1100)]
        + [(-2, -1)]
    )
    components = (
        connected_components(spark.createDataFrame(edges, "a long, b long"))
        .toArrow()
        .to_pandas()
    )
    assert set(
        components.groupby("component")["node"].agg(frozenset)
    ) == find_connected_components(set(sum(edges, ())), edges)
