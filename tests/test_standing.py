"""Tests for pressure scores and price levels against dense-matrix reference solutions."""

import numpy as np
import pytest

from offerlens.operators import graph
from offerlens.plans import rivals
from offerlens.plans.sql import get_statement
from tests.support import US, assert_same_rows, history, run_sql, write_tables

# Covers two disconnected markets, an always-cheapest seller, a seller with no rivals, and a tie for the lowest price.
DISCONNECTED_OFFERS = history(
    [
        *[
            ("Fan", 1, "Leader", 1),
            ("Fan", 1, US, 2),
            ("Fan", 1, "Shop A", 3),
            ("Lamp", 1, "Hermit", 5),
        ],
        *[("Fan", 2, "Leader", 2), ("Fan", 2, US, 2), ("Fan", 2, "Shop A", 4)],
        *[
            ("Pot", 1, "East", 1),
            ("Pot", 1, "West", 2),
            ("Pot", 2, "East", 3),
            ("Pot", 2, "West", 2),
        ],
    ]
)


@pytest.fixture(params=["sample", "islands"])
def data_dir(request, sample_dir, tmp_path):
    return (
        sample_dir
        if request.param == "sample"
        else write_tables(tmp_path, offer_history=DISCONNECTED_OFFERS)
    )


def load_sellers_and_daily_prices(data_dir: str, statement_name: str):
    """Return all sellers and a (seller indices, daily prices) pair for each product and date."""
    prices = run_sql(
        data_dir, f"SELECT * EXCLUDE (exact) FROM ({get_statement(statement_name)})"
    ).to_pandas()
    sellers, seller_indices = np.unique(prices["seller"], return_inverse=True)
    group_row_indices = prices.groupby(["product", "offer_date"]).indices.values()
    return sellers, [
        (seller_indices[rows], prices["price"].to_numpy()[rows].round(9))
        for rows in group_row_indices
    ]


def test_pressure_scores_match_dense_solution(spark, data_dir):
    sellers, price_groups = load_sellers_and_daily_prices(data_dir, "day_prices")
    n = len(sellers)
    weights = np.zeros((n, n))
    for seller_indices, prices in price_groups:
        cheapest_indices = seller_indices[prices == prices.min()]
        weights[
            np.ix_(cheapest_indices, seller_indices[prices > prices.min()])
        ] += 1 / len(cheapest_indices)
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n)
    )
    assert_same_rows(
        rivals.seller_pressure_scores(spark, data_dir),
        zip(sellers, scores),
        tolerance=1e-6,
    )


def test_price_levels_match_dense_solution(spark, data_dir):
    sellers, price_groups = load_sellers_and_daily_prices(
        data_dir, "positive_day_prices"
    )
    n = len(sellers)
    normal_matrix = np.zeros((n, n))
    rhs = np.zeros(n)
    counts = np.zeros(n, int)
    for seller_indices, prices in price_groups:
        if len(seller_indices) > 1:
            centering_matrix = np.eye(len(seller_indices)) - 1 / len(seller_indices)
            normal_matrix[
                np.ix_(seller_indices, seller_indices)
            ] += centering_matrix + 0.1 * np.eye(len(seller_indices))
            rhs[seller_indices] += centering_matrix @ np.log(prices)
            counts[seller_indices] += 1
    has_rivals = counts > 0
    levels = np.exp(
        np.linalg.solve(normal_matrix[np.ix_(has_rivals, has_rivals)], rhs[has_rivals])
    )
    expected = zip(sellers[has_rivals], counts[has_rivals], levels)
    assert_same_rows(
        rivals.seller_price_levels(spark, data_dir), expected, tolerance=1e-6
    )


@pytest.mark.parametrize(
    "job", [rivals.seller_pressure_scores, rivals.seller_price_levels]
)
def test_empty_input_returns_no_sellers(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_fixed_point_solver_converges_without_acceleration(spark, monkeypatch):
    monkeypatch.setattr(graph, "_best_mix", lambda *_: None)
    constants = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0)], "node string, constant double"
    )
    cycle_edges = [
        ("a", 1, 1.0, 0.0),
        ("b", 1, 0.0, 0.25),
        ("b", 2, 1.0, 0.0),
        ("a", 2, 0.0, 0.25),
    ]
    edges = spark.createDataFrame(
        cycle_edges, "node string, hub int, gives double, takes double"
    )
    assert_same_rows(
        graph.solve_fixed_point(constants, edges, 1e-8),
        [("a", 16 / 15), ("b", 4 / 15)],
        tolerance=1e-7,
    )
