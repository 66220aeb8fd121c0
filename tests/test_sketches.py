"""Tests that estimates stay within their error bounds on groups large enough to make the sketches lossy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from offerlens.operators import sketches
from offerlens.plans import profiling
from tests.support import US, assert_same_rows, day, run_sql

N_ROWS = 150_000


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Generate offers with skewed sellers, split evenly between a few popular products and products seen about once."""
    rng = np.random.default_rng(6)
    products = np.where(
        rng.random(N_ROWS) < 0.5, rng.zipf(1.3, N_ROWS), rng.integers(0, N_ROWS, N_ROWS)
    ).astype(str)
    offers = pd.DataFrame(
        {
            "product": products,
            "offer_date": [
                day(int(day_number)) for day_number in rng.integers(0, 20, N_ROWS)
            ],
            "seller": (rng.zipf(1.5, N_ROWS) % 60).astype(str),
            "price": rng.lognormal(3, 1, N_ROWS).round(2) - 2,
        }
    )
    return offers.replace(
        {"product": {"2": None, "3": ""}, "seller": {"2": US, "3": None}}
    )


@pytest.fixture(scope="module")
def offers(spark, table):
    return (
        spark.createDataFrame(pa.Table.from_pandas(table)).repartition(5).checkpoint()
    )


def test_price_quantiles_are_within_rank_error_bounds(offers, table):
    rival_offers = table[(table["price"] > 0) & (table["seller"] != US)]
    estimates = (
        sketches.estimate_price_quantiles(offers)
        .toArrow()
        .to_pandas()
        .set_index("product")
    )
    assert (
        estimates["n_offers"].to_dict()
        == rival_offers.groupby("product").size().to_dict()
    )
    for column, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
        price_diff = rival_offers["price"] - rival_offers["product"].map(
            estimates[column]
        )
        assert (price_diff == 0).groupby(rival_offers["product"]).any().all()
        assert (price_diff < 0).groupby(
            rival_offers["product"]
        ).mean().max() <= quantile + 0.01
        assert (price_diff <= 0).groupby(
            rival_offers["product"]
        ).mean().min() >= quantile - 0.01


def test_assortment_counts_are_within_error_bounds(offers, table):
    valid_offers = table.dropna()
    week_starts = [
        offer_date - pd.Timedelta(days=offer_date.weekday())
        for offer_date in valid_offers["offer_date"]
    ]
    weekly_and_overall = pd.concat(
        [
            valid_offers.assign(week_start=week_starts),
            valid_offers.assign(week_start="all"),
        ]
    )
    exact_counts = (
        weekly_and_overall.groupby(["seller", "week_start"], sort=False)["product"]
        .agg(["size", "nunique"])
        .to_dict("index")
    )
    estimates = sketches.estimate_assortment_counts(
        sketches.weekly_assortments(offers)
    ).collect()
    assert len(estimates) == len(exact_counts)
    for seller, week_start, n_offers, n_products in estimates:
        expected = exact_counts[seller, week_start or "all"]
        assert n_offers == expected["size"]
        assert abs(n_products - expected["nunique"]) <= max(
            1, 0.05 * expected["nunique"]
        )


def test_persisted_weekly_sketches_can_be_merged(spark, awkward_dir, tmp_path):
    profiling.approx_assortment_counts(spark, awkward_dir, str(tmp_path))
    recent_sketches = spark.read.parquet(str(tmp_path / "weekly_assortments")).where(
        "week_start >= '2025-12-22'"
    )
    query = """SELECT seller, count(*), count(DISTINCT product) FROM offer_history
               WHERE offer_date >= '2025-12-22' AND product IS NOT NULL AND seller IS NOT NULL GROUP BY seller"""
    merged_counts = (
        sketches.estimate_assortment_counts(recent_sketches)
        .where("week_start is null")
        .drop("week_start")
    )
    assert_same_rows(merged_counts, run_sql(awkward_dir, query))


def test_heavy_hitters_are_within_error_bounds(offers, table):
    estimates = {
        (kind, name): count
        for kind, name, count in sketches.find_heavy_hitters(offers, 0.005).collect()
    }
    exact_counts = {
        (kind, name): n
        for kind in ("product", "seller")
        for name, n in table[kind].value_counts().items()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * N_ROWS
    } <= set(estimates)
    assert ("product", "") in estimates
    for key, count in estimates.items():
        assert exact_counts[key] >= 0.004 * N_ROWS
        assert abs(count - exact_counts[key]) <= 0.001 * N_ROWS


@pytest.mark.parametrize(
    "job",
    [
        profiling.approx_price_quantiles,
        profiling.approx_assortment_counts,
        profiling.approx_dominant_names,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
