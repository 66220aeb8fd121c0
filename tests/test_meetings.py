"""Tests that jobs grouping sellers by product and date shuffle offers once and return the same results under skew."""

import re

import pytest

from offerlens.models import segments
from offerlens.operators import graph, groups, standing
from offerlens.operators.joins import BROADCAST_BYTES_SETTING
from offerlens.operators.titles import cross_source_ranks
from offerlens.plans import titles
from offerlens.plans.sql import get_statement
from offerlens.scratch import scratch_table
from offerlens.sources.tables import SCHEMAS, read_history
from tests.support import (
    US,
    assert_matches_sql,
    assert_same_rows,
    at,
    create_read_counting_dataframe,
    day,
    history,
    get_physical_plan,
)

LOW_GROUP_ROW_LIMIT_CONF = {groups.GROUP_ROWS_SETTING: "3"}


def capture_scratch_table_plans(monkeypatch, module) -> list[str]:
    """Patch the module's `scratch_table` and return a list that collects the physical plan of each write."""
    plans = []
    monkeypatch.setattr(
        module,
        "scratch_table",
        lambda df: plans.append(get_physical_plan(df)) or scratch_table(df),
    )
    return plans


def test_price_levels_shuffle_offers_once(spark, awkward_dir, monkeypatch, configure):
    offers = read_history(spark, awkward_dir)
    plans = capture_scratch_table_plans(monkeypatch, standing)
    levels = standing.fit_price_levels(offers, 0.1).toArrow()
    assert plans[0].count("hashpartitioning(product") == 1
    configure(LOW_GROUP_ROW_LIMIT_CONF)
    assert_same_rows(standing.fit_price_levels(offers, 0.1), levels, tolerance=1e-6)


def test_pressure_score_iteration_does_not_shuffle_edges_or_hubs(
    spark, awkward_dir, monkeypatch, configure
):
    offers = read_history(spark, awkward_dir)
    plans = capture_scratch_table_plans(monkeypatch, graph)
    scores = standing.compute_pressure_scores(offers, 0.85).toArrow()
    assert plans[0].count("BroadcastExchange") == 1
    assert not re.search(r"hashpartitioning\(hub.*ENSURE_REQUIREMENTS", plans[0])
    configure(LOW_GROUP_ROW_LIMIT_CONF | {BROADCAST_BYTES_SETTING: "0"})
    assert_same_rows(
        standing.compute_pressure_scores(offers, 0.85), scores, tolerance=1e-6
    )


def test_rival_profiles_scan_offers_once(spark, awkward_dir, configure):
    offers = read_history(spark, awkward_dir)
    profiles = segments.build_rival_profiles(offers, 1)
    assert get_physical_plan(profiles).count("FileScan") == 1
    configure(LOW_GROUP_ROW_LIMIT_CONF)
    assert_same_rows(segments.build_rival_profiles(offers, 1), profiles)


def test_ranks_with_and_without_title_matching_share_one_shuffle(
    spark, sample_dir, configure
):
    plan = get_physical_plan(titles.cross_source_ranks(spark, sample_dir))
    assert len(re.findall(r"hashpartitioning\(product#\d+, offer_date", plan)) == 1
    configure({groups.GROUP_ROWS_SETTING: "12", BROADCAST_BYTES_SETTING: "0"})
    assert assert_matches_sql(
        titles.cross_source_ranks(spark, sample_dir),
        sample_dir,
        get_statement("cross_source_ranks"),
    )


@pytest.mark.parametrize(
    ("settings", "n_passes"),
    [({}, 2), (LOW_GROUP_ROW_LIMIT_CONF, 3), ({BROADCAST_BYTES_SETTING: "0"}, 1)],
)
def test_cross_source_ranks_handle_nulls_and_duplicates_with_expected_scan_count(
    spark, configure, settings, n_passes
):
    configure(settings)
    offers = [
        ("Fan", 1, US, 10),
        ("Fan", 1, "Shop A", 11),
        ("fan", 1, "Shop A", 7),
        ("fan", 1, "Shop B", 12),
    ]
    offers += [
        ("fan", 1, US, 13),
        ("", 1, US, 5),
        (None, 1, US, 1),
        ("Fan", 1, None, 1),
        ("Lamp", 1, "Shop A", 1),
    ]
    rows = [
        *history(offers) * 2,
        (1, "ebay", "pot", day(2), US, 4.0, at(2)),
        (1, None, "Mug", day(2), US, 4.0, at(2)),
    ]
    rows += [
        (1, "catalog", "Fan", None, US, 1.0, at(1)),
        (1, "catalog", "Fan", day(3), US, None, at(3)),
    ]
    offers_df, rows_read = create_read_counting_dataframe(
        spark, rows, SCHEMAS["offer_history"]
    )
    matches = spark.createDataFrame(
        [("fan", "Fan"), ("pot", "Pot"), ("Lamp", None)], "title string, product string"
    )

    ranks = cross_source_ranks(offers_df, matches)

    expected = [
        ("Fan", day(1), 2, 3, 1),
        ("fan", day(1), 1, 1, 3),
        ("", day(1), 1, 1, 1),
    ]
    assert_same_rows(
        ranks, [*expected, ("Pot", day(2), 1, 1, None), ("Mug", day(2), 1, 1, 1)]
    )
    assert rows_read.value == n_passes * len(rows)
