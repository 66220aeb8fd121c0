"""Boundary tests for each job's rules, using small inputs and hand-calculated expected results."""

import pytest

from offerlens.plans.registry import get_all_jobs
from tests.support import US, assert_same_rows, at, day, history, write_tables

A = "Shop A"
B = "Shop B"
C = "Shop C"
D = "Shop D"
# Offers with a null product or seller, which all listing-level jobs ignore.
OFFERS_WITH_NULL_NAMES = [
    (None, 1, US, 7),
    (None, 2, US, 6),
    (None, 2, A, 1),
    ("Fan", 1, None, 2),
    ("Fan", 2, None, 1),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on (product, day number, seller, price) tuples plus ``OFFERS_WITH_NULL_NAMES``."""

    def run_job(job_name, offers=(), tables=None, **job_kwargs):
        data_dir = write_tables(
            tmp_path,
            **{"offer_history": history([*offers, *OFFERS_WITH_NULL_NAMES])}
            | (tables or {}),
        )
        return get_all_jobs()[job_name](spark, data_dir, **job_kwargs)

    return run_job


def listing(product: str, seller: str, prices_by_day: dict[int, float]) -> list[tuple]:
    return [
        (product, day_number, seller, price)
        for day_number, price in prices_by_day.items()
    ]


def test_price_wars_allow_three_day_gap_but_exclude_longer_gaps_misread_prices_and_single_sellers(
    run,
):
    offers = [
        ("Fan", 1, A, 10),
        ("Fan", 2, A, 9),
        ("Fan", 5, B, 8),
        ("Fan", 8, US, 7),
        ("Fan", 12, A, 6),
    ]
    offers += listing("Pot", A, {1: 10, 2: 9, 3: 8, 4: 7})
    offers += listing("Lamp", A, {1: 10, 2: 9, 4: 3.9}) + listing(
        "Lamp", B, {3: 4, 5: 3.8}
    )
    assert_same_rows(
        run("price_wars", offers), [("Fan", day(2), day(8), 3, 3, True, 10.0, 7.0)]
    )


def test_lead_survival_counts_ties_and_excludes_initial_leads(run):
    our_prices = {
        "Fan": {1: 11, 2: 10, 4: 11},
        "Pot": {1: 11, 2: 9, 4: 9},
        "Lamp": {1: 11, 2: 9, 7: 11},
    }
    our_prices["Mug"] = {1: 9, 2: 11}
    offers = [
        offer
        for product, prices in our_prices.items()
        for offer in listing(product, US, prices)
    ]
    offers += [(product, day_number, A, 10) for product, day_number, _, _ in offers]
    assert_same_rows(
        run("lead_survival", offers),
        [("unknown", 2, 3, 1, 2 / 3), ("unknown", 5, 1, 1, 0.0)],
    )


def test_false_alarm_requires_competitor_seen_within_three_days(run):
    offers = [*listing("Fan", US, {1: 10, 4: 10}), *listing("Pot", US, {1: 10, 5: 10})]
    offers += [("Fan", 1, A, 9), ("Pot", 1, A, 9)]
    expected = [
        ("Fan", day(1), 2, day(4), 1, 2, 2, True),
        ("Pot", day(1), 2, day(5), 1, 2, 1, False),
    ]
    assert_same_rows(run("false_alarm_audit", offers), expected)


def test_fetch_intervals_use_seller_prior_and_are_clamped_between_one_and_fourteen_days(
    run,
):
    offers = listing("Fan", A, {1: 5, 2: 6, 7: 6}) + listing("Pot", A, {1: 5, 14: 5})
    offers += [("Fan", 1, B, 5), ("Fan", 1, US, 5), *listing("Fan", C, {1: 5, 100: 5})]
    expected = [("Fan", A, 6, 1, 2.4 / 20, 2), ("Pot", A, 13, 0, 1.4 / 27, 5)]
    expected += [("Fan", B, 0, 0, 1.0, 1), ("Fan", C, 99, 0, 0.14 / 113, 14)]
    assert_same_rows(run("fetch_intervals", offers), expected)


def test_alerts_are_paginated_in_code_point_order(run):
    offers = [
        offer
        for name in "aZÄ"
        for offer in [*listing(name, US, {1: 10, 2: 10}), (name, 2, A, 9)]
    ]
    tables = {
        "alert_settings": [
            (1, None, "me", " x, ,y"),
            (2, US, "me", " "),
            (3, A, "me", "x"),
        ]
    }

    def build_message(part, subject, products):
        lines = "".join(
            f"- {product}: 1 (on 2026-01-01) -> 2 (on 2026-01-02)\n"
            for product in products
        )
        body = f"Rank change detected:\n\n{lines}\nAutomated notification (Task 4)."
        return 1, part, "me", ["x", "y"], "x, y", subject, len(products), body

    expected = [
        build_message(1, "Rank Change Alert", "Za"),
        build_message(2, "Rank Change Alert (part 2)", "Ä"),
    ]
    assert_same_rows(run("paged_rank_alerts", offers, tables, max_lines=2), expected)


def test_rank_change_causes_cover_each_type_and_skip_net_zero_changes(run):
    offers = [*listing("Fan", US, {1: 10, 2: 10}), ("Fan", 2, A, 9), ("Fan", 1, B, 9)]
    offers += listing("Fan", C, {1: 10, 2: 9}) + listing("Fan", D, {1: 11, 2: 10})
    offers += (
        listing("Pot", US, {1: 10, 2: 12})
        + listing("Pot", A, {1: 11, 2: 11})
        + listing("Pot", B, {1: 13, 2: 11})
    )
    offers += [
        *listing("Lamp", US, {1: 10, 2: 10}),
        ("Lamp", 1, A, 9),
        ("Lamp", 2, B, 9),
    ]
    expected = [
        ("Fan", A, 1, "entered"),
        ("Fan", B, -1, "left"),
        ("Fan", C, 1, "rival_moved"),
    ]
    expected += [("Pot", A, 1, "we_moved"), ("Pot", B, 1, "both_moved")]
    assert_same_rows(run("rank_change_causes", offers), expected)


def test_days_held_count_from_start_of_rank_streak_across_ties_and_gaps(run):
    offers = listing("Fan", US, dict.fromkeys([1, 2, 5, 11], 10)) + listing(
        "Fan", A, {1: 10, 3: 1, 5: 9}
    )
    expected = [("Fan", day(2), 1, day(5), 2, 4), ("Fan", day(5), 2, day(11), 1, 6)]
    assert_same_rows(run("rank_change_history", offers), expected)


def test_rank_confirmation_requires_three_consecutive_observations(run):
    offers = listing(
        "Fan", US, dict.fromkeys([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 15, 16], 10)
    )
    offers += listing("Fan", A, dict.fromkeys([4, 5, 10, 12, 14], 9))
    assert_same_rows(
        run("confirmed_rank_changes", offers), [("Fan", day(14), day(10), 1, 2)]
    )


def test_prices_are_forward_filled_up_to_three_days_and_never_backfilled(run):
    offers = [
        *listing("Fan", US, {4: 10, 5: 10}),
        ("Fan", 1, A, 9),
        *listing("Fan", B, {4: 10, 6: 5}),
    ]
    assert_same_rows(
        run("carried_forward_ranks", offers),
        [("Fan", day(4), 2, 1, 2, 1), ("Fan", day(5), 1, 1, 1, 1)],
    )


def test_price_cut_exposure_and_response_use_three_day_windows(run):
    offers = listing("Fan", US, {1: 10, 5: 9, 6: 9}) + listing("Fan", A, {2: 12, 8: 11})
    offers += listing("Fan", B, {1: 12, 6: 1}) + listing("Fan", C, {5: 12, 6: 12, 9: 1})
    assert_same_rows(
        run("price_cut_responses", offers), [(A, 1, 1, 3.0), (C, 1, 0, None)]
    )


def test_successful_fetch_is_fresh_at_midnight_and_stale_one_second_earlier(run):
    urls = [
        "http://a",
        "http://b",
        "http://b",
        "https://c",
        "http://B",
        " http://d",
        None,
    ]
    stale_ts = at(5, 23, 59, 59)
    attempts = [
        (1, "http://a", 200, at(6)),
        (2, "http://b", 200, stale_ts),
        (3, "http://b", 500, stale_ts),
    ]
    attempts += [
        (4, "http://b", 500, at(6)),
        (4, "http://b", 500, at(6)),
        (5, "https://c", None, at(4)),
    ]
    tables = {
        "watch_urls": [
            (request_id, "ebay", url) for request_id, url in enumerate(urls)
        ],
        "page_responses": [
            (response_id, "ebay", url, status, None, None, ts)
            for response_id, url, status, ts in attempts
        ],
    }
    expected = [
        ("ebay", "http://B", None, 0, 1),
        ("ebay", "https://c", None, 1, 2),
        ("ebay", "http://b", stale_ts, 1, 3),
    ]
    assert_same_rows(run("refetch_queue", tables=tables), expected)


def test_seller_overlap_requires_three_shared_products_regardless_of_assortment_size(
    run,
):
    products_by_seller = {
        A: "abcdd",
        B: "abce",
        "": "abz",
        None: "abc",
        C: "abcdefghijkl",
        D: "jklmnopqrs",
    }
    offers = [
        (product, 1, seller, 5)
        for seller, products in products_by_seller.items()
        for product in products
    ]
    expected = [
        (A, B, 3, 3 / 5),
        (A, C, 4, 4 / 12),
        (B, C, 4, 4 / 12),
        (C, D, 3, 3 / 19),
    ]
    assert_same_rows(run("seller_overlap", offers), expected)


def test_title_match_requires_three_of_five_tokens(run):
    offers = [
        ("a b c d e", 1, US, 9.5),
        ("A B C", 1, A, 8),
        ("e d c b a", 1, A, 10),
        ("a b", 1, B, 1),
    ]
    ranks_df = run(
        "cross_source_ranks",
        offers,
        {"product_catalog": [(1, "a b c d e", None, None, None)]},
    )
    assert_same_rows(ranks_df, [("a b c d e", day(1), 2, 2, 1)])


def test_null_empty_and_case_variant_sellers_are_distinct(run):
    offers = [
        ("Fan", 1, US, 1),
        ("Fan", 1, US, 1),
        ("Fan", 1, "our company", 1),
        ("Pot", 1, "", 1),
    ]
    expected = [(US, True, 4, 1), ("our company", False, 1, 1), ("", False, 1, 1)]
    expected += [(None, False, 2, 1), (A, False, 1, 0)]
    assert_same_rows(run("distinct_sellers", offers), expected)


def test_summary_counts_rows_with_null_names_and_only_dates_with_offers(run):
    assert_same_rows(
        run("offer_summary", [("Fan", 9, A, 1)] * 2), [(7, 3, day(1), day(9))]
    )


def test_preview_is_limited_to_28_offers_and_date_sections_may_overlap(run):
    rows = history([("Fan", 7 - i // 5, None, i) for i in range(30)])
    head = [
        row for day_number in range(2, 8) for row in rows if row[3] == day(day_number)
    ][:28]
    expected = [
        ("first_offers", line, row[3], row[0], "Fan", None, row[5])
        for line, row in enumerate(head, 1)
    ]
    for section, start in [("first_dates", 1), ("last_dates", 2)]:
        expected += [
            (section, line, day(start + line), None, None, None, None)
            for line in range(1, 6)
        ]
    assert_same_rows(run("offer_head_tail", tables={"offer_history": rows}), expected)


def test_revisions_count_only_late_arrival_days_that_change_the_rank(run):
    arrivals = [
        *[
            ("Fan", US, 10, at(0)),
            ("Fan", A, 9, at(1, 23, 59, 59)),
            ("Fan", A, 11, at(2)),
            ("Fan", B, 9, at(4)),
        ],
        *[("Fan", C, 10, at(6)), ("Fan", None, 1, at(7))],
        *[
            ("Pot", A, 9, at(1)),
            ("Pot", B, 9, at(2)),
            ("Pot", US, 10, at(3)),
            ("Pot", US, 2, at(5)),
        ],
        *[
            ("Lamp", US, 10, at(1)),
            ("Lamp", A, 9, at(1)),
            ("Lamp", A, 12, at(2)),
            ("Lamp", B, 9, at(2)),
        ],
    ]
    rows = [
        (offer_id, "ebay", product, day(1), *rest)
        for offer_id, (product, *rest) in enumerate(arrivals)
    ]
    expected = [("Fan", day(1), 2, 2, 2, day(4)), ("Pot", day(1), None, 1, 2, day(5))]
    assert_same_rows(
        run("late_offer_revisions", tables={"offer_history": rows}), expected
    )
