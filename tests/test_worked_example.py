"""Test the report, the alert and a what-if analysis on a dataset small enough to verify by hand."""

import pyarrow.parquet as pq
import pytest

from offerlens.operators import market
from offerlens.plans import alerts, ranks
from offerlens.plans.market import market_report
from tests.support import (
    US,
    assert_same_rows,
    day,
    get_parquet_mtimes,
    create_dataframe,
    history,
    write_tables,
)

OFFERS = history(
    [
        *[
            ("Kettle", 6, US, 20),
            ("Kettle", 6, "Shop A", 18),
            ("Kettle", 6, "Shop B", 18),
        ],
        *[
            ("Kettle", 7, US, 17),
            ("Kettle", 7, US, 19),
            ("Kettle", 7, "Shop A", 18),
            ("Kettle", 7, "Shop B", 21),
        ],
        *[
            ("Lamp", 6, US, 30),
            ("Lamp", 6, "Shop A", 35),
            ("Lamp", 8, US, 40),
            ("Lamp", 8, "Shop A", 35),
        ],
        *[
            ("Mixer", 6, US, 50),
            ("Mixer", 6, "Shop B", 45),
            ("Mixer", 7, US, 44),
            ("Mixer", 7, "Shop B", 45),
        ],
        *[("Mixer", 8, US, 44), ("Toaster", 8, US, 25), ("Toaster", 9, "Shop A", 24)],
    ]
)
# The email addresses are synthetic test data.
SETTINGS = [
    (1, None, "alerts@shop.example", " a@shop.example, ,b@shop.example,"),
    (2, US, "alerts@shop.example", ""),
    (3, "Shop C", "alerts@shop.example", "c@shop.example"),
]
EXPECTED_ALERT_BODY = """Rank change detected:

- Kettle: 3 (on 2026-01-06) -> 1 (on 2026-01-07)
- Lamp: 1 (on 2026-01-06) -> 2 (on 2026-01-08)

Automated notification (Task 4)."""


@pytest.fixture
def data_dir(tmp_path):
    raw_offers = [
        (*offer[:3], str(offer[3]), offer[4], f"€{offer[5]}", offer[6])
        for offer in OFFERS
    ]
    return write_tables(
        tmp_path / "in",
        offer_history=OFFERS,
        raw_offers=raw_offers,
        alert_settings=SETTINGS,
    )


def read_rows_in_file_order(table_dir) -> list[tuple]:
    return [
        tuple(row.values())
        for path in sorted(get_parquet_mtimes(table_dir))
        for row in pq.read_table(path).to_pylist()
    ]


def test_daily_series(spark):
    series_df = market.build_market_series(
        market.compute_seller_totals(create_dataframe(spark, "offer_history", OFFERS))
    )
    expected = [
        (day(6), 18.0, 29.0, 33.33, 3),
        (day(7), 18.0, 28.0, 26.67, 2),
        (day(8), 35.0, 35.0, 36.33, 2),
    ]
    assert_same_rows(series_df, expected)


def test_market_comparison_by_product(spark):
    comparison_df = market.compare_with_market(
        create_dataframe(spark, "offer_history", OFFERS), by=["product"]
    )
    expected = [
        ("Kettle", 18, 18.75, 18.67),
        ("Lamp", 35, 35, 35),
        ("Mixer", 45, 45, 46),
        ("Toaster", 24, 24, 25),
    ]
    assert_same_rows(comparison_df, expected)


def test_rank_changes_compare_only_latest_two_dates(spark, data_dir):
    expected = [("Kettle", day(6), 3, day(7), 1), ("Lamp", day(6), 1, day(8), 2)]
    assert_same_rows(ranks.rank_changes(spark, data_dir), expected)
    expected = [("Kettle", day(6), 1, day(7), 3), ("Mixer", day(6), 1, day(7), 2)]
    assert_same_rows(ranks.rank_changes(spark, data_dir, our_seller="Shop B"), expected)


def test_one_message_per_run_and_setting(spark, data_dir, tmp_path):
    for run_id in ("monday", "monday", "tuesday"):
        messages_df = alerts.rank_alert_outbox(
            spark, data_dir, str(tmp_path), run_id=run_id
        )
    recipients = ["a@shop.example", "b@shop.example"]
    expected = (
        1,
        "alerts@shop.example",
        recipients,
        "a@shop.example, b@shop.example",
        "Rank Change Alert",
        2,
        EXPECTED_ALERT_BODY,
    )
    assert_same_rows(messages_df, [expected])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "outbox")).select("run_id"),
        [("monday",), ("tuesday",)],
    )


def test_report_and_timeline_are_written_in_sorted_order(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for table_name, job in {
        "report": market_report,
        "rank_timeline": ranks.our_rank_timeline,
    }.items():
        job(spark, awkward_dir, str(tmp_path / job.__name__))
        table_dir = tmp_path / job.__name__ / table_name
        assert len(get_parquet_mtimes(table_dir)) > 1
        assert read_rows_in_file_order(table_dir) == sorted(
            read_rows_in_file_order(table_dir)
        )
