"""Tests that streaming jobs write each batch once and limit further I/O to the rows their results depend on."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from offerlens.operators import day_filter, groups
from offerlens.streaming import ranks
from offerlens.streaming.market import Undercuts
from offerlens.streaming.ranks import AlertOutbox, RankChangeMonitor
from offerlens.streaming.tables import DatePartitionedTable
from tests.support import (
    US,
    assert_same_rows,
    at,
    create_read_counting_dataframe,
    day,
    create_dataframe,
    history,
)

# Twenty shops are priced above us for thirty days. A new seller undercuts us on the last day.
OFFERS = [
    ("Fan", day_number, f"Shop {shop}" if shop else US, 10 + shop)
    for day_number in range(1, 31)
    for shop in range(21)
]
OFFERS.append(("Fan", 30, "Newcomer", 9))


@pytest.fixture
def scratch_rows(spark):
    """Return a function that counts the rows in scratch tables written since the test started."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.glob("table-*/*.parquet"))
    return lambda: sum(
        pq.read_metadata(file).num_rows
        for file in set(checkpoint_dir.glob("table-*/*.parquet")) - existing_files
    )


def test_alerts_do_not_copy_batch_to_scratch_tables(spark, tmp_path, scratch_rows):
    # Dummy email addresses.
    job = AlertOutbox(
        spark,
        str(tmp_path),
        create_dataframe(
            spark, "alert_settings", [(1, None, "a@x.example", "b@x.example")]
        ),
    )
    job.apply(create_dataframe(spark, "offer_history", history(OFFERS)), 0)
    assert_same_rows(
        job.result().select("line"), [(f"- Fan: 1 (on {day(29)}) -> 2 (on {day(30)})",)]
    )
    assert scratch_rows() < len(OFFERS) / 5


def test_rank_changes_are_exact_despite_day_filter_collisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(day_filter, "_SLOTS", 1)
    job = RankChangeMonitor(spark, str(tmp_path))
    batches = [
        [
            ("Fan", 1, US, 10),
            ("Fan", 2, US, 10),
            ("Pot", 1, US, 5),
            ("Pot", 65, US, 5),
            ("Pot", 66, US, 5),
        ],
        [("Fan", 1, "Shop A", 9), ("Pot", 1, "Shop A", 4)],
    ]
    for batch_id, offers in enumerate(batches):
        job.apply(create_dataframe(spark, "offer_history", history(offers)), batch_id)
    assert_same_rows(job.result(), [("Fan", day(1), 2, day(2), 1)])


def test_ranking_does_not_copy_rival_prices_to_scratch_tables(
    spark, tmp_path, scratch_rows
):
    offers = [
        ("Fan", day_number, f"Shop {shop}", shop)
        for day_number in (1, 2)
        for shop in range(100)
    ]
    job = RankChangeMonitor(spark, str(tmp_path))
    job.apply(
        create_dataframe(
            spark,
            "offer_history",
            history([*offers, ("Fan", 1, US, 10), ("Fan", 2, US, 20)]),
        ),
        0,
    )
    assert_same_rows(job.result(), [("Fan", day(1), 11, day(2), 21)])
    assert scratch_rows() < len(offers) / 5


def test_ranks_skewed_and_non_skewed_products_in_same_batch(spark, tmp_path, configure):
    configure({groups.GROUP_ROWS_SETTING: "10", groups.TASK_ROWS_SETTING: "10"})
    offers = [*OFFERS, ("Pot", 1, US, 5), ("Pot", 1, "Shop A", 4), ("Pot", 2, US, 5)]
    job = RankChangeMonitor(spark, str(tmp_path))
    job.apply(create_dataframe(spark, "offer_history", history(offers)), 0)
    assert_same_rows(
        job.result(), [("Fan", day(29), 1, day(30), 2), ("Pot", day(1), 2, day(2), 1)]
    )


def test_undercuts_do_not_copy_batch_to_scratch_tables(spark, tmp_path, scratch_rows):
    job = Undercuts(spark, str(tmp_path))
    job.apply(
        job.transform(create_dataframe(spark, "offer_history", history(OFFERS))), 0
    )
    assert_same_rows(
        job.result(), [(len(OFFERS), "Fan", day(30), "Newcomer", 9.0, 10.0)]
    )
    assert scratch_rows() < len(OFFERS) / 5


@pytest.mark.parametrize("dates", [[day(1), day(1), day(-70), None], [None], []])
def test_new_and_replayed_batches_are_read_once(spark, tmp_path, dates):
    schema = "product string, offer_date date"
    rows = [(None, offer_date) for offer_date in dates]
    table = DatePartitionedTable(spark, str(tmp_path), schema, col("offer_date"))
    for _ in range(2):
        batch, rows_read = create_read_counting_dataframe(spark, rows, schema)
        assert_same_rows(
            table.append_unshuffled(0, batch, "product"),
            [row for row in rows if row[1]],
        )
        assert rows_read.value == len(rows)


def test_older_date_partitions_are_not_rescanned_for_row_counts(
    spark, tmp_path, monkeypatch
):
    older_offers = [
        ("Pot", 3, US, 5),
        ("Pot", 3, "Shop A", 4),
        ("Pot", 4, US, 5),
        ("Pot", 4, None, 1),
        (None, 4, US, 1),
    ]
    batches = [
        [
            *history(OFFERS + older_offers) * 2,
            (1, "catalog", "Pot", None, US, 1.0, at(1)),
        ],
        [],
    ]
    batches.append(history([("Pot", 3, "Shop B", 3)]))
    scanned_files = []

    def shares_spy(totals, keys):
        scanned_files.append(set(totals.inputFiles()))
        return groups.Shares(totals, keys)

    monkeypatch.setattr(ranks, "Shares", shares_spy)
    # Dummy email addresses.
    job = AlertOutbox(
        spark,
        str(tmp_path),
        create_dataframe(
            spark, "alert_settings", [(1, None, "a@x.example", "b@x.example")]
        ),
    )
    for batch_id, offers in enumerate(batches):
        job.apply(create_dataframe(spark, "offer_history", offers), batch_id)

    expected_lines = [
        (f"- Fan: 1 (on {day(29)}) -> 2 (on {day(30)})",),
        (f"- Pot: 3 (on {day(3)}) -> 1 (on {day(4)})",),
    ]
    assert_same_rows(job.result().select("line"), expected_lines)
    assert_same_rows(job.outbox.read().select("n_changes"), [(2,), (1,)])
    older_files = job.totals.read_dates([day(3), day(4)], before=1).inputFiles()
    assert older_files and scanned_files[0] and scanned_files[0].isdisjoint(older_files)
