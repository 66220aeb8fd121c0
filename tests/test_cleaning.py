"""Tests for quarantining invalid offers during cleaning and merging into the stored history."""

from pathlib import Path

import pytest

from offerlens.plans import cleaning
from offerlens.plans.sql import get_statement
from offerlens.sources import stores
from tests.support import (
    US,
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    get_parquet_mtimes,
    history,
    write_tables,
)


def test_every_row_is_stored_or_quarantined_with_a_reason(spark, tmp_path):
    today = "2026-01-02"
    cases = [
        (today, "€5"),
        ("2026-02-30", "€5"),
        (today, "Sold Out"),
        (today, "5d"),
        (None, None),
    ]
    raw_offers = [
        (raw_id, "ebay", "Fan", date, None, price, at(2))
        for raw_id, (date, price) in enumerate(cases)
    ]
    data_dir = write_tables(tmp_path / "in", raw_offers=raw_offers * 2)

    assert_same_rows(
        cleaning.clean_offers(spark, data_dir, str(tmp_path)),
        [(0, "ebay", "Fan", day(2), None, 5.0)] * 2,
    )
    reasons = ["bad_date", "sold_out", "bad_price", "bad_date"]
    expected = [(*row, reason) for row, reason in zip(raw_offers[1:], reasons)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), expected * 2)


def test_parses_shop_specific_price_formats_when_currency_is_set(spark, tmp_path):
    cases = [
        ("ebay", "EUR 12,99"),
        ("amazon", "€1,299.00"),
        ("catalog", "49.9"),
        ("amazon", "$5"),
        ("ebay", "5"),
    ]
    rows = [
        (raw_id, channel, "Fan", "2026-01-02", US, price, at(2))
        for raw_id, (channel, price) in enumerate(cases)
    ]
    offers_df = cleaning.clean_offers(
        spark,
        write_tables(tmp_path / "in", raw_offers=rows),
        str(tmp_path),
        currency="EUR",
    )
    assert_same_rows(
        offers_df.select("raw_id", "price"), [(0, 12.99), (1, 1299.0), (2, 49.9)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("raw_id"), [(3,), (4,)]
    )


def test_merge_recovers_from_partial_write_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    replace_partitions = stores.replace_partitions

    def fail_after_partial_write(df, path, *columns):
        if not Path(path).exists():
            return replace_partitions(df, path, *columns)
        replace_partitions(df.filter("origin = 'incoming'").limit(20), path, *columns)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stores, "replace_partitions", fail_after_partial_write)
        cleaning.merge_offer_history(spark, awkward_dir, str(tmp_path))
    old_partition = tmp_path / "history" / "offers" / f"offer_date={day(-20)}"
    partition_mtimes = get_parquet_mtimes(old_partition)
    input_mtimes = get_parquet_mtimes(Path(awkward_dir))

    for _ in range(2):
        merged_df = cleaning.merge_offer_history(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(merged_df, awkward_dir, get_statement("merge_offer_history"))
    assert partition_mtimes and get_parquet_mtimes(old_partition) == partition_mtimes
    assert get_parquet_mtimes(Path(awkward_dir)) == input_mtimes
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() > 0


def test_successive_merges_upsert_into_existing_history(spark, tmp_path):
    history_rows = history([("Fan", 1, US, 9), ("Fan", 1, US, 8), ("Lamp", 1, US, 7)])
    batches = [
        [
            (1, "catalog", "Fan", "2026-01-01", US, "6", at(1)),
            (2, "catalog", None, "2026-01-02", None, "5", at(2)),
        ],
        [
            (3, "catalog", None, "2026-01-02", None, "4", at(3)),
            (4, "ebay", "Fan", "0001-01-01", US, "3", at(3)),
        ],
    ]
    for batch_id, raw_offers in enumerate(batches):
        data_dir = write_tables(
            tmp_path / str(batch_id), offer_history=history_rows, raw_offers=raw_offers
        )
        merged_df = cleaning.merge_offer_history(spark, data_dir, str(tmp_path / "out"))
    expected = [
        ("history", 3, 7.0),
        ("incoming", 1, 6.0),
        ("incoming", 3, 4.0),
        ("incoming", 4, 3.0),
    ]
    assert_same_rows(merged_df.select("origin", "origin_id", "price"), expected)
