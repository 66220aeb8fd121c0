"""End-to-end tests for the scheduled daily run and the CLI."""

import re
from pathlib import Path

import pytest

from offerlens import cli
from offerlens.operators import ranking
from offerlens.plans import daily
from offerlens.plans.sql import expand_subqueries, get_statement
from offerlens.sources.stores import HistoryStore
from offerlens.sources.tables import read_history
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.support import (
    US,
    assert_matches_sql,
    assert_same_rows,
    at,
    create_read_counting_dataframe,
    day,
    get_parquet_mtimes,
    history,
    load,
    read_csv,
    run_sql,
    write_tables,
)


def test_daily_run_is_restartable_and_alerts_exactly_once(spark, tmp_path, monkeypatch):
    tables = generate_edge_case_tables(seed=11)
    data_dir = write_tables(tmp_path / "in", **tables)
    out_dir = tmp_path / "out"
    argv = [
        "daily_monitor_run",
        "--input",
        data_dir,
        "--output",
        str(out_dir),
        "--run-date",
        "2026-01-06",
    ]

    def raise_interrupted(*_):
        raise InterruptedError

    def run_with_failure_at(stage):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(daily, stage, raise_interrupted)
            cli.main(argv)

    run_with_failure_at("alert_outbox_sink")
    # Simulate a truncated file left by an interrupted outbox write.
    (out_dir / "outbox" / "run_id=2026-01-06").mkdir(parents=True)
    (out_dir / "outbox" / "run_id=2026-01-06" / "part-0.parquet").write_text("cut off")
    run_with_failure_at("market_report")
    outbox_mtimes = get_parquet_mtimes(out_dir / "outbox")
    cli.main(argv)
    assert get_parquet_mtimes(out_dir / "outbox") == outbox_mtimes

    inputs = (
        load(data_dir, name)
        for name in [
            "product_catalog",
            "search_responses",
            "watch_urls",
            "page_responses",
        ]
    )
    snapshot = [
        (*offer[:3], "2026-01-06", *offer[3:])
        for offer in brute_force.expected_snapshot(*inputs)
    ]
    assert_same_rows(spark.read.parquet(str(out_dir / "products")), snapshot)
    assert len(read_csv(out_dir / "offers_csv")[1]) == len(snapshot)
    assert spark.read.parquet(str(out_dir / "rejected_requests")).count() > 0

    raw_dir = write_tables(
        tmp_path / "gathered", raw_offers=[(*offer, at(6)) for offer in snapshot]
    )
    new_offers = [
        (*offer.values(), at(6))
        for offer in run_sql(raw_dir, get_statement("clean_offers")).to_pylist()
    ]
    offers = new_offers + [
        offer for offer in tables["offer_history"] if offer[3] < day(6)
    ]
    combined_dir = write_tables(
        tmp_path / "all", offer_history=offers, alert_settings=tables["alert_settings"]
    )
    for path, sql in {
        "results/daily_monitor_run": get_statement("rank_changes"),
        "report": get_statement("report_series"),
        "outbox/run_id=2026-01-06": expand_subqueries(
            "SELECT * EXCLUDE (part) FROM {{paged_rank_alerts}}"
        ),
    }.items():
        assert (
            assert_matches_sql(
                spark.read.parquet(str(out_dir / path)), combined_dir, sql
            )
            > 0
        )


def test_monitor_compares_consecutive_dates_and_restarts_without_duplicates(
    spark, tmp_path, monkeypatch
):
    # Synthetic responses. The competitor undercuts us on the 4th and 5th, and is sold out on the 6th.
    page = '<span id="productTitle">Fan</span><a id="sellerProfileTriggerId">Shop A</a>'
    prices = {
        4: '<span class="aok-offscreen">€9.00',
        5: '<span class="aok-offscreen">€8.00',
        6: "",
    }
    stored_offers = [("Fan", 1, US, 10), ("Fan", 4, "Shop A", 99), ("Fan", 7, US, 1)]
    stored_offers += [("Pot", 1, US, 10), ("Pot", 2, US, 10), ("Pot", 2, "Shop A", 9)]
    data_dir = write_tables(
        tmp_path / "in",
        product_catalog=[(1, "Fan", "https://vergleich.example/fan", 10.0, None)],
        search_responses=[
            (n, "site:vergleich.example Fan", 200, "{}", None, at(n)) for n in prices
        ],
        watch_urls=[(1, "amazon", "url")],
        page_responses=[
            (n, "amazon", "url", 200, page + price, None, at(n))
            for n, price in prices.items()
        ],
        offer_history=history(stored_offers),
        alert_settings=[(1, None, "from@shop.example", "to@shop.example")],
    )
    out_dir = tmp_path / "out"

    def fail_after_outbox_write(*args, original_sink=daily.alert_outbox_sink):
        original_sink(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "alert_outbox_sink", fail_after_outbox_write)
        cli.main(
            [
                "day_by_day_monitor",
                "--input",
                data_dir,
                "--output",
                str(out_dir),
                "--last-run-date",
                "2026-01-04",
            ]
        )
    mtimes_before = get_parquet_mtimes(out_dir / "outbox") | get_parquet_mtimes(
        out_dir / "history" / "offers" / "offer_date=2026-01-01"
    )
    changes_df = daily.day_by_day_monitor(spark, data_dir, str(out_dir))

    assert_same_rows(
        changes_df, [(day(4), "Fan", day(1), 1, 2), (day(6), "Fan", day(5), 2, 1)]
    )
    assert mtimes_before.items() <= get_parquet_mtimes(out_dir).items()
    messages_df = spark.read.parquet(str(out_dir / "outbox")).selectExpr(
        "string(run_id)", "split(body, '\n')[2]"
    )
    lines = [
        f"- Fan: 1 (on {day(1)}) -> 2 (on {day(4)})",
        f"- Fan: 2 (on {day(5)}) -> 1 (on {day(6)})",
    ]
    assert_same_rows(messages_df, zip(["2026-01-04", "2026-01-06"], lines))
    new_offers = [
        *(("Fan", n, US, 10) for n in prices),
        ("Fan", 4, "Shop A", 9),
        ("Fan", 5, "Shop A", 8),
    ]
    offers_df = spark.read.parquet(str(out_dir / "history" / "offers")).select(
        "product", "offer_date", "seller", "price"
    )
    assert_same_rows(
        offers_df,
        [
            row[2:6]
            for row in history([stored_offers[0], *stored_offers[2:], *new_offers])
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(out_dir / "quarantine")).select("run_date", "reason"),
        [(day(6), "sold_out")],
    )


def test_each_stored_date_is_ranked_once_despite_gaps_nulls_and_duplicates(
    spark, tmp_path, monkeypatch
):
    # Synthetic responses and addresses. There is no run on the 5th, and the competitor is sold out on the 7th.
    page = '<span id="productTitle">Fan</span><a id="sellerProfileTriggerId">Shop A</a>'
    prices = {
        4: '<span class="aok-offscreen">€9.00',
        6: '<span class="aok-offscreen">€11.00',
        7: "",
    }
    stored_offers = [
        ("Fan", 1, US, 10),
        ("Fan", 5, US, 10),
        ("Fan", 5, "Shop A", 7),
        ("Fan", 5, "Shop B", 8),
    ]
    stored_offers += [
        ("Pot", -80, US, 10),
        ("Pot", 7, US, 10),
        ("Pot", 7, "Shop B", 9),
        ("Pot", 7, None, 1),
    ]
    stored_offers += [(None, 1, US, 10), (None, 6, US, 10), (None, 6, "Shop B", 9)]
    stored_offers += [("", 2, US, 10), ("", 9, US, 10), ("", 9, "Shop B", 9)]
    data_dir = write_tables(
        tmp_path / "in",
        product_catalog=[(1, "Fan", "https://vergleich.example/fan", 10.0, None)],
        search_responses=[
            (n, "site:vergleich.example Fan", 200, "{}", None, at(n)) for n in prices
        ],
        watch_urls=[(1, "amazon", "url")],
        page_responses=[
            (n, "amazon", "url", 200, page + price, None, at(n))
            for n, price in prices.items()
        ],
        offer_history=[
            *history(stored_offers) * 2,
            (1, "catalog", "Pot", None, US, 1.0, at(1)),
        ],
        alert_settings=[
            (1, None, "from@shop.example", "to@shop.example"),
            (2, "Shop A", None, "to@shop.example"),
        ],
    )
    ranked_dates = []

    def spy_on_rank_changes(
        offers_df, *args, original_fn=daily.watched_rank_changes, **kwargs
    ):
        ranked_dates.append({offer.offer_date for offer in offers_df.collect()})
        return original_fn(offers_df, *args, **kwargs)

    monkeypatch.setattr(daily, "watched_rank_changes", spy_on_rank_changes)
    changes_df = daily.day_by_day_monitor(spark, data_dir, str(tmp_path / "out"))

    expected_changes = [
        (day(4), "Fan", day(1), 1, 2),
        (day(6), "Fan", day(5), 3, 1),
        (day(7), "Pot", day(-80), 1, 2),
    ]
    assert_same_rows(changes_df, expected_changes)
    messages_df = spark.read.parquet(str(tmp_path / "out" / "outbox")).select(
        "run_id", "setting_id", "n_changes"
    )
    assert_same_rows(
        messages_df, [(day(4), 1, 1), (day(6), 1, 1), (day(6), 2, 1), (day(7), 1, 1)]
    )
    assert ranked_dates == [
        set(map(day, day_numbers)) for day_numbers in [(-80, 1, 2, 4), (5, 6), (7,)]
    ]


def test_new_history_store_reads_initial_offers_once(spark, tmp_path):
    offers = [
        ("history", 1, "amazon", None, offer_date, US, 1.0)
        for offer_date in (day(1), day(1), day(2), None)
    ]
    offers_df, read_counter = create_read_counting_dataframe(
        spark, offers, HistoryStore.SCHEMA
    )
    store = HistoryStore(spark, str(tmp_path)).open(offers_df)
    assert_same_rows(store.read(), offers)
    assert read_counter.value == len(offers)


def test_latest_offers_are_averaged_without_rescanning_history(
    spark, awkward_dir, monkeypatch
):
    offers_df = read_history(spark, awkward_dir)
    scanned_files = set()

    def spy_on_daily_mean(df, original_fn=ranking.product_daily_mean):
        scanned_files.update(df.inputFiles())
        return original_fn(df)

    monkeypatch.setattr(ranking, "product_daily_mean", spy_on_daily_mean)
    assert (
        assert_matches_sql(
            ranking.rank_changes(offers_df), awkward_dir, get_statement("rank_changes")
        )
        > 0
    )
    assert scanned_files and scanned_files.isdisjoint(offers_df.inputFiles())


def test_monitor_without_responses_returns_no_rows(spark, empty_dir):
    assert daily.day_by_day_monitor(spark, empty_dir).collect() == []


def test_daily_run_without_changes_writes_no_message(spark, empty_dir, tmp_path):
    assert daily.daily_monitor_run(spark, empty_dir, str(tmp_path)).count() == 0
    assert spark.read.parquet(str(tmp_path / "outbox")).count() == 0


def test_cli_requires_run_date_for_daily_run(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_monitor_run", "--input", "in", "--output", "out"])
    assert "--run-date" in capsys.readouterr().err


def test_cli_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "rank_change_monitor" in capsys.readouterr().out
