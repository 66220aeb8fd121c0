"""Streaming jobs converge to the batch result despite out-of-order data, duplicates and restarts."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from offerlens.plans import streams
from offerlens.plans.sql import expand_subqueries, get_statement
from offerlens.sources.tables import table_path
from offerlens.streaming.fetches import FetchHealth, RetrySessions
from offerlens.streaming.ingest import OfferIngest, PageOffers
from offerlens.streaming.market import LatestPrices, MarketSeries, Undercuts
from offerlens.streaming.ranks import AlertOutbox, RankChangeMonitor
from offerlens.streaming.tables import DatePartitionedTable, UpsertTable
from tests import brute_force
from tests.support import (
    US,
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    create_dataframe,
    history,
    load,
    run_sql,
)


@pytest.fixture
def run_in_pieces(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream the shuffled edge-case tables in three micro-batches, failing and restarting after the second is written."""

    def run(job, job_class, *streamed_tables):
        landing_dir = tmp_path / "landing"
        output_dir = str(tmp_path / "out")
        landing_dir.mkdir()
        for name in ("watch_urls", "alert_settings"):
            pq.write_table(
                pq.read_table(table_path(awkward_dir, name)),
                table_path(str(landing_dir), name),
            )

        def write_input_batch(batch_index):
            for name in streamed_tables:
                table = pq.read_table(table_path(awkward_dir, name))
                table_dir = Path(table_path(str(landing_dir), name))
                table_dir.mkdir(exist_ok=True)
                pq.write_table(
                    table.take(list(range(batch_index, len(table), 3))),
                    table_dir / f"{batch_index}.parquet",
                )

        def apply_then_fail(self, batch, batch_id, original_apply=job_class.apply):
            original_apply(self, batch, batch_id)
            if batch_id == 1:
                raise InterruptedError

        write_input_batch(0)
        write_input_batch(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(job_class, "apply", apply_then_fail)
            job(spark, str(landing_dir), output_dir, files_per_batch=1)
        write_input_batch(2)
        return job(spark, str(landing_dir), output_dir, files_per_batch=1)

    return run


def load_deduplicated(data_dir: str, table_name: str) -> list[dict]:
    return list(
        {next(iter(row.values())): row for row in load(data_dir, table_name)}.values()
    )


def group_rows_by_keys(rows, *keys) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        if all(row[key] is not None for key in keys):
            groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_rank_changes(run_in_pieces, awkward_dir):
    changes_df = run_in_pieces(
        streams.rank_change_monitor, RankChangeMonitor, "offer_history"
    )
    assert_same_rows(changes_df, run_sql(awkward_dir, get_statement("rank_changes")))


def test_alert_outbox(spark, run_in_pieces, awkward_dir, tmp_path):
    lines_df = run_in_pieces(streams.stream_alert_outbox, AlertOutbox, "offer_history")
    assert (
        assert_matches_sql(
            lines_df, awkward_dir, get_statement("addressed_alert_lines")
        )
        > 0
    )
    messages = spark.read.parquet(str(tmp_path / "out" / "outbox")).collect()
    assert len({(message.setting_id, message.batch_id) for message in messages}) == len(
        messages
    )
    for row in lines_df.collect():
        assert any(
            f"\n{row.line}\n" in message.body
            for message in messages
            if message.setting_id == row.setting_id
        )


def test_offer_ingest(spark, run_in_pieces, awkward_dir, tmp_path):
    offers_df = run_in_pieces(streams.stream_offer_ingest, OfferIngest, "raw_offers")
    assert_same_rows(
        offers_df.drop("landed_at"),
        run_sql(
            awkward_dir, expand_subqueries("SELECT DISTINCT * FROM {{clean_offers}}")
        ),
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine")).filter(
        "reason is not null"
    )
    all_ids_df = offers_df.select("raw_id").union(quarantine_df.select("raw_id"))
    assert_same_rows(
        all_ids_df,
        [(row["raw_id"],) for row in load_deduplicated(awkward_dir, "raw_offers")],
    )


def test_page_offers(spark, run_in_pieces, awkward_dir, tmp_path):
    watched_urls = group_rows_by_keys(load(awkward_dir, "watch_urls"), "channel", "url")
    expected_offers, expected_rejections = [], []
    for response in load_deduplicated(awkward_dir, "page_responses"):
        response_id = response["response_id"]
        channel = response["channel"]
        url = response["url"]
        if response["fetch_error"] or (channel, url) not in watched_urls:
            expected_rejections.append(
                (response_id, "fetch_error" if response["fetch_error"] else "unlisted")
            )
        else:
            product, seller, price = brute_force.parse_page_offer(
                channel, response["body"]
            )
            expected_offers.append(
                (
                    response_id,
                    channel,
                    url,
                    product,
                    response["fetched_at"].date(),
                    seller,
                    price,
                )
            )
    assert_same_rows(
        run_in_pieces(streams.stream_page_offers, PageOffers, "page_responses"),
        expected_offers,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "rejected")).select(
            "response_id", "reason"
        ),
        expected_rejections,
    )


def test_market_series(run_in_pieces, awkward_dir):
    series_sql = "FROM {{min_market_price}} NATURAL JOIN {{avg_vs_ours}} NATURAL JOIN {{our_rank_series}}"
    expected = run_sql(awkward_dir, expand_subqueries(series_sql))
    assert_same_rows(
        run_in_pieces(streams.stream_market_series, MarketSeries, "offer_history"),
        expected,
    )


def test_latest_prices(run_in_pieces, awkward_dir):
    expected = []
    for listing_key, offers in group_rows_by_keys(
        load(awkward_dir, "offer_history"), "product", "seller"
    ).items():
        offers.sort(
            key=lambda offer: (
                offer["offer_date"],
                offer["landed_at"],
                offer["offer_id"],
            )
        )
        latest_values = [
            offers[-1][column] for column in ("offer_id", "offer_date", "price")
        ]
        expected.append(
            (*listing_key, *latest_values, offers[0]["offer_date"], len(offers))
        )
    assert_same_rows(
        run_in_pieces(streams.stream_latest_prices, LatestPrices, "offer_history"),
        expected,
    )


def test_undercuts(run_in_pieces, awkward_dir):
    valid_offers = [
        row
        for row in load(awkward_dir, "offer_history")
        if row["price"] > 0 and row["seller"] is not None
    ]
    expected = []
    for product_day, offers in group_rows_by_keys(
        valid_offers, "product", "offer_date"
    ).items():
        our_min_price = min(
            (offer["price"] for offer in offers if offer["seller"] == US), default=0
        )
        undercuts = [offer for offer in offers if offer["price"] < our_min_price]
        expected += [
            (
                offer["offer_id"],
                *product_day,
                offer["seller"],
                offer["price"],
                our_min_price,
            )
            for offer in undercuts
        ]
    assert_same_rows(
        run_in_pieces(streams.stream_undercuts, Undercuts, "offer_history"), expected
    )


def test_fetch_health(run_in_pieces, awkward_dir):
    hourly_counts = defaultdict(Counter)
    for attempt in load_deduplicated(awkward_dir, "page_responses") + load_deduplicated(
        awkward_dir, "search_responses"
    ):
        outcome = (
            0
            if attempt["fetch_error"]
            else {200: 1, 429: 2}.get(attempt["http_status"], 3)
        )
        hourly_counts[
            attempt.get("channel", "search"),
            attempt["fetched_at"].replace(minute=0, second=0),
        ][outcome] += 1
    expected = [
        (*key, counts.total(), *(counts[outcome] for outcome in range(4)))
        for key, counts in hourly_counts.items()
    ]
    health_df = run_in_pieces(
        streams.stream_fetch_health, FetchHealth, "page_responses", "search_responses"
    )
    assert_same_rows(health_df, expected)


def test_retry_sessions(run_in_pieces, awkward_dir):
    expected = []
    for page_key, attempts in group_rows_by_keys(
        load_deduplicated(awkward_dir, "page_responses"), "channel", "url"
    ).items():
        sessions = []
        for attempt in sorted(
            attempts, key=lambda row: (row["fetched_at"], row["response_id"])
        ):
            if not sessions or attempt["fetched_at"] - sessions[-1][-1][0] > timedelta(
                minutes=15
            ):
                sessions.append([])
            sessions[-1].append(
                (
                    attempt["fetched_at"],
                    attempt["http_status"] == 200 and not attempt["fetch_error"],
                )
            )
        for times, successes in (zip(*session) for session in sessions):
            if not all(successes):
                expected.append(
                    (
                        *page_key,
                        times[0],
                        times[-1],
                        len(times),
                        successes.count(False),
                        successes[-1],
                    )
                )
    assert_same_rows(
        run_in_pieces(streams.stream_retry_sessions, RetrySessions, "page_responses"),
        expected,
    )


def test_single_file_table_is_ingested_as_one_batch(spark, awkward_dir):
    offers_df = streams.stream_offer_ingest(spark, awkward_dir).drop("landed_at")
    assert_same_rows(
        offers_df,
        run_sql(
            awkward_dir, expand_subqueries("SELECT DISTINCT * FROM {{clean_offers}}")
        ),
    )


def test_alerts_only_on_new_or_updated_rank_changes(spark, tmp_path):
    monitor = RankChangeMonitor(spark, str(tmp_path))
    monitor.ranks.compact_every = 2
    offers_without_updates = [
        ("Pot", 1, US, 10),
        ("Pot", 2, US, 10),
        ("Pot", 2, "Shop A", 9),
    ]
    batches = [
        [
            ("Fan", 1, US, 10),
            ("Fan", 2, US, 10),
            ("Fan", 2, "Shop A", 9),
            *offers_without_updates,
        ],
        [("Fan", 2, "Dear shop", 99)],
        [("Fan", 2, "Shop B", 8)],
        [("Fan", 1, "Shop A", 9), ("Fan", 1, "Shop B", 8)],
    ]
    for batch_id in (0, 0, 1, 2, 3):
        monitor.apply(
            create_dataframe(spark, "offer_history", history(batches[batch_id])),
            batch_id,
        )
    expected_alerts = [("Fan", 2), ("Pot", 2), ("Fan", 3)]
    expected_lines = [
        (f"- {product}: 1 (on {day(1)}) -> {rank} (on {day(2)})",)
        for product, rank in expected_alerts
    ]
    assert_same_rows(monitor.outbox.read().select("line"), expected_lines)
    assert_same_rows(monitor.result(), [("Pot", day(1), 1, day(2), 2)])


def test_late_attempt_merges_two_sessions(spark, tmp_path):
    job = RetrySessions(spark, str(tmp_path))
    batches = [
        [(1, 500, at(5, 0, 0)), (2, 500, at(5, 0, 30)), (3, 500, at(5, 0, 45, 1))],
        [
            (4, 200, at(5, 0, 15)),
            (5, 200, at(5, 0, 30)),
            (6, 200, at(5, 0, 0)),
            (1, 500, at(5, 0, 0)),
        ],
    ]
    for batch_id, attempts in enumerate(batches):
        rows = [
            (response_id, "ebay", "url", status, None, None, fetched_at)
            for response_id, status, fetched_at in attempts
        ]
        job.apply(
            job.transform(create_dataframe(spark, "page_responses", rows)), batch_id
        )
    expected = [
        (at(5, 0, 0), at(5, 0, 30), 5, 2, True),
        (at(5, 0, 45, 1), at(5, 0, 45, 1), 1, 1, False),
    ]
    assert_same_rows(job.result().drop("channel", "url"), expected)


def test_date_partitioned_table_prunes_partitions_after_many_batches(spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path), "number int, offer_date date", col("offer_date")
    )
    # The last batch holds very late data and is replayed after a failure that left its files but no commit marker.
    for batch_id, day_number in [*enumerate(range(50)), (50, 0), (50, 0)]:
        (tmp_path / "_finished" / "50").unlink(missing_ok=True)
        table.append(
            batch_id,
            spark.sql(
                f"SELECT {batch_id} AS number, DATE '{day(day_number)}' AS offer_date"
            ),
        )
    result_df = table.read_dates([day(0), day(7), day(99)], before=51)
    assert_same_rows(result_df, [(0, day(0), 0), (50, day(0), 50), (7, day(7), 7)])
    assert len(result_df.inputFiles()) == 3
    assert (
        table.read_dates([day(0)], before=50).count() == 1
        and table.read().count() == 51
    )


def test_upsert_table_compaction_preserves_rows(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, version int", ["id"], compact_every=3
    )
    assert table.read().count() == 0
    expected = {}
    for batch_id in range(8):
        deleted_id = batch_id + 1
        updates_df = spark.range(batch_id, batch_id + 4, numPartitions=1).withColumn(
            "version", lit(batch_id)
        )
        table.upsert(
            batch_id,
            updates_df.filter(f"id != {batch_id} or id % 2 = 0"),
            is_removed=col("id") == deleted_id,
        )
        expected |= dict.fromkeys(
            range(batch_id + batch_id % 2, batch_id + 4), batch_id
        )
        del expected[deleted_id]
    (tmp_path / "changes" / "batch_id=8").mkdir()
    (tmp_path / "changes" / "batch_id=8" / "part-0.parquet").write_text(
        "cut off on purpose"
    )
    assert_same_rows(table.read(), expected.items())
    scanned_dirs = {
        "/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()
    }
    assert scanned_dirs == {
        "copies/batch_id=5",
        "changes/batch_id=6",
        "changes/batch_id=7",
    }
