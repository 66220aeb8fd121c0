"""Tests for alert message size, the outbox sink, and output folder conflicts. All email addresses are synthetic."""

import pytest
from pyspark.sql.functions import col, format_string, lit

from offerlens.operators import alerts
from offerlens.plans.registry import get_all_jobs
from offerlens.sources.outbox import alert_outbox_sink
from tests.support import (
    US,
    assert_same_rows,
    day,
    get_parquet_mtimes,
    create_dataframe,
)


def generate_rank_changes(spark, n_changes: int):
    product = format_string("%07d", col("id") * 7919 % n_changes)
    ranks = {
        "prev_date": day(1),
        "prev_rank": 1,
        "curr_date": day(2),
        "curr_rank": 2,
        "seller": US,
    }
    return spark.range(n_changes).select(
        product.alias("product"), *(lit(ranks[name]).alias(name) for name in ranks)
    )


@pytest.fixture
def subscribed(spark):
    return alerts.get_subscriptions(
        create_dataframe(
            spark, "alert_settings", [(1, None, "from@shop.example", "to@shop.example")]
        )
    )


def test_builds_one_message_from_over_a_million_changes_with_distributed_sort(
    spark, subscribed
):
    changes_df = generate_rank_changes(spark, 1_000_003)
    [message] = (
        alerts.build_alert_messages(changes_df, subscribed).toArrow().to_pylist()
    )
    lines = [
        f"- {i:07}: 1 (on 2026-01-01) -> 2 (on 2026-01-02)" for i in range(1_000_003)
    ]
    is_complete = message["body"] == "\n".join(
        [alerts.BODY_HEADER, "", *lines, "", alerts.ALERT_FOOTER]
    )
    assert is_complete and (message["subject"], message["n_changes"]) == (
        "Rank Change Alert",
        len(lines),
    )
    assert (
        max(
            row.n_changes
            for row in alerts.build_line_blocks(changes_df).drop("lines").collect()
        )
        < len(lines) / 2
    )


def test_oversized_message_body_raises(spark, subscribed, monkeypatch):
    monkeypatch.setattr(alerts, "_LARGEST_BODY_BYTES", 100)
    with pytest.raises(ValueError, match="paged_rank_alerts"):
        alerts.build_alert_messages(generate_rank_changes(spark, 3), subscribed)


def test_outbox_keeps_first_non_empty_write_per_run(spark, tmp_path):
    for n_messages, expected in [(0, []), (1, [(0,)]), (2, [(0,)])]:
        assert_same_rows(
            alert_outbox_sink(spark.range(n_messages), str(tmp_path), "today"), expected
        )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("stream_undercuts", "stream_market_series"),
        ("rank_alert_outbox", "paged_rank_alerts"),
        ("collect_amazon_offers", "collect_ebay_offers"),
        ("stream_offer_ingest", "clean_offers"),
    ],
)
def test_job_rejects_another_jobs_output_folder_without_modifying_it(
    spark, awkward_dir, tmp_path, first, second
):
    jobs = get_all_jobs()
    assert jobs[first](spark, awkward_dir, str(tmp_path)).count() > 0
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="a folder of its own"):
        jobs[second](spark, awkward_dir, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes_before
