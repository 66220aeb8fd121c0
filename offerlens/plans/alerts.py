"""Jobs that generate and audit rank change alerts."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.defaults import OUR_SELLER, RUN_DATE
from offerlens.operators import alerts, audits
from offerlens.operators.cleaning import get_valid_offers
from offerlens.operators.ranking import rank_changes
from offerlens.scratch import resolve_output_folder
from offerlens.sources.outbox import alert_outbox_sink
from offerlens.sources.tables import read_history, read_table

_RUN_ID = RUN_DATE.isoformat()


def rank_alert_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_id: str = _RUN_ID,
) -> DataFrame:
    """Write a message to ``outbox`` for each alert subscription whose seller changed rank in the raw offers.

    The write is idempotent: retrying with the same ``run_id`` does not duplicate messages.
    """
    outbox_path = f"{resolve_output_folder(spark, out_dir, 'rank_alert_outbox')}/outbox"
    subscriptions = alerts.get_subscriptions(
        read_table(spark, data_dir, "alert_settings")
    )
    changes = alerts.watched_rank_changes(
        get_valid_offers(read_table(spark, data_dir, "raw_offers")), subscriptions
    )
    return alert_outbox_sink(
        alerts.build_alert_messages(changes, subscriptions), outbox_path, run_id
    )


def paged_rank_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_id: str = _RUN_ID,
    max_lines: int = 50,
) -> DataFrame:
    """Compute rank changes from the offer history and write them all to ``outbox``, paginated for email."""
    outbox_path = f"{resolve_output_folder(spark, out_dir, 'paged_rank_alerts')}/outbox"
    subscriptions = alerts.get_subscriptions(
        read_table(spark, data_dir, "alert_settings")
    )
    changes = alerts.watched_rank_changes(read_history(spark, data_dir), subscriptions)
    return alert_outbox_sink(
        alerts.build_paginated_messages(changes, subscriptions, max_lines),
        outbox_path,
        run_id,
    )


def category_alert_digests(
    spark: SparkSession, data_dir: str, *, shown: int = 5, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Build one digest of the largest rank changes per category, to keep alerts readable for large catalogs."""
    changes = rank_changes(read_history(spark, data_dir), our_seller)
    return alerts.build_category_digests(
        changes, read_table(spark, data_dir, "product_catalog"), shown
    )


def false_alarm_audit(
    spark: SparkSession, data_dir: str, *, days: int = 3, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Flag current rank changes caused only by a misparsed price or a missed fetch.

    The corrected ranks exclude price outliers and forward-fill each rival's price for up to ``days`` days.
    """
    return audits.flag_false_alarms(read_history(spark, data_dir), days, our_seller)
