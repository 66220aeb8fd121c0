"""Outbox for messages awaiting delivery by a mailer. This module does not send email."""

from urllib.parse import quote

from pyspark.sql import DataFrame

from offerlens.sources.folders import is_committed, write_once
from offerlens.sources.tables import replace_table


def alert_outbox_sink(messages: DataFrame, outbox: str, run_id: str) -> DataFrame:
    """Write messages to the outbox partition for ``run_id`` and return the stored messages.

    The first non-empty commit determines what is sent, and later retries of the same run are no-ops.
    An empty commit is overwritten on retry, so the run can still produce alerts.
    """
    folder = f"{outbox}/run_id={quote(run_id, safe='')}"
    is_retry = is_committed(messages.sparkSession, folder)
    stored = write_once(messages, folder)
    return replace_table(messages, folder) if is_retry and stored.isEmpty() else stored
