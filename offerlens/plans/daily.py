"""Scheduled daily monitoring jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offerlens.actions import run_concurrently
from offerlens.defaults import OUR_SELLER, RUN_DATE, SITE
from offerlens.operators.alerts import (
    build_alert_messages,
    get_subscriptions,
    watched_rank_changes,
    get_watched_sellers,
)
from offerlens.operators.cleaning import (
    OFFER_COLUMNS,
    get_invalid_offers,
    get_valid_offers,
)
from offerlens.operators.market import market_report
from offerlens.operators.merging import upsert_offers, with_origin
from offerlens.operators.offers import is_ours, filter_to_matching_dates
from offerlens.operators.ranking import rank_changed
from offerlens.operators.snapshot import with_run_date
from offerlens.plans._gathering import (
    DATES_PER_STEP,
    backfill_archive,
    replace_snapshot,
)
from offerlens.scratch import checkpoint, resolve_output_folder, scratch_scope
from offerlens.sources.folders import is_committed, write_once
from offerlens.sources.outbox import alert_outbox_sink
from offerlens.sources.stores import HistoryStore, SnapshotArchive
from offerlens.sources.tables import (
    create_empty_df,
    read_history,
    read_table,
    replace_table,
)

_DAILY_CHANGES_SCHEMA = (
    "run_date date, product string, prev_date date, prev_rank bigint, curr_rank bigint"
)


def daily_monitor_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    site: str = SITE,
    our_seller: str = OUR_SELLER,
    currency: str | None = None,
) -> DataFrame:
    """Collect and save the day's offers, write the market report and rank alerts, and return our rank changes.

    The day's offers are compared with the history before the run date. Writes the ``offer_snapshot`` outputs,
    ``report`` and this date's ``outbox`` partition. The outbox is write-once and all other outputs are overwritten,
    so a run that fails at any point can be retried without duplicating alerts.
    See ``clean_offers`` for ``currency``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "daily_monitor_run")
    snapshot = replace_snapshot(spark, data_dir, out_dir, run_date, site, our_seller)
    history = read_table(spark, data_dir, "offer_history").filter(
        col("offer_date") < run_date
    )
    offers = (
        get_valid_offers(snapshot, currency)
        .select(*OFFER_COLUMNS)
        .unionByName(history.select(*OFFER_COLUMNS))
    )
    settings = read_table(spark, data_dir, "alert_settings")
    (changes, _), _ = run_concurrently(
        spark,
        lambda: _write_alerts(
            offers, settings, our_seller, f"{out_dir}/outbox", run_date.isoformat()
        ),
        lambda: replace_table(market_report(offers, our_seller), f"{out_dir}/report"),
    )
    return changes


def day_by_day_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_run_date: date = date.max,
    site: str = SITE,
    our_seller: str = OUR_SELLER,
    currency: str | None = None,
) -> DataFrame:
    """Run the monitor incrementally for each date with stored responses, upserting its offers into the history.

    Returns each of our rank changes once, under the ``run_date`` on which it occurred. ``history`` is initialized
    from ``offer_history``. Each date adds a partition to ``snapshots``, ``quarantine``, ``outbox`` and finally
    ``changes``. Dates with committed changes are skipped, so the job can run daily or resume after a failure.
    Only the first date in a call scans the full history. Later ones rank only offers after the last processed date.
    """
    out_dir = resolve_output_folder(spark, out_dir, "day_by_day_monitor")
    archive = SnapshotArchive(spark, out_dir)
    store = HistoryStore(spark, f"{out_dir}/history")
    run_concurrently(
        spark,
        lambda: backfill_archive(
            archive, data_dir, site, our_seller, DATES_PER_STEP, last_run_date
        ),
        lambda: store.open(
            with_origin(read_history(spark, data_dir), "history", "offer_id")
        ),
    )
    run_dates = sorted(
        run_date for run_date in archive.complete_dates() if run_date <= last_run_date
    )
    partition_paths = [
        f"{out_dir}/changes/run_date={run_date}" for run_date in run_dates
    ]
    settings = read_table(spark, data_dir, "alert_settings")
    previous_ranks, is_unranked = None, lit(True)
    for run_date, partition_path in zip(run_dates, partition_paths):
        if is_committed(spark, partition_path):
            continue
        with scratch_scope():
            raw_offers = with_run_date(
                archive.read().filter(col("run_date") == run_date).drop("run_date"),
                run_date,
            )
            raw_offers = raw_offers.drop("offer_date")
            write_once(
                get_invalid_offers(raw_offers, currency),
                f"{out_dir}/quarantine/run_date={run_date}",
            )
            incoming_offers = with_origin(
                get_valid_offers(raw_offers, currency), f"run {run_date}", "row_id"
            )
            store.replace_dates(
                upsert_offers(
                    filter_to_matching_dates(store.read(), incoming_offers),
                    incoming_offers,
                )
            )
            offers = store.read().filter(col("offer_date") <= run_date)
            unranked, run_id = offers.filter(is_unranked), run_date.isoformat()
            changes, ranks = _write_alerts(
                unranked,
                settings,
                our_seller,
                f"{out_dir}/outbox",
                run_id,
                run_date,
                previous_ranks,
            )
            write_once(changes.drop("curr_date"), partition_path)
            if run_date < run_dates[-1]:
                # These ranks are final: later runs only overwrite later dates. Checkpoint to outlive the scratch scope.
                previous_ranks, is_unranked = (
                    checkpoint(ranks.drop("prev_date", "prev_rank")),
                    col("offer_date") > run_date,
                )
    empty_df = create_empty_df(spark, _DAILY_CHANGES_SCHEMA)
    reader = spark.read.schema(_DAILY_CHANGES_SCHEMA).option(
        "basePath", f"{out_dir}/changes"
    )
    return (
        reader.parquet(*partition_paths).select(*empty_df.columns)
        if partition_paths
        else empty_df
    )


def _write_alerts(
    offers: DataFrame,
    settings: DataFrame,
    our_seller: str,
    outbox_path: str,
    run_id: str,
    start_date: date | None = None,
    earlier: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write alert messages for all subscriptions, excluding rank changes before ``start_date``.

    Returns our rank changes and the underlying ranks. If ``start_date`` is set, the ranks can be passed to the next
    run as ``earlier``.
    """
    subscriptions = get_subscriptions(settings, our_seller)
    watched_sellers = get_watched_sellers(subscriptions, our_seller)
    ranks = watched_rank_changes(
        offers, watched_sellers, unchanged_too=start_date is not None, earlier=earlier
    )
    changes = (
        ranks.filter(rank_changed() & (col("curr_date") >= start_date))
        if start_date
        else ranks
    )
    alert_outbox_sink(build_alert_messages(changes, subscriptions), outbox_path, run_id)
    return changes.filter(is_ours(our_seller)).drop("seller"), ranks
