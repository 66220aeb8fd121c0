"""Jobs that clean raw offers and merge them into the offer history."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.actions import run_concurrently
from offerlens.operators import cleaning
from offerlens.operators.merging import upsert_offers, with_origin
from offerlens.operators.offers import filter_to_matching_dates
from offerlens.scratch import resolve_output_folder, scratch_table
from offerlens.sources.stores import HistoryStore
from offerlens.sources.tables import read_table, replace_table


def clean_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    currency: str | None = None,
) -> DataFrame:
    """Parse the prices and dates of raw offers. Writes valid rows to ``offers`` and invalid rows to ``quarantine``.

    If ``currency`` is set (e.g. EUR), shop prices are parsed in German or English format and must be in that currency.
    """
    out_dir = resolve_output_folder(spark, out_dir, "clean_offers")
    raw_offers = read_table(spark, data_dir, "raw_offers")
    valid_offers = cleaning.get_valid_offers(raw_offers, currency).select(
        "raw_id", *cleaning.OFFER_COLUMNS
    )
    stored_offers, _ = run_concurrently(
        spark,
        lambda: replace_table(valid_offers, f"{out_dir}/offers"),
        lambda: _write_quarantine(raw_offers, out_dir, currency),
    )
    return stored_offers


def merge_offer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert raw offers into the history store, replacing earlier versions of the same offer.

    The ``history`` store is initialized from ``offer_history``. The merge is idempotent and only reads and rewrites
    dates with incoming offers. Invalid rows are written to ``quarantine``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "merge_offer_history")
    history = with_origin(
        read_table(spark, data_dir, "offer_history"), "history", "offer_id"
    )
    raw_offers = read_table(spark, data_dir, "raw_offers")
    store, incoming_offers, _ = run_concurrently(
        spark,
        lambda: HistoryStore(spark, f"{out_dir}/history").open(history),
        lambda: scratch_table(
            with_origin(
                cleaning.get_valid_offers(raw_offers), "incoming", "raw_id"
            ).distinct()
        ),
        lambda: _write_quarantine(raw_offers, out_dir),
    )
    affected_history = filter_to_matching_dates(store.read(), incoming_offers)
    store.replace_dates(upsert_offers(affected_history, incoming_offers))
    return store.read()


def offer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw offers dropped during cleaning, by reason, for each channel and ingestion date.

    Redelivered records count as duplicates. Every other row is counted under the first category it matches: invalid
    date, sold out, invalid price or valid.
    """
    return cleaning.summarize_offer_quality(read_table(spark, data_dir, "raw_offers"))


def locale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse shop prices in German or English format and compare the results with the default parser.

    ``verdict`` is same if the two agree, misread if they differ, rescued if the default parser finds no number, or
    unread if the amount or currency is missing.
    """
    return cleaning.audit_locale_prices(read_table(spark, data_dir, "raw_offers"))


def _write_quarantine(
    raw_offers: DataFrame, out_dir: str, currency: str | None = None
) -> None:
    replace_table(
        cleaning.get_invalid_offers(raw_offers, currency), f"{out_dir}/quarantine"
    )
