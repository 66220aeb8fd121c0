"""Shared steps for jobs that ingest offers from stored responses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.actions import run_concurrently
from offerlens.functions.dates import is_in_utc_dates, utc_date
from offerlens.operators.offers import collect_dates
from offerlens.operators.pages import join_page_responses
from offerlens.operators.responses import rejected_requests
from offerlens.operators.search import join_search_responses
from offerlens.operators.snapshot import assign_row_ids, with_run_date, union_offers
from offerlens.operators.tables import union_by_name
from offerlens.scratch import scratch_table
from offerlens.sources.exchange import write_offers_csv
from offerlens.sources.stores import SnapshotArchive
from offerlens.sources.tables import read_table, replace_table

DATES_PER_STEP = 7


def replace_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run_date: date,
    site: str,
    our_seller: str,
    catalog_name: str | None = None,
) -> DataFrame:
    """Build and return a run's offer snapshot, overwriting ``products``, ``offers_csv`` and ``rejected_requests``."""
    pages = read_table(spark, data_dir, "page_responses")
    searches = read_table(spark, data_dir, "search_responses")
    requests = _join_request_responses(data_dir, pages, searches, site)
    offers = with_run_date(assign_row_ids(union_offers(requests, our_seller)), run_date)
    snapshot = offers.select(
        "row_id", "channel", "product", "date_raw", "seller", "price_raw"
    )
    stored_snapshot, *_ = run_concurrently(
        spark,
        lambda: replace_table(snapshot, f"{out_dir}/products", catalog_name),
        lambda: export_offers(snapshot, out_dir),
        lambda: write_rejected_requests(requests, out_dir),
    )
    return stored_snapshot


def backfill_archive(
    archive: SnapshotArchive,
    data_dir: str,
    site: str,
    our_seller: str,
    dates_per_step: int,
    until: date = date.max,
) -> None:
    """Backfill every date up to and including ``until`` that has stored responses but no complete snapshot."""
    pages, searches = (
        read_table(archive.spark, data_dir, name).withColumn(
            "run_date", utc_date(col("fetched_at"))
        )
        for name in ("page_responses", "search_responses")
    )
    response_dates = {
        run_date
        for run_date in collect_dates(union_by_name(pages, searches), "run_date")
        if run_date <= until
    }
    missing_dates = sorted(response_dates - archive.complete_dates())
    for offset in range(0, len(missing_dates), dates_per_step):
        run_dates = missing_dates[offset : offset + dates_per_step]
        in_batch = is_in_utc_dates(col("fetched_at"), run_dates)
        requests = _join_request_responses(
            data_dir,
            pages.filter(in_batch),
            searches.filter(in_batch),
            site,
            ["run_date"],
        )
        archive.store(
            assign_row_ids(union_offers(requests, our_seller), within=["run_date"]),
            run_dates,
        )


def export_offers(offers: DataFrame, out_dir: str) -> None:
    """Overwrite the ``offers_csv`` export."""
    write_offers_csv(offers, f"{out_dir}/offers_csv")


def write_rejected_requests(requests: DataFrame, out_dir: str) -> None:
    """Overwrite the ``rejected_requests`` table."""
    replace_table(rejected_requests(requests), f"{out_dir}/rejected_requests")


def _join_request_responses(
    data_dir: str,
    pages: DataFrame,
    searches: DataFrame,
    site: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    spark = pages.sparkSession
    urls = read_table(spark, data_dir, "watch_urls")
    catalog = read_table(spark, data_dir, "product_catalog")
    joined_dfs = run_concurrently(
        spark,
        lambda: scratch_table(join_page_responses(urls, pages, group_cols)),
        lambda: scratch_table(
            join_search_responses(catalog, searches, site, group_cols)
        ),
    )
    return union_by_name(*joined_dfs)
