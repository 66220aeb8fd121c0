"""Jobs that extract daily offers from stored search responses and shop pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.actions import run_concurrently
from offerlens.defaults import OUR_SELLER, RUN_DATE, SITE
from offerlens.operators.pages import AMAZON, EBAY, join_page_responses
from offerlens.operators.responses import filter_usable_responses
from offerlens.operators.search import join_search_responses, build_catalog_offers
from offerlens.operators.snapshot import with_run_date
from offerlens.plans._gathering import (
    DATES_PER_STEP,
    backfill_archive,
    export_offers,
    replace_snapshot,
    write_rejected_requests,
)
from offerlens.scratch import resolve_output_folder, scratch_table
from offerlens.sources.stores import SnapshotArchive
from offerlens.sources.tables import read_table


def collect_search_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    site: str = SITE,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Build the comparison site's offer and our own for each product from the catalog and stored search responses.

    Products whose latest search failed produce neither offer. Writes ``offers_csv`` and ``rejected_requests``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "collect_search_offers")
    catalog = read_table(spark, data_dir, "product_catalog")
    responses = read_table(spark, data_dir, "search_responses")
    searches = scratch_table(join_search_responses(catalog, responses, site))
    offers = with_run_date(build_catalog_offers(searches, our_seller), run_date)
    run_concurrently(
        spark,
        lambda: export_offers(offers, out_dir),
        lambda: write_rejected_requests(searches, out_dir),
    )
    return offers.select(
        col("request_id").alias("catalog_id"),
        "product",
        "offer_date",
        "seller",
        "price",
    )


def collect_amazon_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Extract the title, seller and raw price from the latest stored page for each Amazon watch list URL.

    Writes requests that failed or have no response to ``rejected_requests``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "collect_amazon_offers")
    return _collect_pages(spark, data_dir, out_dir, AMAZON, run_date)


def collect_ebay_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Extract the title and raw price from the latest stored page for each eBay watch list URL.

    The seller is always 'Ebay'. Writes requests that failed or have no response to ``rejected_requests``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "collect_ebay_offers")
    return _collect_pages(spark, data_dir, out_dir, EBAY, run_date)


def offer_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    site: str = SITE,
    our_seller: str = OUR_SELLER,
    catalog_name: str | None = None,
) -> DataFrame:
    """Union the raw offers from all three sources, add the run date and row IDs, and overwrite the snapshot.

    Writes the ``products`` table (registered in the Spark catalog if ``catalog_name`` is set), an ``offers_csv``
    export of the same offers, and ``rejected_requests``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "offer_snapshot")
    return replace_snapshot(
        spark, data_dir, out_dir, run_date, site, our_seller, catalog_name
    )


def catch_up_missed_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    site: str = SITE,
    our_seller: str = OUR_SELLER,
    dates_per_step: int = DATES_PER_STEP,
) -> DataFrame:
    """Backfill every date that has stored responses but no complete snapshot, using that date's responses.

    Writes ``snapshots``, partitioned by run date, and a completion marker per date in ``complete_dates``. Dates are
    processed in batches, and a restart resumes after the last completed batch.
    """
    archive = SnapshotArchive(
        spark, resolve_output_folder(spark, out_dir, "catch_up_missed_runs")
    )
    backfill_archive(archive, data_dir, site, our_seller, dates_per_step)
    return archive.read()


def _collect_pages(
    spark: SparkSession, data_dir: str, out_dir: str, channel: str, run_date: date
) -> DataFrame:
    urls, responses = (
        read_table(spark, data_dir, table_name).filter(col("channel") == channel)
        for table_name in ("watch_urls", "page_responses")
    )
    pages = scratch_table(join_page_responses(urls, responses))
    write_rejected_requests(pages, out_dir)
    offers = with_run_date(filter_usable_responses(pages), run_date)
    return offers.select("request_id", "product", "offer_date", "seller", "price_raw")
