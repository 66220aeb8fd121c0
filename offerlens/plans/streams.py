"""Incremental jobs over input folders that receive new Parquet files.

Each call processes the files that have landed since the last call with the same ``out_dir``, at most
``files_per_batch`` per micro-batch, and returns the stored result. The classes in ``offerlens.streaming`` accept any
streaming source and can also run continuously.
"""

from pyspark.sql import DataFrame, SparkSession

from offerlens.defaults import OUR_SELLER
from offerlens.sources.tables import read_stream, read_table
from offerlens.streaming.fetches import (
    RETRY_GAP_MINUTES,
    FetchHealth,
    RetrySessions,
    union_fetch_attempts,
)
from offerlens.streaming.ingest import OfferIngest, PageOffers
from offerlens.streaming.market import LatestPrices, MarketSeries, Undercuts
from offerlens.streaming.ranks import AlertOutbox, RankChangeMonitor

FILES_PER_BATCH = 1000


def rank_change_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Incrementally update our rank changes and their alerts as offers arrive, avoiding a full recompute."""
    offers = read_stream(spark, data_dir, "offer_history", files_per_batch)
    return RankChangeMonitor(spark, out_dir, our_seller).run(offers)


def stream_alert_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Write an addressed message to the ``outbox`` for each alert setting whose seller has new or updated rank changes.

    Returns, for each setting and current change, its ``line`` and the envelope of the message that last reported it.
    """
    offers = read_stream(spark, data_dir, "offer_history", files_per_batch)
    return AlertOutbox(
        spark, out_dir, read_table(spark, data_dir, "alert_settings")
    ).run(offers)


def stream_offer_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean incoming raw offers and append each valid one to the offers table exactly once."""
    raw_offers = read_stream(spark, data_dir, "raw_offers", files_per_batch)
    return OfferIngest(spark, out_dir).run(raw_offers)


def stream_page_offers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Extract offers from the watched shop pages as the fetcher stores them."""
    pages = read_stream(spark, data_dir, "page_responses", files_per_batch)
    return PageOffers(spark, out_dir, read_table(spark, data_dir, "watch_urls")).run(
        pages
    )


def stream_market_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Update the daily market comparison and our overall rank, correcting past dates for late-arriving offers."""
    offers = read_stream(spark, data_dir, "offer_history", files_per_batch)
    return MarketSeries(spark, out_dir, our_seller).run(offers)


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of the latest price per product and seller."""
    offers = read_stream(spark, data_dir, "offer_history", files_per_batch)
    return LatestPrices(spark, out_dir).run(offers)


def stream_undercuts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Join incoming competitor offers to our same-day offers and record each one that undercuts us."""
    offers = read_stream(spark, data_dir, "offer_history", files_per_batch)
    return Undercuts(spark, out_dir, our_seller).run(offers)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count failed and throttled fetches per source and hour, since they silently drop offers and shift ranks."""
    pages = read_stream(spark, data_dir, "page_responses", files_per_batch)
    searches = read_stream(spark, data_dir, "search_responses", files_per_batch)
    return FetchHealth(spark, out_dir).run(union_fetch_attempts(pages, searches))


def stream_retry_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    gap_minutes: int = RETRY_GAP_MINUTES,
) -> DataFrame:
    """Group each page's fetch attempts into retry sessions and report which sessions recovered from failures."""
    pages = read_stream(spark, data_dir, "page_responses", files_per_batch)
    return RetrySessions(spark, out_dir, gap_minutes).run(pages)
