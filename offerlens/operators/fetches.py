"""Report fetch request outcomes and schedule refetches."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    greatest,
    lag,
    least,
    lit,
    struct,
)

from offerlens.defaults import OUR_SELLER, SITE
from offerlens.functions.dates import utc_date
from offerlens.operators.joins import lookup_join
from offerlens.operators.offers import LISTING, is_ours, date_window, product_daily_mean
from offerlens.operators.ordering import with_row_number
from offerlens.operators.pages import PAGE_KEYS, page_outcome
from offerlens.operators.responses import is_successful_fetch, join_responses
from offerlens.operators.search import (
    SEARCH_CHANNEL,
    build_search_requests,
    parse_search_results,
)
from offerlens.scratch import scratch_table

# Weight of the seller-level prior on the price change rate, in days of a listing's own history.
_PRIOR_DAYS = 14
_OUTCOME_COLUMNS = [
    "channel",
    "request_id",
    "n_attempts",
    "http_status",
    "fetched_at",
    "outcome",
]


def get_page_request_outcomes(watch_urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the attempt count and latest outcome of each watched URL, without reading page bodies."""
    return _summarize_attempts(
        watch_urls,
        responses.withColumn("outcome", page_outcome()),
        PAGE_KEYS,
        "response_id",
    )


def get_search_request_outcomes(
    catalog: DataFrame, responses: DataFrame, site: str = SITE
) -> DataFrame:
    """Return the attempt count and latest outcome of each search request."""
    requests = build_search_requests(catalog, site).select(
        lit(SEARCH_CHANNEL).alias("channel"),
        col("catalog_id").alias("request_id"),
        "search_text",
    )
    return _summarize_attempts(
        requests, parse_search_results(responses), ["search_text"], "search_id"
    )


def refetch_queue(
    watch_urls: DataFrame, responses: DataFrame, run_date: date
) -> DataFrame:
    """Return the URLs with no successful fetch on or after ``run_date``, numbered per channel, stalest first."""
    pages = watch_urls.filter(
        col("url").startswith("http://") | col("url").startswith("https://")
    )
    last_success = (
        responses.filter(is_successful_fetch())
        .groupBy(*PAGE_KEYS)
        .agg(F.max("fetched_at").alias("last_good_at"))
    )
    never_succeeded = col("last_good_at").isNull()
    stale_pages = (
        pages.select(*PAGE_KEYS)
        .distinct()
        .join(last_success, PAGE_KEYS, "left")
        .filter(never_succeeded | (utc_date(col("last_good_at")) < run_date))
    )
    failed_fetches = (
        responses.filter(~is_successful_fetch())
        .select(*PAGE_KEYS, "response_id", "fetched_at")
        .distinct()
    )
    failure_counts = (
        lookup_join(failed_fetches, last_success, PAGE_KEYS, "left")
        .filter(never_succeeded | (col("fetched_at") > col("last_good_at")))
        .groupBy(*PAGE_KEYS)
        .agg(count("*").alias("n_failures"))
    )
    queue = stale_pages.join(failure_counts, PAGE_KEYS, "left").fillna(
        {"n_failures": 0}
    )
    numbered = with_row_number(
        queue, ["last_good_at", "url"], "queue_no", within=["channel"]
    )
    return numbered.select(*PAGE_KEYS, "last_good_at", "n_failures", "queue_no")


def fetch_intervals(
    offers: DataFrame, stale_risk: float, max_days: int, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Estimate the days until each competitor listing's price has changed with probability ``stale_risk``.

    Price changes are modeled as a Poisson process. Each listing's rate is shrunk towards its seller's rate, so that
    a short history without changes is not mistaken for a constant price.
    """
    prices = product_daily_mean(offers.filter(~is_ours(our_seller)))
    flagged = prices.withColumn(
        "is_change", col("price") != lag("price").over(date_window(*LISTING))
    )
    listings = scratch_table(
        flagged.groupBy(*LISTING).agg(
            datediff(F.max("offer_date"), F.min("offer_date"))
            .cast("long")
            .alias("n_days"),
            count_if("is_change").alias("n_changes"),
        )
    )
    sellers = listings.groupBy("seller").agg(
        ((F.sum("n_changes") + 1) / (F.sum("n_days") + 1)).alias("seller_rate")
    )
    rate = (col("n_changes") + _PRIOR_DAYS * col("seller_rate")) / (
        col("n_days") + _PRIOR_DAYS
    )
    interval = greatest(
        least(floor(-math.log(1 - stale_risk) / rate), lit(max_days)), lit(1)
    )
    return lookup_join(listings, sellers, ["seller"]).select(
        *listings.columns,
        rate.alias("changes_per_day"),
        interval.alias("interval_days")
    )


def _summarize_attempts(
    requests: DataFrame, responses: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    attempts = responses.groupBy(*keys).agg(
        count_distinct(id_column).alias("n_attempts"),
        F.max(struct("fetched_at", id_column, "http_status", "outcome")).alias(
            "latest"
        ),
    )
    latest_responses = attempts.select(*keys, "n_attempts", "latest.*")
    return (
        join_responses(requests, latest_responses, keys)
        .fillna({"n_attempts": 0})
        .select(*_OUTCOME_COLUMNS)
    )
