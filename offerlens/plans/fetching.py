"""Jobs that build request queues for the fetcher and audit its responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerlens.defaults import LOCALE, OUR_SELLER, RUN_DATE, SITE
from offerlens.operators import audits, fetches, pages, search
from offerlens.sources.tables import read_history, read_table


def search_requests(
    spark: SparkSession, data_dir: str, *, site: str = SITE, locale: str = LOCALE
) -> DataFrame:
    """Build one comparison site search request per complete catalog row for the fetcher.

    ``query_string`` is form-encoded and ready to send, except for the API key, which is never stored in a table.
    """
    requests = search.build_search_requests(
        read_table(spark, data_dir, "product_catalog"), site, locale
    )
    return requests.select("catalog_id", "product", "search_text", "query_string")


def search_results(
    spark: SparkSession, data_dir: str, *, site: str = SITE
) -> DataFrame:
    """Flatten all usable search responses into one row per result, with the price extracted from each snippet.

    ``is_hit`` marks results that link to the site and contain a euro sign. ``is_chosen`` marks a response's first hit.
    """
    return search.flatten_results(read_table(spark, data_dir, "search_responses"), site)


def search_price_audit(
    spark: SparkSession, data_dir: str, *, site: str = SITE
) -> DataFrame:
    """Find searches where price extraction picks up a rating or size, truncates the price, or misses a later hit's.

    ``taken_price`` is the value the pipeline extracts. ``strict_price`` is the first complete number before a euro
    sign in any hit. Only searches where the two differ are returned.
    """
    return search.audit_search_prices(
        read_table(spark, data_dir, "search_responses"), site
    )


def request_outcomes(
    spark: SparkSession, data_dir: str, *, site: str = SITE
) -> DataFrame:
    """Report the attempt count and outcome of every page and search request.

    The latest attempt determines ``outcome``: no_response, fetch_error, bad_status (searches only), bad_json
    (searches only) or usable.
    """
    page_outcomes = fetches.get_page_request_outcomes(
        read_table(spark, data_dir, "watch_urls"),
        read_table(spark, data_dir, "page_responses"),
    )
    search_outcomes = fetches.get_search_request_outcomes(
        read_table(spark, data_dir, "product_catalog"),
        read_table(spark, data_dir, "search_responses"),
        site,
    )
    return page_outcomes.unionByName(search_outcomes)


def refetch_queue(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """List pages with no successful fetch on the run date, stalest first, so that a fetch run can resume.

    ``n_failures`` counts the attempts since ``last_good_at``. ``queue_no`` starts at 1 in each channel, and pages
    that have never been fetched successfully come first.
    """
    urls = read_table(spark, data_dir, "watch_urls")
    responses = read_table(spark, data_dir, "page_responses")
    return fetches.refetch_queue(urls, responses, run_date)


def page_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages with a missing title or price per day. A spike indicates that a shop changed its layout.

    Every page with status 200 counts once, even if it is not on the watch list. ``prev_rate`` is the channel's
    ``no_price_rate`` on its previous date.
    """
    return pages.compute_field_coverage(read_table(spark, data_dir, "page_responses"))


def ebay_shop_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individual shops whose listings the pipeline groups under the seller 'Ebay'."""
    return pages.summarize_ebay_shops(read_table(spark, data_dir, "page_responses"))


def watch_list_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag watch list URLs that are invalid, or that duplicate an earlier entry and would double-count its offer."""
    return audits.flag_duplicate_urls(read_table(spark, data_dir, "watch_urls"))


def fetch_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    stale_risk: float = 0.25,
    max_days: int = 14,
    our_seller: str = OUR_SELLER
) -> DataFrame:
    """Recommend a fetch interval for each rival listing, to focus the fetch budget on prices that change often.

    ``interval_days`` is the longest interval for which the probability of a price change is at most ``stale_risk``,
    clamped between 1 and ``max_days``.
    """
    return fetches.fetch_intervals(
        read_history(spark, data_dir), stale_risk, max_days, our_seller
    )
