"""Individual pipeline steps, each run over a full table, for inspecting one stage in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from offerlens.defaults import OUR_SELLER, SITE
from offerlens.functions import dates, prices
from offerlens.operators import (
    catalog,
    market,
    offers,
    pages,
    ranking,
    responses,
    search,
)
from offerlens.sources.tables import read_history, read_table


def complete_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows the pipeline processes: those with a name, a URL and a price."""
    return catalog.filter_complete_catalog(
        read_table(spark, data_dir, "product_catalog")
    )


def response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each watched URL to the status and body of its latest stored response."""
    latest = responses.get_latest_responses(
        read_table(spark, data_dir, "page_responses"), pages.PAGE_KEYS, "response_id"
    )
    with_outcome = latest.withColumn("outcome", pages.page_outcome())
    joined = responses.join_responses(
        read_table(spark, data_dir, "watch_urls"), with_outcome, pages.PAGE_KEYS
    )
    return joined.select(
        "request_id", *pages.PAGE_KEYS, "outcome", "response_id", "http_status", "body"
    )


def first_matching_result(
    spark: SparkSession, data_dir: str, *, site: str = SITE
) -> DataFrame:
    """Return the first matching snippet and its parsed price for each usable search, or nulls if none matches."""
    usable = responses.filter_usable_responses(
        search.parse_search_results(read_table(spark, data_dir, "search_responses"))
    )
    snippets = usable.select(
        "search_id", search.first_hit_snippet(col("results"), site).alias("snippet")
    )
    return snippets.distinct().withColumn("price", prices.german_prices(col("snippet")))


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw price string with its row count and parsed price."""
    value_counts = (
        read_table(spark, data_dir, "raw_offers")
        .groupBy("price_raw")
        .agg(count("*").alias("n_rows"))
    )
    return value_counts.withColumn("price", prices.clean_prices(col("price_raw")))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its row count and parsed date."""
    value_counts = (
        read_table(spark, data_dir, "raw_offers")
        .groupBy("date_raw")
        .agg(count("*").alias("n_rows"))
    )
    return value_counts.withColumn("offer_date", dates.clean_dates(col("date_raw")))


def min_market_price(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Return the minimum competitor price across all products, per date."""
    competitor_offers, _ = offers.split_sellers(
        read_history(spark, data_dir), our_seller
    )
    return market.min_market_price(competitor_offers)


def avg_market_price(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Return the mean price of all competitor offers, per date."""
    competitor_offers, _ = offers.split_sellers(
        read_history(spark, data_dir), our_seller
    )
    return market.avg_market_price(competitor_offers)


def our_mean_price(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Return the mean price of all our offers, per date."""
    _, our_offers = offers.split_sellers(read_history(spark, data_dir), our_seller)
    return market.compute_our_mean_price(our_offers)


def min_vs_ours(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compare the minimum market price with our mean price on dates that have both, ordered by date."""
    comparison = market.compare_with_market(read_history(spark, data_dir), our_seller)
    return comparison.drop("avg_market_price").orderBy("offer_date")


def avg_vs_ours(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compare the mean market price with our mean price on dates that have both, ordered by date."""
    comparison = market.compare_with_market(read_history(spark, data_dir), our_seller)
    return comparison.drop("min_market_price").orderBy("offer_date")


def our_rank_series(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Return our overall rank among all sellers, per date."""
    series = market.build_market_series(
        market.compute_seller_totals(read_history(spark, data_dir)), our_seller
    )
    return series.select("offer_date", "our_rank")


def report_series(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compute the time series for the three-chart report over the full offer history."""
    return market.market_report(read_history(spark, data_dir), our_seller)


def product_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the offer history to one mean price per product, date and seller."""
    return offers.product_daily_mean(read_history(spark, data_dir))


def our_product_ranks(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Return our rank and the seller count for each product and date on which we have a price."""
    return ranking.compute_our_product_ranks(read_history(spark, data_dir), our_seller)
