"""Jobs that profile the offer history and compute approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.defaults import OUR_SELLER
from offerlens.operators import audits, profiling, sketches
from offerlens.scratch import resolve_output_folder
from offerlens.sources.tables import read_history, replace_table


def distinct_sellers(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """List all sellers with their offer and product counts, to check that our name is spelled as expected."""
    return profiling.distinct_sellers(read_history(spark, data_dir), our_seller)


def seller_aliases(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Find spelling variants of seller names. Each is ranked as a separate seller, including variants of our own."""
    return audits.find_seller_aliases(read_history(spark, data_dir), our_seller)


def date_coverage(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Report daily coverage, showing missed runs, gaps in our own offers and late-arriving data.

    Dates with no offers are zero-filled. An offer is late if its UTC ingestion date is after its offer date.
    """
    return profiling.compute_date_coverage(read_history(spark, data_dir), our_seller)


def offer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the history's size and date range."""
    return profiling.offer_summary(read_history(spark, data_dir))


def offer_head_tail(
    spark: SparkSession, data_dir: str, *, n_offers: int = 28, n_dates: int = 5
) -> DataFrame:
    """Preview the history: its first offers, and its first and last dates."""
    return profiling.preview_offers(read_history(spark, data_dir), n_offers, n_dates)


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each product's market prices.

    Each estimate is one of the product's positive rival prices, with a rank error of at most 0.1%.
    """
    return sketches.estimate_price_quantiles(read_history(spark, data_dir), our_seller)


def approx_assortment_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each seller's distinct product count per week and overall (where ``week_start`` is null).

    Writes sketches to ``weekly_assortments``, which can be merged for any range of weeks without rereading the offers.
    """
    out_dir = resolve_output_folder(spark, out_dir, "approx_assortment_counts")
    weekly_sketches = sketches.weekly_assortments(read_history(spark, data_dir))
    return sketches.estimate_assortment_counts(
        replace_table(weekly_sketches, f"{out_dir}/weekly_assortments")
    )


def approx_dominant_names(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: products and sellers with enough offers to skew the row-weighted market average.

    Every name with at least ``share`` of all rows is returned. Counts are accurate to within 0.05% of all rows.
    """
    return sketches.find_heavy_hitters(read_history(spark, data_dir), share)
