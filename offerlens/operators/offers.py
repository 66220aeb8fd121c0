"""Shared helpers for offer analyses: seller filters and one mean price per product, seller and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from offerlens.defaults import OUR_SELLER
from offerlens.functions.dates import is_in_dates
from offerlens.functions.money import (
    sum_totals,
    exact_mean,
    mean_from_total,
    sum_prices,
    price_to_total,
)
from offerlens.operators.groups import Shares

# Sellers compete per product and date. A listing is one seller's offer of one product, tracked over time.
PRODUCT_DAY = ["product", "offer_date"]
LISTING = ["product", "seller"]
LISTING_DAY = [*PRODUCT_DAY, "seller"]

ONE_CENT = 0.01


def is_ours(our_seller: str = OUR_SELLER) -> Column:
    """Return whether the row's seller is exactly ``our_seller``; false for a null seller."""
    return col("seller").eqNullSafe(our_seller)


def split_sellers(
    offers: DataFrame, our_seller: str = OUR_SELLER
) -> tuple[DataFrame, DataFrame]:
    """Split offers into (market offers, our offers). Offers with a null seller count as market offers."""
    return offers.filter(~is_ours(our_seller)), offers.filter(is_ours(our_seller))


def filter_named_offers(offers: DataFrame) -> DataFrame:
    """Keep offers with a non-null product and seller."""
    return offers.filter(col("product").isNotNull() & col("seller").isNotNull())


def filter_min_one_cent(offers: DataFrame) -> DataFrame:
    """Keep offers priced at one cent or more, so that division and logarithms are safe."""
    return offers.filter(col("price") >= ONE_CENT)


def product_daily_mean(
    offers: DataFrame,
    prices: Sequence[str] = ("price",),
    together: Sequence[str] = LISTING_DAY,
) -> DataFrame:
    """Compute the *daily price*: the mean ``price`` per product, date and seller, excluding null products and sellers.

    There are nearly as many daily prices as offers, and each task holds all of its groups in memory. Offers are
    therefore counted first and repartitioned before averaging if they do not fit in one task. Only skewed keys are
    pre-aggregated. With ``together=LISTING``, windows over a listing's dates reuse the same size-bounded partitions.
    ``prices`` can list multiple columns to average at once.
    """
    offers = filter_named_offers(offers).select(*LISTING_DAY, *prices)
    partitioner = Shares(offers, together)
    if not partitioner.n_tasks:
        return compute_mean_prices(offers, prices)
    if partitioner.crowded is None:
        return compute_mean_prices(partitioner.deal(offers), prices)
    unskewed_totals = offers.filter(~partitioner.crowded).withColumns(
        {name: price_to_total(col(name)) for name in prices}
    )
    skewed_groups = offers.filter(partitioner.crowded).groupBy(*LISTING_DAY)
    totals = partitioner.deal(
        unskewed_totals.unionByName(
            skewed_groups.agg(*(sum_prices(col(name)).alias(name) for name in prices))
        )
    )
    return totals.groupBy(*LISTING_DAY).agg(
        *(mean_from_total(sum_totals(col(name))).alias(name) for name in prices)
    )


def compute_mean_prices(
    offers: DataFrame, prices: Sequence[str] = ("price",)
) -> DataFrame:
    """Compute the same result as ``product_daily_mean`` for input that is small or already repartitioned."""
    return (
        filter_named_offers(offers)
        .groupBy(*LISTING_DAY)
        .agg(*(exact_mean(col(name)).alias(name) for name in prices))
    )


def compute_our_day_prices(
    offers: DataFrame, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compute our daily price per product and date, as ``our_price``."""
    return select_our_prices(
        product_daily_mean(offers.filter(is_ours(our_seller)), together=PRODUCT_DAY),
        our_seller,
    )


def select_our_prices(day_prices: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Return the same result as ``compute_our_day_prices`` from precomputed daily prices."""
    return day_prices.filter(is_ours(our_seller)).select(
        *PRODUCT_DAY, col("price").alias("our_price")
    )


def latest_date(offers: DataFrame) -> Column:
    """Return the table's latest offer date as a scalar subquery."""
    return offers.agg(F.max("offer_date")).scalar()


def collect_dates(
    df: DataFrame, date_column: Column | str = "offer_date"
) -> list[date]:
    """Collect the distinct non-null dates in ascending order. The result is bounded by the number of calendar days."""
    return sorted(
        row[0] for row in df.select(date_column).distinct().collect() if row[0]
    )


def filter_to_matching_dates(stored: DataFrame, reference: DataFrame) -> DataFrame:
    """Filter ``stored`` to the dates in ``reference``. Unlike a join, this prunes the files of all other dates."""
    return stored.filter(is_in_dates(col("offer_date"), collect_dates(reference)))


def date_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date.

    Intended for one row per key and date, so that partition size is bounded by the number of calendar days.
    """
    return Window.partitionBy(*keys).orderBy("offer_date")


def day_range_window(*keys: str) -> WindowSpec:
    """Return a window like ``date_window`` whose ``rangeBetween`` bounds are in calendar days."""
    return Window.partitionBy(*keys).orderBy(unix_date("offer_date"))
