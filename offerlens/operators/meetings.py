"""Compute daily prices and product-day aggregates (over all sellers of a product on a date) in a single shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from offerlens.functions.text import hash_name
from offerlens.operators.groups import (
    Shares,
    Transform,
    aggregate_and_join,
    aggregate_within,
    unchanged,
)
from offerlens.operators.offers import (
    LISTING_DAY,
    PRODUCT_DAY,
    compute_mean_prices,
    filter_named_offers,
    product_daily_mean,
)
from offerlens.scratch import scratch_table


def keyed_offers(offers: DataFrame) -> DataFrame:
    """Apply ``filter_named_offers`` and replace the product name, which dominates row size, with its hash."""
    return filter_named_offers(offers).withColumn("product", hash_name(col("product")))


def transform_day_prices(
    offers: DataFrame,
    keys: Sequence[str],
    unskewed_transform: Transform,
    skewed_transform: Transform,
    keyed: bool = False,
) -> DataFrame:
    """Apply a transform to the daily prices of each ``keys`` group, such as a product-day or a whole product.

    An unskewed group is averaged and transformed within a single size-bounded task. The daily prices of skewed groups
    are materialized so that ``skewed_transform`` can distribute them across many tasks.

    A task holds two copies of the product name per daily price when averaging, and more for each sort. With ``keyed``,
    both transforms receive fixed-size product hashes instead (see ``keyed_offers``). Groups are still counted by name,
    which is cheaper.
    """
    offers = filter_named_offers(offers).select(*LISTING_DAY, "price")
    encode_products = keyed_offers if keyed else unchanged
    return Shares(offers, keys).work(
        offers,
        lambda df: unskewed_transform(compute_mean_prices(df)),
        lambda df: skewed_transform(
            scratch_table(encode_products(product_daily_mean(df)))
        ),
        encode_products,
    )


def compute_day_prices_with_aggregates(
    offers: DataFrame,
    *steps: Mapping[str, Column],
    prices: Sequence[str] = ("price",),
    counts: DataFrame | None = None
) -> DataFrame:
    """Compute daily prices with product-day aggregate columns. Each step can reference columns from earlier steps.

    An unskewed product-day is averaged and aggregated within a single task. A skewed one is distributed by seller.
    Precomputed product-day ``counts``, if given, are passed to ``Shares``.
    """
    offers = offers.select(*PRODUCT_DAY, "seller", *prices)
    partitioner = Shares(offers, PRODUCT_DAY, counts)
    is_skewed = partitioner.crowded
    unskewed = offers if is_skewed is None else offers.filter(~is_skewed)
    unskewed = compute_mean_prices(
        partitioner.deal(unskewed.dropna(subset="offer_date")), prices
    )
    for aggregates in steps:
        unskewed = aggregate_within(unskewed, PRODUCT_DAY, aggregates, None)
    if is_skewed is None:
        return unskewed
    # Averaging reads its input up to three times, so materialize the skewed offers to avoid rescanning the full table.
    skewed = scratch_table(
        product_daily_mean(scratch_table(offers.filter(is_skewed)), prices)
    )
    for aggregates in steps:
        skewed = aggregate_and_join(skewed, PRODUCT_DAY, aggregates)
    return unskewed.unionByName(skewed)
