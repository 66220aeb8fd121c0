"""Approximate aggregations using mergeable, fixed-size sketches that stay small regardless of group size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from offerlens.defaults import OUR_SELLER
from offerlens.functions.dates import week_start
from offerlens.operators.offers import is_ours, filter_named_offers

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Log2 of the HyperLogLog register count. Gives distinct counts a standard error of about 1%.
_REGISTER_BITS = 13
# Tracking this many names limits the error of each count to 0.05% of the total row count.
_MAX_TRACKED_NAMES = 6000
# Per-task top-k sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def estimate_price_quantiles(
    offers: DataFrame, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Count each product's positive market prices and estimate their 10th, 50th and 90th percentiles."""
    percentiles = [10, 50, 90]
    market_offers = offers.filter(
        col("product").isNotNull() & (col("price") > 0) & ~is_ours(our_seller)
    )
    quantiles = percentile_approx(
        "price", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return market_offers.groupBy("product").agg(
        count("*").alias("n_offers"),
        *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
    )


def weekly_assortments(offers: DataFrame) -> DataFrame:
    """Compute the offer count and a HyperLogLog sketch of ``products`` per seller and week."""
    # Hash the names first because the sketch ignores empty strings.
    product_sketch = hll_sketch_agg(xxhash64("product"), _REGISTER_BITS)
    by_seller_week = filter_named_offers(offers).groupBy(
        "seller", week_start(col("offer_date")).alias("week_start")
    )
    return by_seller_week.agg(
        count("*").alias("n_offers"), product_sketch.alias("products")
    )


def estimate_assortment_counts(weekly_sketches: DataFrame) -> DataFrame:
    """Merge any number of weekly sketches to estimate each seller's distinct products per week and overall."""
    grouped = weekly_sketches.groupingSets(
        [["seller", "week_start"], ["seller"]], "seller", "week_start"
    )
    return grouped.agg(
        F.sum("n_offers").alias("n_offers"),
        hll_sketch_estimate(hll_union_agg("products")).alias("n_products"),
    )


def find_heavy_hitters(offers: DataFrame, min_share: float) -> DataFrame:
    """Find products and sellers with at least ``min_share`` of all rows, in one pass and without shuffling by name.

    To avoid false negatives, the result may include names that fall short by up to 0.05% of all rows.
    """
    dimensions = ["product", "seller"]
    threshold = min_share - 3 / _MAX_TRACKED_NAMES
    if threshold < 1 / _MAX_TRACKED_NAMES:
        raise ValueError(
            f"A share of {min_share} is too small to estimate; count the names exactly instead."
        )
    max_tracked = lit(_MAX_TRACKED_NAMES)
    k = lit(min(math.ceil(2 / threshold), _MAX_TRACKED_NAMES))
    sketches = (
        offers.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("n_rows"),
            *(
                call_function("approx_top_k_accumulate", col(dim), max_tracked).alias(
                    dim
                )
                for dim in dimensions
            ),
        )
        .unpivot("n_rows", dimensions, "kind", "summary")
        .groupBy("kind")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            call_function("approx_top_k_combine", col("summary"), max_tracked).alias(
                "summary"
            ),
        )
    )
    top_items = sketches.select(
        "*", inline(call_function("approx_top_k_estimate", col("summary"), k))
    )
    heavy_hitters = top_items.filter(
        col("item").isNotNull() & (col("count") >= threshold * col("n_rows"))
    )
    return heavy_hitters.select(
        "kind", col("item").alias("name"), col("count").alias("n_offers")
    )
