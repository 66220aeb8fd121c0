"""Measure product assortment overlap between sellers."""

import json
from itertools import combinations
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_max,
    array_union,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    from_json,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from offerlens.operators.groups import top_n_per_group
from offerlens.operators.joins import find_skewed_keys, lookup_join, tiled_join
from offerlens.operators.offers import LISTING, filter_named_offers
from offerlens.scratch import scratch_table

# An assortment counts as small if it has at most this many subsets of size ``min_shared``.
_MAX_SUBSETS = 56


def seller_overlap(offers: DataFrame, min_shared: int) -> DataFrame:
    """Find seller pairs that share at least ``min_shared`` products, with their Jaccard similarity as ``overlap``.

    A self-join on product is quadratic for popular products, however few pairs qualify. Most sellers have small
    assortments, which are joined on subsets of ``min_shared`` products instead. Only pairs involving a large assortment
    are joined on individual products.
    """
    max_small_size = min_shared
    while (
        comb(max_small_size + 1, min_shared) <= _MAX_SUBSETS
        and max_small_size < _MAX_SUBSETS
    ):
        max_small_size += 1
    listings = scratch_table(filter_named_offers(offers).select(*LISTING).distinct())
    sizes = (
        listings.groupBy("seller")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_shared)
    )
    assortments = scratch_table(
        lookup_join(listings, sizes, ["seller"]).withColumn(
            "is_wide", col("size") > max_small_size
        )
    )

    subset_matches = pair_sellers_by_subset(
        assortments.filter(~col("is_wide")), min_shared, max_small_size
    )
    shared_products = sort_array(array_intersect("range_a", "range_b"))
    # A pair matches once per shared subset, so deduplicate by keeping only the first subset.
    small_assortment_pairs = subset_matches.filter(
        F.slice(shared_products, 1, min_shared) == col("subset")
    ).select(
        "seller_a",
        "seller_b",
        (size("range_a") + size("range_b")).alias("sizes"),
        size(shared_products).alias("n_shared"),
    )
    n_shared = col("n_shared")
    pairs = _find_large_assortment_pairs(assortments, min_shared).unionByName(
        small_assortment_pairs
    )
    return pairs.select(
        "seller_a",
        "seller_b",
        n_shared,
        (n_shared / (col("sizes") - n_shared)).alias("overlap"),
    )


def pair_sellers_by_subset(
    assortments: DataFrame, subset_size: int, max_assortment_size: int
) -> DataFrame:
    """Return one row per seller pair and shared product ``subset``, with both sellers' full assortments."""
    combinations_json = json.dumps(
        list(combinations(range(max_assortment_size), subset_size))
    )
    sellers = assortments.groupBy("seller").agg(
        sort_array(collect_list("product")).alias("range")
    )
    exploded = sellers.withColumn(
        "places", explode(from_json(lit(combinations_json), "array<array<int>>"))
    )
    subset = transform("places", lambda index: get("range", index)).alias("subset")
    subsets = scratch_table(
        exploded.filter(array_max("places") < size("range")).select(
            subset, "seller", "range"
        )
    )
    left = subsets.toDF("subset", "seller_a", "range_a")
    right = subsets.toDF("subset", "seller_b", "range_b")
    return tiled_join(
        left, right, "subset", find_skewed_keys(subsets, "subset")
    ).filter("seller_a < seller_b")


def _find_large_assortment_pairs(assortments: DataFrame, min_shared: int) -> DataFrame:
    """Find qualifying pairs with at least one large assortment, using prefix filtering.

    Each seller's ``min_shared`` - 1 most widely offered products are excluded from the join. A qualifying pair still
    matches on its rarest shared product, and the few excluded products are then checked for the candidate pairs.
    """
    with_counts = lookup_join(
        assortments, assortments.groupBy("product").count(), ["product"]
    )
    top_products = top_n_per_group(
        with_counts, ["seller"], [desc("count"), "product"], min_shared
    )
    excluded_products = collect_list(
        when(col("place") < min_shared, col("product"))
    ).alias("held")
    sellers = scratch_table(
        top_products.groupBy("seller", "size").agg(excluded_products)
    )
    prefixes = assortments.join(sellers.drop("size"), "seller").filter(
        ~array_contains("held", col("product"))
    )
    large_prefixes = prefixes.filter("is_wide").select(
        "product", col("seller").alias("wide_seller")
    )
    candidates = tiled_join(
        prefixes.select(*LISTING, "is_wide"),
        large_prefixes,
        "product",
        find_skewed_keys(prefixes, "product"),
    )
    pair_keys = [
        least("seller", "wide_seller").alias("seller_a"),
        greatest("seller", "wide_seller").alias("seller_b"),
    ]

    other_seller = when(
        array_contains("held_a", col("product")), col("seller_b")
    ).otherwise(col("seller_a"))
    return (
        candidates.filter(~col("is_wide") | (col("seller") < col("wide_seller")))
        .groupBy(*pair_keys)
        .agg(count("*").alias("n_met"))
        .join(sellers.toDF("seller_a", "size_a", "held_a"), "seller_a")
        .join(sellers.toDF("seller_b", "size_b", "held_b"), "seller_b")
        .withColumn("product", explode_outer(array_union("held_a", "held_b")))
        .withColumn("seller", other_seller)
        .join(
            assortments.select(*LISTING, lit(True).alias("is_shared")), LISTING, "left"
        )
        .groupBy(
            "seller_a",
            "seller_b",
            "n_met",
            (col("size_a") + col("size_b")).alias("sizes"),
        )
        .agg((col("n_met") + count("is_shared")).alias("n_shared"))
        .filter(col("n_shared") >= min_shared)
        .drop("n_met")
    )
