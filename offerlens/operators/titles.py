"""Entity resolution for products listed under different titles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from offerlens.defaults import OUR_SELLER
from offerlens.functions.text import hash_name
from offerlens.operators.graph import connected_components
from offerlens.operators.groups import group_bucket
from offerlens.operators.joins import (
    broadcast_if_small,
    find_skewed_keys,
    lookup_join,
    can_broadcast,
    estimate_row_bytes,
    tiled_join,
)
from offerlens.operators.meetings import (
    compute_day_prices_with_aggregates,
    keyed_offers,
)
from offerlens.operators.offers import PRODUCT_DAY, is_ours
from offerlens.operators.pages import is_shop_channel
from offerlens.operators.similarity import (
    find_best_matches,
    find_spanning_pairs,
    find_similar_pairs,
    with_token_set,
)
from offerlens.scratch import scratch_table


def match_titles(
    offers: DataFrame, catalog: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each shop ``title`` with its closest catalog ``product`` and their ``similarity``, or nulls if unmatched.

    An exact match with a catalog name takes precedence. Ties are broken by code point order.
    """
    titles = offers.filter(is_shop_channel()).select(
        F.col("product").alias("title"), lit(False).alias("is_name")
    )
    catalog_names = catalog.select(
        F.col("product").alias("title"), lit(True).alias("is_name")
    )
    texts = (
        titles.unionByName(catalog_names)
        .filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            bool_or("is_name").alias("is_name"),
            bool_or(~F.col("is_name")).alias("is_title"),
        )
    )
    texts = scratch_table(with_token_set(texts, "title", side=F.col("is_name")))
    best_matches = find_best_matches(texts, "title", threshold)
    matched = lookup_join(texts.filter("is_title"), best_matches, ["wording"], "left")
    return matched.select(
        "title",
        when(F.col("is_name"), F.col("title"))
        .otherwise(F.col("closest"))
        .alias("product"),
        when(F.col("is_name"), 1.0).otherwise(F.col("similarity")).alias("similarity"),
    )


def cross_source_ranks(
    offers: DataFrame, matches: DataFrame, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compute our rank after mapping shop titles to their ``match_titles`` names, and ``plain_rank`` before mapping.

    Both rankings share one shuffle of ``keyed_offers``. Product names are joined back only onto the final rows.
    The pass that sizes this shuffle also extracts our product names.
    """
    title_mapping = scratch_table(
        matches.filter(F.col("title") != F.col("product")).select("title", "product")
    )
    is_our_offer = is_ours(our_seller)
    price_cols = ("price", "plain_price")
    our_price_aggs = {
        f"our_{col}": F.max(when(is_our_offer, F.col(col))) for col in price_cols
    }
    cheaper_aggs = {
        f"below_{col}": count(when(F.col(col) < F.col(f"our_{col}"), 1))
        for col in price_cols
    }
    rekeyed_offers = _key_by_old_and_new_name(offers, title_mapping, our_seller)
    bucket_counts, our_products = _get_bucket_counts_and_our_products(rekeyed_offers)
    ranked = compute_day_prices_with_aggregates(
        rekeyed_offers,
        our_price_aggs,
        cheaper_aggs | {"n_sellers": count("price")},
        prices=price_cols,
        counts=bucket_counts,
    )
    our_ranks = ranked.filter(is_our_offer & F.col("price").isNotNull()).select(
        F.col("product").alias("key"),
        "offer_date",
        (F.col("below_price") + 1).alias("our_rank"),
        "n_sellers",
        when(F.col("plain_price").isNotNull(), F.col("below_plain_price") + 1).alias(
            "plain_rank"
        ),
    )
    product_names = our_products.union(title_mapping.select("product")).distinct()
    named_ranks = our_ranks.join(
        product_names.withColumn("key", hash_name(F.col("product"))), "key"
    )
    return named_ranks.select(*PRODUCT_DAY, "our_rank", "n_sellers", "plain_rank")


def find_similar_titles(offers: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of distinct titles whose ``similarity`` meets the threshold, each pair in code point order."""
    titles = _tokenize_titles(offers)
    shared_token_sets = titles.groupBy("wording").count().filter(F.col("count") > 1)
    pairs = find_similar_pairs(titles, threshold).unionByName(
        shared_token_sets.select(
            F.col("wording").alias("a"),
            F.col("wording").alias("b"),
            lit(1.0).alias("similarity"),
        )
    )
    pairs_with_title_a = pairs.join(
        titles.selectExpr("wording as a", "title as one"), "a"
    )
    titles_b = titles.selectExpr("wording as b", "title as other")
    title_pairs = tiled_join(
        titles_b, pairs_with_title_a, "b", find_skewed_keys(titles_b, "b")
    ).filter("a != b or one < other")
    return title_pairs.select(
        least("one", "other").alias("title_a"),
        greatest("one", "other").alias("title_b"),
        "similarity",
    )


def cluster_titles(offers: DataFrame, threshold: Fraction) -> DataFrame:
    """Cluster similar titles into connected components, labelling each with its title that has the most offers."""
    titles = _tokenize_titles(offers)
    components = connected_components(
        find_spanning_pairs(titles, threshold)
    ).withColumnRenamed("node", "wording")
    members = scratch_table(
        titles.join(components, "wording", "left").select(
            "title", "n_offers", coalesce("component", "wording").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        min_by("title", struct(-F.col("n_offers"), "title")).alias("group_title"),
        count("*").alias("n_titles"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        "title", "group_title", "n_titles"
    )


def _key_by_old_and_new_name(
    offers: DataFrame, title_mapping: DataFrame, our_seller: str
) -> DataFrame:
    """Return ``keyed_offers`` with ``price`` keyed by the new product name and ``plain_price`` by the old one.

    An offer whose name is unchanged has both in one row. Our offers also keep their unhashed old name in ``our_name``.
    """
    key_mapping = title_mapping.select(
        hash_name(F.col("title")).alias("product"),
        hash_name(F.col("product")).alias("name"),
    )
    n_bytes = key_mapping.agg(F.sum(estimate_row_bytes(key_mapping))).first()[0] or 0
    old_key = F.col("product")
    new_key = coalesce(when(is_shop_channel(), F.col("name")), "product")
    output_key = F.col("shown")
    rekeyed_offers = (
        keyed_offers(
            offers.withColumn("our_name", when(is_ours(our_seller), F.col("product")))
        )
        .join(broadcast_if_small(key_mapping, n_bytes), "product", "left")
        .withColumn(
            "shown",
            explode(
                when(old_key == new_key, array(old_key)).otherwise(
                    array(old_key, new_key)
                )
            ),
        )
        .select(
            output_key.alias("product"),
            "offer_date",
            "seller",
            when(output_key == new_key, F.col("price")).alias("price"),
            when(output_key == old_key, F.col("price")).alias("plain_price"),
            "our_name",
        )
    )
    # The result is read more than once, so materialize it if the join requires a shuffle.
    return (
        rekeyed_offers
        if can_broadcast(offers.sparkSession, n_bytes)
        else scratch_table(rekeyed_offers)
    )


def _get_bucket_counts_and_our_products(
    rekeyed_offers: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return row counts per product-day bucket and our products, in one pass over ``_key_by_old_and_new_name``."""
    bucketed = rekeyed_offers.withColumn("bucket", group_bucket(PRODUCT_DAY))
    counts = scratch_table(
        bucketed.groupingSets([["bucket"], ["our_name"]], "bucket", "our_name").count()
    )
    return (
        counts.select("bucket", "count").dropna(),
        counts.select(F.col("our_name").alias("product")).dropna(),
    )


def _tokenize_titles(offers: DataFrame) -> DataFrame:
    by_title = offers.filter(F.col("product").isNotNull()).groupBy(
        F.col("product").alias("title")
    )
    return scratch_table(
        with_token_set(by_title.agg(count("*").alias("n_offers")), "title")
    )
