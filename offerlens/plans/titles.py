"""Fuzzy matching of titles that refer to the same product.

Titles are compared by the Jaccard similarity of their word sets (intersection size divided by union size), ignoring
word order and case.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from offerlens.defaults import OUR_SELLER
from offerlens.operators import titles
from offerlens.sources.tables import read_history, read_table

# Minimum similarity for matching a catalog name, proposing a candidate pair, and clustering without review.
MATCH_THRESHOLD = Fraction(3, 5)
PROPOSAL_THRESHOLD = Fraction(7, 10)
GROUP_THRESHOLD = Fraction(4, 5)


def title_catalog_match(
    spark: SparkSession, data_dir: str, *, threshold: Fraction = MATCH_THRESHOLD
) -> DataFrame:
    """Fuzzy-match shop page titles to our catalog names, which the main pipeline joins only on exact equality.

    Each title gets the most similar name that meets the threshold, or nulls. No qualifying match is missed.
    """
    return titles.match_titles(
        read_history(spark, data_dir),
        read_table(spark, data_dir, "product_catalog"),
        threshold,
    )


def cross_source_ranks(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Fraction = MATCH_THRESHOLD,
    our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compute our rank across all three sources, both with and without matching titles to the catalog."""
    matches = title_catalog_match(spark, data_dir, threshold=threshold)
    return titles.cross_source_ranks(read_history(spark, data_dir), matches, our_seller)


def approx_similar_titles(
    spark: SparkSession, data_dir: str, *, threshold: Fraction = PROPOSAL_THRESHOLD
) -> DataFrame:
    """Find all pairs of near-duplicate titles that likely refer to the same product, even outside our catalog."""
    return titles.find_similar_titles(read_history(spark, data_dir), threshold)


def title_groups(
    spark: SparkSession, data_dir: str, *, threshold: Fraction = GROUP_THRESHOLD
) -> DataFrame:
    """Cluster similar titles across shops into connected components and assign each a canonical title.

    ``group_title`` is the title with the most offers in its cluster.
    """
    return titles.cluster_titles(read_history(spark, data_dir), threshold)
