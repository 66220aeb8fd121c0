"""Jobs that analyze rival pricing and assortments."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.defaults import OUR_SELLER
from offerlens.operators import contests, overlap, rivals, standing
from offerlens.sources.tables import read_history, read_table


def cheapest_seller_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each seller has the lowest price where there is competition.

    A contest is a product and date with at least two sellers. Wins include ties; sole wins exclude them.
    """
    return rivals.cheapest_seller_share(read_history(spark, data_dir))


def rival_scorecard(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Report per week how often and by how much each rival undercuts us on the same products.

    Each product and date with offers from both sellers is one comparison. ``median_ratio`` is the median ratio of
    the rival's daily price to ours.
    """
    return rivals.build_rival_scorecard(read_history(spark, data_dir), our_seller)


def cheapest_rivals(
    spark: SparkSession, data_dir: str, *, n: int = 3, our_seller: str = OUR_SELLER
) -> DataFrame:
    """List each product's cheapest rivals as of the latest observation, alongside our own price."""
    return rivals.find_cheapest_rivals(read_history(spark, data_dir), n, our_seller)


def seller_overlap(
    spark: SparkSession, data_dir: str, *, min_shared: int = 3
) -> DataFrame:
    """Identify direct competitors by assortment overlap.

    Returns one row per seller pair with at least ``min_shared`` products in common. ``overlap`` is the Jaccard
    similarity of their product sets.
    """
    return overlap.seller_overlap(read_history(spark, data_dir), min_shared)


def price_cut_responses(
    spark: SparkSession, data_dir: str, *, days: int = 3, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Find the rivals that respond to our price cuts with their own, and measure their response time.

    A rival is exposed to a cut if it had a price up to ``days`` days before it. It counts as following the cut if it
    drops below that price within the next ``days`` days.
    """
    return rivals.price_cut_responses(read_history(spark, data_dir), days, our_seller)


def price_wars(
    spark: SparkSession,
    data_dir: str,
    *,
    min_cuts: int = 3,
    max_pause: int = 3,
    our_seller: str = OUR_SELLER
) -> DataFrame:
    """Detect periods in which sellers successively cut a product's lowest price, and flag whether we took part.

    A price war has at least ``min_cuts`` cuts by at least two sellers, with no price increase and at most
    ``max_pause`` days between cuts.
    """
    return contests.price_wars(
        read_history(spark, data_dir), min_cuts, max_pause, our_seller
    )


def assortment_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    min_rivals: int = 2,
    our_seller: str = OUR_SELLER
) -> DataFrame:
    """Find products recently offered by several rivals but not by us.

    ``our_last_date`` distinguishes products we discontinued from those we never offered.
    """
    catalog = read_table(spark, data_dir, "product_catalog")
    return rivals.find_assortment_gaps(
        read_history(spark, data_dir), catalog, days, min_rivals, our_seller
    )


def seller_pressure_scores(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Score each seller's influence on market prices. Undercutting a higher-scoring seller carries more weight.

    Scores are computed with PageRank on the graph of undercuts between sellers, and sum to 1.
    """
    return standing.compute_pressure_scores(read_history(spark, data_dir), damping)


def seller_price_levels(
    spark: SparkSession, data_dir: str, *, shrinkage: float = 0.1
) -> DataFrame:
    """Estimate each seller's relative price level. Unlike ``seller_daily_rank``, this controls for product mix.

    A ``price_level`` of 0.95 means 5% below other sellers for the same product and date. ``shrinkage`` regularizes
    all levels towards 1.
    """
    return standing.fit_price_levels(read_history(spark, data_dir), shrinkage)
