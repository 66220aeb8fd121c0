"""Jobs that compute price ranks and rank changes.

A seller's *daily price* is its mean price for a product and date. Its rank is 1 plus the number of sellers with a
lower daily price. Names are matched exactly, and offers with no product or seller are excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.defaults import OUR_SELLER
from offerlens.operators import contests, ranking, revisions
from offerlens.operators.groups import estimate_task_count
from offerlens.operators.offers import PRODUCT_DAY
from offerlens.operators.ordering import with_row_number
from offerlens.scratch import resolve_output_folder, scratch_table
from offerlens.sources.tables import read_history, read_table, replace_table


def rank_changes(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Find the products for which our rank changed between the last two dates on which we offered them.

    The two dates need not be consecutive or recent. Earlier changes are ignored, and products with only one date are
    excluded.
    """
    return ranking.rank_changes(read_history(spark, data_dir), our_seller)


def product_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by daily price within each product and date, cheapest first."""
    ranks = ranking.rank_sellers_by_product_day(read_history(spark, data_dir))
    return ranks.select(
        *PRODUCT_DAY, "seller", "price", col("rank").alias("price_rank")
    )


def seller_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers on each date by their mean price across all their offers."""
    ranks = ranking.rank_sellers_by_day(read_history(spark, data_dir))
    return ranks.select(
        "offer_date", "seller", "n_offers", "price", col("rank").alias("price_rank")
    )


def our_rank_timeline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Export our rank for every product and date to ``rank_timeline``, with global row numbers in that order."""
    out_dir = resolve_output_folder(spark, out_dir, "our_rank_timeline")
    ranks = scratch_table(
        ranking.compute_our_product_ranks(
            read_history(spark, data_dir), our_seller
        ).drop("n_sellers")
    )
    numbered_ranks = with_row_number(
        ranks,
        PRODUCT_DAY,
        "line_no",
        n_ranges=estimate_task_count(spark, ranks.count()),
    )
    return replace_table(numbered_ranks, f"{out_dir}/rank_timeline")


def rank_change_history(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """List every rank change that a daily alert would have reported, with the duration of the previous rank."""
    return ranking.rank_change_history(
        ranking.compute_our_product_ranks(read_history(spark, data_dir), our_seller)
    )


def rank_change_causes(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Attribute each current rank change to the rivals that moved ahead of or behind us, and show whose price changed.

    ``effect`` is 1 for a rival that moved ahead and -1 for one that fell behind, so a product's effects sum to its
    rank change. ``cause`` is entered, left, rival_moved, we_moved or both_moved.
    """
    return ranking.rank_change_causes(read_history(spark, data_dir), our_seller)


def confirmed_rank_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    observations: int = 3,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Debounce alerts by reporting a new rank only after it persists for several consecutive observations.

    The new rank started on ``since_date`` and reached the threshold on ``confirmed_date``. ``old_rank`` is the
    previous confirmed rank.
    """
    ranks = ranking.compute_our_product_ranks(read_history(spark, data_dir), our_seller)
    return ranking.confirmed_rank_changes(ranks, observations)


def carried_forward_ranks(
    spark: SparkSession, data_dir: str, *, days: int = 3, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compute our rank against forward-filled rival prices, so that a missed fetch does not cause a false rank change.

    Prices are forward-filled for up to ``days`` days. ``n_carried`` is how many of the ``n_rivals`` have a filled
    price, and ``plain_rank`` is our rank without forward-filling.
    """
    return ranking.carried_forward_ranks(
        read_history(spark, data_dir), days, our_seller
    )


def late_offer_revisions(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Report which of our daily ranks were revised by late-arriving offers, and when each became final.

    ``first_rank`` is the rank as of the offer date, or null if none of our offers had been ingested by then. Each
    later UTC date on which the rank changed counts as a revision, even if the rank returns to its original value.
    """
    return revisions.compute_rank_revisions(read_history(spark, data_dir), our_seller)


def category_week_rollup(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Roll up how often we are cheapest by category and week, with a subtotal per category and a grand total.

    Each product and date on which we have a price is one case. ``grain`` is week, category or total. Products without
    a category are grouped under 'unknown'.
    """
    ranks = ranking.compute_our_product_ranks(read_history(spark, data_dir), our_seller)
    return ranking.rollup_by_category_week(
        ranks, read_table(spark, data_dir, "product_catalog")
    )


def lead_survival(
    spark: SparkSession, data_dir: str, *, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Estimate a survival curve per category for how long we stay cheapest, to assess whether price cuts pay off.

    ``survival`` is the fraction of our periods as the cheapest seller that last longer than ``days_held``.
    """
    catalog = read_table(spark, data_dir, "product_catalog")
    return contests.lead_survival(read_history(spark, data_dir), catalog, our_seller)
