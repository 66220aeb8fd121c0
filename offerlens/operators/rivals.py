"""Competitive metrics for rival sellers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    lead,
    lit,
    when,
)

from offerlens.defaults import MISSING_NAME, OUR_SELLER
from offerlens.functions.dates import week_start
from offerlens.operators.groups import (
    detect_skewed_groups,
    median_from_counts,
    top_n_per_group,
    compute_value_counts,
)
from offerlens.operators.joins import lookup_join
from offerlens.operators.offers import (
    LISTING,
    PRODUCT_DAY,
    filter_min_one_cent,
    is_ours,
    latest_date,
    filter_named_offers,
    compute_our_day_prices,
    date_window,
    product_daily_mean,
)
from offerlens.operators.ranking import rank_sellers_by_product_day
from offerlens.operators.runs import forward_fill


def cheapest_seller_share(offers: DataFrame) -> DataFrame:
    """Compute how often each seller is cheapest across product-days with at least two sellers."""
    is_cheapest = col("rank") == 1
    ranked = rank_sellers_by_product_day(offers, keyed=True).filter(col("n_total") > 1)
    return ranked.groupBy("seller").agg(
        count("*").alias("n_contests"),
        count_if(is_cheapest).alias("n_wins"),
        count_if(is_cheapest & (col("n_equal") == 1)).alias("n_sole_wins"),
        (count_if(is_cheapest) / count("*")).alias("win_rate"),
        avg("rank").alias("mean_rank"),
    )


def build_rival_scorecard(offers: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Compare rivals' daily prices with ours for the same product and date, aggregated by rival and week."""
    keys = ["seller", "week_start"]
    week = week_start(col("offer_date")).alias("week_start")
    priced = filter_min_one_cent(offers)
    rivals = priced.filter(~is_ours(our_seller))
    joined = lookup_join(
        product_daily_mean(rivals),
        compute_our_day_prices(priced, our_seller),
        PRODUCT_DAY,
    )
    ratios = joined.select(
        "seller", week, (col("price") / col("our_price")).alias("ratio")
    )
    ratio_counts = compute_value_counts(
        ratios, keys, "ratio", detect_skewed_groups(rivals.select("seller", week), keys)
    )
    ratio = col("ratio")
    conditions = {"n_cheaper": ratio < 1, "n_equal": ratio == 1, "n_dearer": ratio > 1}
    return ratio_counts.groupBy(*keys).agg(
        *(
            F.sum(when(cond, col("n_equal")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
        median_from_counts("ratio").alias("median_ratio"),
    )


def find_cheapest_rivals(
    offers: DataFrame, n: int, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Return each product's ``n`` cheapest rivals and our price on its latest date with rival offers."""
    rivals = product_daily_mean(offers.filter(~is_ours(our_seller)))
    top_rivals = top_n_per_group(
        rivals, ["product"], [desc("offer_date"), "price", "seller"], n
    )
    return (
        top_rivals.withColumn(
            "last_date", F.max("offer_date").over(Window.partitionBy("product"))
        )
        .filter(col("offer_date") == col("last_date"))
        .join(compute_our_day_prices(offers, our_seller), PRODUCT_DAY, "left")
        .select("product", "place", "offer_date", "seller", "price", "our_price")
    )


def price_cut_responses(
    offers: DataFrame, days: int, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Count our price cuts that each rival faced and those it followed within ``days``, with the mean lag.

    A rival faces a cut if its latest price as of the cut is at most ``days`` old. Each rival price is annotated
    with the date of the next lower price, then forward-filled so it can be equi-joined to the cuts.
    """
    our_prev_price = F.lag("our_price").over(date_window("product"))
    cuts = (
        compute_our_day_prices(offers, our_seller)
        .withColumn("is_cut", col("our_price") < our_prev_price)
        .filter("is_cut")
    )
    window = date_window(*LISTING)
    lower_dates = (
        when(
            lead("price", offset).over(window) < col("price"),
            lead("offer_date", offset).over(window),
        )
        for offset in range(1, days + 1)
    )
    rivals = product_daily_mean(offers.filter(~is_ours(our_seller))).withColumn(
        "lower_date", coalesce(*lower_dates)
    )
    lag = datediff("lower_date", "offer_date")
    lag_within_limit = when(lag <= days, lag)
    rivals_at_cuts = lookup_join(forward_fill(rivals, LISTING, days), cuts, PRODUCT_DAY)
    return rivals_at_cuts.groupBy("seller").agg(
        count("*").alias("n_faced"),
        count(lag_within_limit).alias("n_followed"),
        avg(lag_within_limit).alias("mean_lag_days"),
    )


def find_assortment_gaps(
    offers: DataFrame,
    catalog: DataFrame,
    days: int,
    min_rivals: int,
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Find products offered by at least ``min_rivals`` rivals, but not by us, in the table's last ``days`` days."""
    start_date = date_sub(latest_date(offers), days - 1)
    named_offers = filter_named_offers(offers).filter(col("product") != MISSING_NAME)
    rival_products = (
        named_offers.filter(~is_ours(our_seller) & (col("offer_date") >= start_date))
        .groupBy("product")
        .agg(
            count_distinct("seller").alias("n_rivals"),
            F.min("price").alias("min_price"),
        )
        .filter(col("n_rivals") >= min_rivals)
    )
    our_products = (
        named_offers.filter(is_ours(our_seller))
        .groupBy("product")
        .agg(F.max("offer_date").alias("our_last_date"))
    )
    catalog_products = (
        catalog.select("product").distinct().withColumn("in_catalog", lit(True))
    )
    return (
        rival_products.join(our_products, "product", "left")
        .filter(coalesce(col("our_last_date") < start_date, lit(True)))
        .join(catalog_products, "product", "left")
        .fillna({"in_catalog": False})
    )
