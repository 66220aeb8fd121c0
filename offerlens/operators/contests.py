"""Price leadership analysis: lead duration, repricing backtests and price war detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lit,
    product,
    when,
)

from offerlens.defaults import OUR_SELLER
from offerlens.functions.money import cents_below, round_cents
from offerlens.operators.catalog import with_category
from offerlens.operators.groups import first_per_group
from offerlens.operators.offers import (
    PRODUCT_DAY,
    filter_min_one_cent,
    is_ours,
    filter_named_offers,
    date_window,
    product_daily_mean,
)
from offerlens.operators.runs import run_length_encode

# A single drop in the lowest price by more than this fraction is treated as a parsing error, not a price cut.
_MAX_DISCOUNT = 0.5


def compute_lead_status(offers: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Return ``our_price``, the lowest ``rival_price``, ``n_rivals`` and ``leads`` for each of our products and dates.

    We lead if no competitor's daily price is below ours.
    """
    is_our_offer = is_ours(our_seller)
    return (
        product_daily_mean(offers)
        .groupBy(*PRODUCT_DAY)
        .agg(
            F.min(when(is_our_offer, col("price"))).alias("our_price"),
            F.min(when(~is_our_offer, col("price"))).alias("rival_price"),
            count_if(~is_our_offer).alias("n_rivals"),
        )
        .filter(col("our_price").isNotNull())
        .withColumn(
            "leads", coalesce(col("our_price") <= col("rival_price"), lit(True))
        )
    )


def lead_survival(
    offers: DataFrame, catalog: DataFrame, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the fraction of leads lasting longer than ``days_held``, per category.

    Only dates with a competitor and leads with an observed start are included. Ongoing leads are right-censored
    at their last date; a plain mean of durations would understate how long they last.
    """
    contested = compute_lead_status(offers, our_seller).filter(col("n_rivals") > 0)
    lead_runs = run_length_encode(contested, ["product"], "leads").filter(
        col("leads") & col("prev_date").isNotNull()
    )
    days_held = (
        datediff(coalesce("next_date", "last_date"), "offer_date")
        .cast("long")
        .alias("days_held")
    )
    durations = (
        with_category(lead_runs, catalog)
        .groupBy("category", days_held)
        .agg(count("*").alias("n_ended"), count("next_date").alias("n_lost"))
    )
    category_window = Window.partitionBy("category")
    at_risk = durations.withColumn(
        "n_at_risk", F.sum("n_ended").over(category_window.orderBy(desc("days_held")))
    )
    survival = product(1 - col("n_lost") / col("n_at_risk")).over(
        category_window.orderBy("days_held")
    )
    return at_risk.select(
        "category", "days_held", "n_at_risk", "n_lost", survival.alias("survival")
    )


def backtest_repricing(
    offers: DataFrame,
    catalog: DataFrame,
    discount_limits: Sequence[int],
    our_seller: str = OUR_SELLER,
) -> DataFrame:
    """Backtest how often undercutting the cheapest competitor would have led, per category and discount limit.

    On each date with a competitor, the rule uses only the previous such date. It undercuts that date's lowest
    competitor price by one cent if this is a discount within the limit, and otherwise keeps our price.
    Competitors are assumed not to react.
    """
    contested = compute_lead_status(filter_min_one_cent(offers), our_seller).filter(
        col("n_rivals") > 0
    )
    lagged = contested.withColumn(
        "last_rival_price", lag("rival_price").over(date_window("product"))
    )
    cases = with_category(lagged.filter(col("last_rival_price").isNotNull()), catalog)
    target_price = cents_below(col("last_rival_price")) / 100
    actual_price = col("our_price")
    price_floor = round_cents(actual_price * ((100 - col("limit_pct")) / 100))
    price = when(
        (price_floor <= target_price) & (target_price < actual_price), target_price
    ).otherwise(actual_price)
    return (
        cases.withColumn(
            "limit_pct", explode(lit(sorted(set(discount_limits))).cast("array<long>"))
        )
        .groupBy("category", "limit_pct")
        .agg(
            count("*").alias("n_cases"),
            count_if(price < actual_price).alias("n_cuts"),
            count_if("leads").alias("n_leads_actual"),
            count_if(price <= col("rival_price")).alias("n_leads_with_rule"),
            (100 * avg(1 - price / actual_price)).alias("mean_discount_pct"),
        )
    )


def price_wars(
    offers: DataFrame, min_cuts: int, max_gap_days: int, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Find periods in which multiple sellers cut a product's lowest price at least ``min_cuts`` times in total.

    A period ends when the lowest price rises, or when more than ``max_gap_days`` pass without a cut.
    """
    window = date_window("product")
    daily_lows = first_per_group(
        filter_named_offers(filter_min_one_cent(offers)),
        PRODUCT_DAY,
        ["price", "seller"],
    )
    price_changes = daily_lows.withColumn(
        "prev_price", lag("price").over(window)
    ).filter("price != prev_price")
    is_cut = (1 - col("price") / col("prev_price")).between(0, _MAX_DISCOUNT)
    continues_run = lag("is_cut").over(window) & (
        datediff("offer_date", lag("offer_date").over(window)) <= max_gap_days
    )
    return (
        price_changes.withColumn("is_cut", is_cut)
        .withColumn("begins", ~coalesce(continues_run, lit(False)))
        .withColumn(
            "first_date", F.max(when(col("begins"), col("offer_date"))).over(window)
        )
        .filter("is_cut")
        .groupBy("product", "first_date")
        .agg(
            F.max("offer_date").alias("last_date"),
            count("*").alias("n_cuts"),
            count_distinct("seller").alias("n_sellers"),
            bool_or(is_ours(our_seller)).alias("we_took_part"),
            F.max("prev_price").alias("start_price"),
            F.min("price").alias("end_price"),
        )
        .filter((col("n_cuts") >= min_cuts) & (col("n_sellers") > 1))
    )
