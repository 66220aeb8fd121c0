"""Price ranks and rank changes. Rank 1 is the cheapest; ties share a rank and leave gaps (1, 1, 3)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    lag,
    lead,
    lit,
    when,
)

from offerlens.defaults import OUR_SELLER
from offerlens.functions.dates import is_in_dates, week_start
from offerlens.functions.money import exact_mean
from offerlens.operators.catalog import with_category
from offerlens.operators.groups import (
    Shares,
    Transform,
    aggregate_within,
    detect_skewed_groups,
    rank_within,
    unchanged,
)
from offerlens.operators.joins import (
    broadcast_if_small,
    lookup_join,
    can_broadcast,
    estimate_row_bytes,
)
from offerlens.operators.meetings import transform_day_prices
from offerlens.operators.offers import (
    LISTING,
    LISTING_DAY,
    PRODUCT_DAY,
    is_ours,
    filter_named_offers,
    select_our_prices,
    date_window,
    product_daily_mean,
)
from offerlens.operators.runs import forward_fill, last_dates, run_length_encode
from offerlens.scratch import scratch_table

# A date is hot if the size of its lookup keys is at least this fraction of the largest date's.
_HOT_DATE_SHARE = 0.25


def rank_from_cheaper_count(is_cheaper: Column) -> Column:
    """Return an aggregate that computes rank as the ``is_cheaper`` row count plus one. Expects one row per seller."""
    return count_if(is_cheaper) + 1


def rank_sellers_by_product_day(offers: DataFrame, keyed: bool = False) -> DataFrame:
    """Rank sellers by daily price per product and date, adding the ``rank_within`` columns.

    With ``keyed``, ``product`` is hashed with ``hash_name``, which saves memory when product names are not needed.
    """
    return transform_day_prices(
        offers,
        PRODUCT_DAY,
        lambda prices: rank_within(prices, PRODUCT_DAY, "price", crowded=None),
        lambda prices: rank_within(prices, PRODUCT_DAY, "price", crowded=lit(True)),
        keyed,
    )


def compute_seller_daily_mean(offers: DataFrame) -> DataFrame:
    """Compute each seller's offer count and mean price per date, across all products."""
    by_seller = offers.filter(col("seller").isNotNull()).groupBy("offer_date", "seller")
    return by_seller.agg(
        count("price").alias("n_offers"), exact_mean(col("price")).alias("price")
    )


def rank_sellers_by_day(offers: DataFrame) -> DataFrame:
    """Rank ``compute_seller_daily_mean`` output by price per date, adding the ``rank_within`` columns."""
    means = scratch_table(compute_seller_daily_mean(offers))
    return rank_within(
        means, ["offer_date"], "price", detect_skewed_groups(means, ["offer_date"])
    )


def compute_our_product_ranks(
    offers: DataFrame, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compute ``our_rank`` and ``n_sellers`` for each product and date on which we have a price."""

    def compute_our_ranks(prices: DataFrame) -> DataFrame:
        return rank_our_price(prices, select_our_prices(prices, our_seller))

    return transform_day_prices(
        offers, PRODUCT_DAY, compute_our_ranks, compute_our_ranks
    )


def rank_our_price(day_prices: DataFrame, our_prices: DataFrame) -> DataFrame:
    """Rank ``our_price`` among all daily prices, including ours, for each product and date.

    Ranking a single seller needs no sort: join each daily price to ours and count the cheaper ones. Including our own
    row allows an inner join, whose skewed keys Spark can split.
    """
    by_product_day = lookup_join(day_prices, our_prices, PRODUCT_DAY).groupBy(
        *PRODUCT_DAY
    )
    return by_product_day.agg(
        rank_from_cheaper_count(col("price") < col("our_price")).alias("our_rank"),
        count("*").alias("n_sellers"),
    )


def get_last_two_ranks(
    ranks: DataFrame, keys: Sequence[str] = ("product",), rank_column: str = "our_rank"
) -> DataFrame:
    """Return each key's rank on its last two dates, however far apart. ``prev_rank`` is null if there is only one."""
    window = date_window(*keys)
    transitions = ranks.select(
        *keys,
        lag("offer_date").over(window).alias("prev_date"),
        lag(rank_column).over(window).alias("prev_rank"),
        col("offer_date").alias("curr_date"),
        col(rank_column).alias("curr_rank"),
        lead("offer_date").over(window).isNull().alias("is_last"),
    )
    return transitions.filter("is_last").drop("is_last")


def rank_changed() -> Column:
    """Return whether the two ranks in a ``get_last_two_ranks`` row differ."""
    return col("prev_rank") != col("curr_rank")


def get_latest_day_prices(offers: DataFrame, watched_offers: DataFrame) -> DataFrame:
    """Return all sellers' daily prices for the product and last two dates of each listing in ``watched_offers``.

    This is sufficient for current rank changes and avoids averaging and ranking the rest of the history.
    """
    lookup_keys = scratch_table(
        last_dates(filter_named_offers(watched_offers), LISTING, 2).select(*PRODUCT_DAY)
    )
    return scratch_table(
        get_day_prices_for_keys(offers, lookup_keys, store=scratch_table)
    )


def get_day_prices_for_keys(
    offers: DataFrame, lookup_keys: DataFrame, store: Transform = unchanged
) -> DataFrame:
    """Return all sellers' daily prices for the product-days in ``lookup_keys``. No other dates are read.

    When the keys are too large to broadcast, most fall on a few hot dates where nearly all offers are needed.
    Hot dates are averaged before the join. Cold dates are first filtered by a semi-join on the few remaining keys.
    The filtered offers are counted before averaging, so materializing them with ``store`` saves a scan of those dates.
    """
    key_bytes = dict(
        lookup_keys.groupBy("offer_date")
        .agg(F.sum(estimate_row_bytes(lookup_keys)))
        .collect()
    )
    can_broadcast_all = can_broadcast(offers.sparkSession, sum(key_bytes.values()))
    hot_threshold = _HOT_DATE_SHARE * max(key_bytes.values(), default=0)
    cold_dates = sorted(
        day
        for day, n_bytes in key_bytes.items()
        if can_broadcast_all or n_bytes < hot_threshold
    )
    is_cold, is_hot = (
        is_in_dates(col("offer_date"), days)
        for days in (cold_dates, sorted(key_bytes.keys() - cold_dates))
    )
    cold_keys = broadcast_if_small(
        lookup_keys.filter(is_cold), sum(map(key_bytes.get, cold_dates))
    )
    cold_offers = offers.filter(is_cold).join(cold_keys, PRODUCT_DAY, "left_semi")
    cold_prices = product_daily_mean(
        store(filter_named_offers(cold_offers).select(*LISTING_DAY, "price"))
    )
    if can_broadcast_all:
        return cold_prices
    # Spark would push a semi-join below the aggregation, so use an inner join on distinct keys.
    hot_prices = lookup_join(
        product_daily_mean(offers.filter(is_hot)),
        lookup_keys.filter(is_hot).distinct(),
        PRODUCT_DAY,
    )
    return cold_prices.unionByName(hot_prices)


def rank_changes(offers: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Return the products for which our rank changed between the last two dates on which we offered them."""
    prices = get_latest_day_prices(offers, offers.filter(is_ours(our_seller)))
    return get_last_two_ranks(
        rank_our_price(prices, select_our_prices(prices, our_seller))
    ).filter(rank_changed())


def rank_change_history(ranks: DataFrame) -> DataFrame:
    """Return every change in ``compute_our_product_ranks`` output, with the old rank's duration in calendar days."""
    prev_run_start = lag("offer_date").over(date_window("product"))
    changes = run_length_encode(ranks, ["product"], "our_rank").select(
        "product",
        "prev_date",
        col("prev_value").alias("prev_rank"),
        col("offer_date").alias("curr_date"),
        col("our_rank").alias("curr_rank"),
        datediff("offer_date", prev_run_start).cast("long").alias("days_held"),
    )
    return changes.filter(col("prev_date").isNotNull())


def confirmed_rank_changes(ranks: DataFrame, min_observations: int) -> DataFrame:
    """Return changes between confirmed ranks in ``compute_our_product_ranks`` output.

    A rank is confirmed once it holds for ``min_observations`` consecutive observed dates.
    """
    window = date_window("product")
    materialized = scratch_table(ranks.select(*PRODUCT_DAY, "our_rank"))
    partitioned = Shares(materialized, ["product"]).deal(materialized)
    with_confirmed_date = partitioned.withColumn(
        "confirmed_date", lead("offer_date", min_observations - 1).over(window)
    )
    confirmed = run_length_encode(with_confirmed_date, ["product"], "our_rank").filter(
        col("n_dates") >= min_observations
    )
    return confirmed.select(
        "product",
        "confirmed_date",
        col("offer_date").alias("since_date"),
        lag("our_rank").over(window).alias("old_rank"),
        col("our_rank").alias("new_rank"),
    ).filter(col("old_rank") != col("new_rank"))


def rank_change_causes(offers: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Attribute each current rank change to competitors, with a ``cause`` for each.

    ``effect`` is 1 if the competitor started undercutting us and -1 if it stopped.
    """
    prices = get_latest_day_prices(offers, offers.filter(is_ours(our_seller)))
    window = date_window("product")
    adjacent_price = coalesce(
        lag("our_price").over(window), lead("our_price").over(window)
    )
    our_prices = select_our_prices(prices, our_seller).withColumns(
        {
            "we_moved": col("our_price") != adjacent_price,
            "is_later": lead("offer_date").over(window).isNull(),
        }
    )
    is_later = col("is_later")
    is_cheaper = col("price") < col("our_price")
    rank_effects = scratch_table(
        lookup_join(prices, our_prices.filter(col("we_moved").isNotNull()), PRODUCT_DAY)
        .groupBy(*LISTING, "we_moved")
        .agg(
            (count_if(is_cheaper & is_later) - count_if(is_cheaper & ~is_later)).alias(
                "effect"
            ),
            F.max(when(~is_later, col("price"))).alias("prev_price"),
            F.max(when(is_later, col("price"))).alias("curr_price"),
        )
        .filter(col("effect") != 0)
    )
    changed_products = (
        rank_effects.groupBy("product")
        .agg(F.sum("effect").alias("change"))
        .filter(col("change") != 0)
    )
    cause = (
        when(col("prev_price").isNull(), "entered")
        .when(col("curr_price").isNull(), "left")
        .when(~col("we_moved"), "rival_moved")
        .when(col("prev_price") == col("curr_price"), "we_moved")
        .otherwise("both_moved")
    )
    return lookup_join(rank_effects, changed_products, ["product"], "left_semi").select(
        *LISTING, "effect", cause.alias("cause")
    )


def carried_forward_ranks(
    offers: DataFrame, days: int, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compute our rank with competitor prices forward-filled for up to ``days`` days, and ``plain_rank`` without."""
    is_cheaper = col("price") < col("our_price")
    is_filled = col("age") > 0
    is_our_offer = is_ours(our_seller) & ~is_filled
    our_aggregates = {
        "our_price": F.max(when(is_our_offer, col("price"))),
        "is_offered": F.max(is_our_offer),
    }

    def aggregate_ranks(with_our_price: DataFrame) -> DataFrame:
        return with_our_price.groupBy(*PRODUCT_DAY).agg(
            count_if(~is_ours(our_seller)).alias("n_rivals"),
            count_if(is_filled).alias("n_carried"),
            rank_from_cheaper_count(is_cheaper).alias("our_rank"),
            rank_from_cheaper_count(is_cheaper & ~is_filled).alias("plain_rank"),
        )

    def rank_unskewed(prices: DataFrame) -> DataFrame:
        filled = forward_fill(prices.dropna(subset="offer_date"), LISTING, days)
        return aggregate_ranks(
            aggregate_within(filled, PRODUCT_DAY, our_aggregates, None).filter(
                "is_offered"
            )
        )

    def rank_skewed(prices: DataFrame) -> DataFrame:
        filled = forward_fill(Shares(prices, LISTING).deal(prices), LISTING, days)
        return aggregate_ranks(
            lookup_join(filled, select_our_prices(prices, our_seller), PRODUCT_DAY)
        )

    return transform_day_prices(offers, ["product"], rank_unskewed, rank_skewed)


def rollup_by_category_week(ranks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up ``compute_our_product_ranks`` output by category and week, with category subtotals and a grand total."""
    product_weeks = ranks.groupBy(
        "product", week_start(col("offer_date")).alias("week_start")
    ).agg(
        count("*").alias("cases"),
        count_if(col("our_rank") == 1).alias("cheapest"),
        F.sum("our_rank").alias("rank_sum"),
    )
    grain = when(grouping("category") == 1, "total").when(
        grouping("week_start") == 1, "category"
    )
    return (
        with_category(product_weeks, catalog)
        .rollup("category", "week_start")
        .agg(
            grain.otherwise("week").alias("grain"),
            F.sum("cases").alias("n_cases"),
            count_distinct("product").alias("n_products"),
            F.sum("cheapest").alias("n_cheapest"),
            (F.sum("rank_sum") / F.sum("cases")).alias("mean_rank"),
        )
        .select(
            "grain",
            "category",
            "week_start",
            "n_cases",
            "n_products",
            "n_cheapest",
            "mean_rank",
        )
    )
