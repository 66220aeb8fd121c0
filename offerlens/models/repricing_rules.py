"""Infer each rival's repricing rule.

Three rules are fitted to every rival, and the first that meets the support and confidence thresholds is selected:

* ``follows``: it copies a ``leader``'s price ``lag_days`` later and adds ``price_offset``.
* ``weekly_discount``: it takes ``discount_pct`` off on certain ``weekdays``.
* ``promotions``: it takes ``discount_pct`` off for ``promotion_days``, every ``period_days`` if periodic.

``support`` counts the events matching a rule and ``confidence`` is the share of observations it explains. A rival
that fits none is ``steady`` if it rarely reprices, otherwise ``irregular``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    dayname,
    explode,
    lead,
    lit,
    mode,
    rint,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from offerlens.defaults import OUR_SELLER
from offerlens.operators.groups import first_per_group
from offerlens.operators.joins import lookup_join
from offerlens.operators.offers import (
    LISTING,
    PRODUCT_DAY,
    filter_min_one_cent,
    is_ours,
    date_window,
    day_range_window,
    product_daily_mean,
)
from offerlens.operators.runs import run_length_encode
from offerlens.operators.tables import union_by_name
from offerlens.scratch import scratch_table

RULES = FOLLOWS, WEEKLY_DISCOUNT, PROMOTIONS = [
    "follows",
    "weekly_discount",
    "promotions",
]

# An accepted rule must match at least this many events and explain this share of the observations.
_MIN_SUPPORT = 3
_MIN_CONFIDENCE = 0.5
# A price drop counts as a discount if its relative depth is in this range and it ends within this many days.
_DISCOUNT_DEPTHS = (0.03, 0.6)
_DISCOUNT_DAYS = 7
# A price change beyond this factor, in either direction, is treated as a parsing error.
_MAX_PRICE_MOVE = 2
# A steady rival changes its price on at most this share of the days.
_STEADY_RATE = 0.15


def discover_rules(
    offers: DataFrame, max_lag: int, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Return one row per rival with its ``rule`` and the rule's parameters, ``support`` and ``confidence``."""
    daily_prices = product_daily_mean(filter_min_one_cent(offers)).withColumn(
        "cents", rint(col("price") * 100)
    )
    periods = run_length_encode(daily_prices.drop("price"), LISTING, "cents")
    periods = scratch_table(
        periods.withColumn("next_value", lead("cents").over(date_window(*LISTING)))
    )

    fitted = union_by_name(
        _detect_price_following(periods, max_lag),
        _detect_weekly_discounts(periods),
        _detect_promotions(periods),
    )
    accepted = fitted.filter(
        (col("support") >= _MIN_SUPPORT) & (col("confidence") >= _MIN_CONFIDENCE)
    )
    best = first_per_group(
        accepted, ["seller"], [array_position(lit(RULES), col("rule"))]
    )
    n_steps = F.sum("n_dates") - count_if(col("prev_value").isNull())
    rivals = (
        periods.filter(~is_ours(our_seller))
        .groupBy("seller")
        .agg(try_divide(count("prev_value"), n_steps).alias("change_rate"))
    )
    fallback_rule = when(col("change_rate") > _STEADY_RATE, "irregular").otherwise(
        "steady"
    )
    param_cols = [
        "leader",
        "lag_days",
        "price_offset",
        "weekdays",
        "promotion_days",
        "period_days",
        "discount_pct",
    ]
    return rivals.join(best, "seller", "left").select(
        "seller",
        coalesce("rule", fallback_rule).alias("rule"),
        *param_cols,
        "change_rate",
        "support",
        "confidence"
    )


def _detect_price_following(periods: DataFrame, max_lag: int) -> DataFrame:
    """Find each seller's most frequent leader, lag and offset, and validate them against its full price history.

    A follower with a fixed offset changes its price by the same amount as the leader. Each change is therefore
    attributed to the seller who made it first for that product, using an equi-join instead of comparing all seller
    pairs. Same-day ties go to the seller with the most price changes overall.
    """
    cents = col("cents")
    prev_cents = col("prev_value")
    changes = periods.filter(
        (cents / prev_cents).between(1 / _MAX_PRICE_MOVE, _MAX_PRICE_MOVE)
    )
    changes = changes.select(
        *PRODUCT_DAY, "seller", "cents", (cents - prev_cents).alias("step")
    )
    leader_changes = (
        lookup_join(changes, changes.groupBy("seller").count(), ["seller"])
        .groupBy(*PRODUCT_DAY, "step")
        .agg(
            F.min(struct("offer_date", -col("count"), "seller", "cents")).alias(
                "origin"
            )
        )
        .withColumn(
            "origin",
            F.min("origin").over(
                day_range_window("product", "step").rangeBetween(-max_lag, -1)
            ),
        )
    )
    matched_changes = lookup_join(
        changes, leader_changes, [*PRODUCT_DAY, "step"]
    ).select(
        "seller",
        col("origin.seller").alias("leader"),
        datediff("offer_date", "origin.offer_date").cast("long").alias("lag_days"),
        (cents - col("origin.cents")).alias("offset"),
    )
    candidate_rules = _get_mode_per_seller(
        matched_changes.filter("leader != seller"), ["leader", "lag_days", "offset"]
    )

    daily_prices = periods.select(*LISTING, _explode_dates().alias("day"), "cents")
    leader_day = date_sub("day", col("lag_days").cast("int"))
    return (
        lookup_join(
            daily_prices,
            candidate_rules.filter(col("support") >= _MIN_SUPPORT),
            ["seller"],
        )
        .withColumn("leader_day", leader_day)
        .join(
            daily_prices.toDF("product", "leader", "leader_day", "leader_cents"),
            ["product", "leader", "leader_day"],
        )
        .groupBy(
            "seller",
            "leader",
            "lag_days",
            (col("offset") / 100).alias("price_offset"),
            "support",
        )
        .agg(
            avg((cents == col("leader_cents") + col("offset")).cast("double")).alias(
                "confidence"
            )
        )
        .withColumn("rule", lit(FOLLOWS))
    )


def _detect_weekly_discounts(periods: DataFrame) -> DataFrame:
    """Find the weekdays on which most of a seller's prices are discounted."""
    daily_discounts = periods.select(
        "seller", _discount_depth().alias("discount"), _explode_dates().alias("day")
    )
    weekday = struct(
        F.weekday("day").alias("number"), dayname("day").alias("name")
    ).alias("weekday")
    weekday_stats = daily_discounts.groupBy("seller", weekday).agg(
        count("*").alias("n_days"),
        count("discount").alias("n_discounts"),
        F.sum("discount").alias("discounts"),
    )
    n_discounts = F.sum("n_discounts")
    return (
        weekday_stats.filter(col("n_discounts") > _MIN_CONFIDENCE * col("n_days"))
        .groupBy("seller")
        .agg(
            lit(WEEKLY_DISCOUNT).alias("rule"),
            array_join(sort_array(collect_list("weekday"))["name"], ",").alias(
                "weekdays"
            ),
            F.round(100 * F.sum("discounts") / n_discounts, 1).alias("discount_pct"),
            F.max("n_discounts").alias("support"),
            (n_discounts / F.sum("n_days")).alias("confidence"),
        )
    )


def _detect_promotions(periods: DataFrame) -> DataFrame:
    """Find discounts that revert to the exact previous price, scored by their share of a seller's price changes."""
    promotions = periods.filter(
        _discount_depth().isNotNull() & (col("next_value") == col("prev_value"))
    ).select(
        "seller",
        _discount_depth().alias("discount"),
        datediff("next_date", "offer_date").cast("long").alias("length"),
        datediff(lead("offer_date").over(date_window(*LISTING)), "offer_date")
        .cast("long")
        .alias("period_days"),
    )
    cycles = _get_mode_per_seller(promotions.dropna(), ["period_days"])
    regular_cycles = cycles.filter(
        (col("support") >= _MIN_SUPPORT) & (col("share") >= _MIN_CONFIDENCE)
    )
    change_counts = periods.groupBy("seller").agg(
        count("prev_value").alias("n_changes")
    )
    return (
        promotions.groupBy("seller")
        .agg(
            lit(PROMOTIONS).alias("rule"),
            mode("length", deterministic=True).alias("promotion_days"),
            F.round(100 * avg("discount"), 1).alias("discount_pct"),
            count("*").alias("support"),
        )
        .join(change_counts, "seller")
        .withColumn("confidence", 2 * col("support") / col("n_changes"))
        .join(regular_cycles.select("seller", "period_days"), "seller", "left")
    )


def _explode_dates() -> Column:
    return explode(sequence("offer_date", "last_date"))


def _discount_depth() -> Column:
    """Return the relative discount for a short period between two higher-priced ones, otherwise null."""
    depth = 1 - col("cents") / col("prev_value")
    is_temporary = (col("next_value") > col("cents")) & (
        datediff("next_date", "offer_date") <= _DISCOUNT_DAYS
    )
    return when(is_temporary & depth.between(*_DISCOUNT_DEPTHS), depth)


def _get_mode_per_seller(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each seller's most frequent combination of ``columns``, with its count (``support``) and ``share``."""
    counts = df.groupBy("seller", *columns).agg(count("*").alias("support"))
    modes = counts.groupBy("seller").agg(
        F.max(struct("support", *columns)).alias("winner"),
        (F.max("support") / F.sum("support")).alias("share"),
    )
    return modes.select("seller", "winner.*", "share")
