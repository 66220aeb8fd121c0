"""Market-wide seller scores, where each seller's score depends on those of its rivals.

Sellers compete per product and date. Product-days with the same seller set are merged into one hub, keyed by a hash
of the set. This keeps the graph far smaller than the offers table and avoids collecting sets or enumerating pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from offerlens.operators.graph import solve_fixed_point
from offerlens.operators.joins import lookup_join
from offerlens.operators.meetings import (
    compute_day_prices_with_aggregates,
    keyed_offers,
)
from offerlens.operators.offers import filter_min_one_cent
from offerlens.scratch import scratch_table

# Maximum residual of each seller's equation. Gives scores and price levels about six digits of accuracy.
_TOLERANCE = 1e-7
_HASH_COLUMNS = ("high", "low")
_HUB_KEYS = ("n_sellers", *_HASH_COLUMNS)


def compute_pressure_scores(offers: DataFrame, damping: float) -> DataFrame:
    """Compute PageRank scores where, per product-day, each seller above the lowest price votes for the cheapest."""
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}.")
    price, min_price = col("price"), col("lowest")
    prices = compute_day_prices_with_aggregates(
        keyed_offers(offers),
        {"lowest": F.min(price)},
        _seller_set_fingerprint(price == min_price),
    )
    by_hub = prices.groupBy(
        col("seller").alias("node"), struct(*_HUB_KEYS).alias("hub")
    )
    votes = scratch_table(by_hub.agg(count_if(price > min_price).alias("n_votes")))
    vote_totals = votes.groupBy("node").agg(F.sum("n_votes").alias("all_votes"))
    is_voter = col("n_votes") > 0
    edges = scratch_table(
        lookup_join(votes, vote_totals, ["node"]).select(
            "node",
            "hub",
            when(is_voter, col("n_votes") / col("all_votes"))
            .otherwise(0)
            .alias("gives"),
            when(~is_voter, damping / col("hub.n_sellers")).otherwise(0).alias("takes"),
        )
    )
    # The uniform teleportation term only scales the solution, so its value is arbitrary.
    nodes = edges.select("node").distinct().withColumn("constant", lit(1.0))
    scores = solve_fixed_point(nodes, edges, _TOLERANCE)
    total = scores.agg(F.sum("value")).scalar()
    return scores.select(
        col("node").alias("seller"), (col("value") / total).alias("score")
    )


def fit_price_levels(offers: DataFrame, shrinkage: float) -> DataFrame:
    """Fit log daily prices as a product-day fixed effect plus a seller effect that is shrunk towards 0.

    After eliminating the product-day effects, a seller's effect times (1 + ``shrinkage``) equals its mean deviation
    from the mean log price of its product-days, plus the mean effect of the sellers on those product-days.
    """
    if shrinkage <= 0:
        raise ValueError(
            f"Only a positive shrinkage gives a single solution, not {shrinkage}."
        )
    aggregates = _seller_set_fingerprint(lit(True)) | {
        "mean_log_price": avg(log("price"))
    }
    prices = compute_day_prices_with_aggregates(
        keyed_offers(filter_min_one_cent(offers)), aggregates
    ).withColumn("log_price", log("price"))
    seller_hub_stats = scratch_table(
        prices.filter(col("n_sellers") > 1)
        .groupBy(col("seller").alias("node"), struct(*_HUB_KEYS).alias("hub"))
        .agg(
            count("*").alias("n_meetings"),
            F.sum(col("log_price") - col("mean_log_price")).alias("distance"),
        )
    )
    weight = (1 + shrinkage) * col("n_observations")
    sellers = scratch_table(
        seller_hub_stats.groupBy("node")
        .agg(
            F.sum("n_meetings").alias("n_observations"),
            F.sum("distance").alias("distance"),
        )
        .select("node", "n_observations", (col("distance") / weight).alias("constant"))
    )
    edges = scratch_table(
        seller_hub_stats.join(sellers, "node").select(
            "node",
            "hub",
            (1 / col("hub.n_sellers")).alias("gives"),
            (col("n_meetings") / weight).alias("takes"),
        )
    )
    seller_effects = solve_fixed_point(sellers, edges, _TOLERANCE)
    return sellers.join(seller_effects, "node").select(
        col("node").alias("seller"), "n_observations", exp("value").alias("price_level")
    )


def _seller_set_fingerprint(is_member: Column) -> dict[str, Column]:
    """Build aggregates over distinct sellers: the member count and an order-independent 128-bit hash of the members."""
    hash_aggs = {
        name: bit_xor(when(is_member, xxhash64(lit(name), "seller")))
        for name in _HASH_COLUMNS
    }
    return {"n_sellers": count(when(is_member, 1))} | hash_aggs
