"""Cluster rivals into segments with similar behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lag, lit, log, stddev_pop

from offerlens.defaults import OUR_SELLER
from offerlens.operators.meetings import (
    compute_day_prices_with_aggregates,
    keyed_offers,
)
from offerlens.operators.offers import LISTING, is_ours, date_window
from offerlens.scratch import checkpoint


def build_rival_profiles(
    offers: DataFrame, min_steps: int, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Compute each rival's product count, how often it reprices and how often it is cheapest.

    A step is a pair of consecutive observed dates for a listing. Rivals with fewer than ``min_steps`` are excluded.
    """
    price = col("price")
    prev_price = col("prev_price")
    prices = compute_day_prices_with_aggregates(
        keyed_offers(offers), {"lowest": F.min(price)}
    )
    with_lead_flag = prices.withColumn("leads", price == col("lowest"))
    with_prev_price = with_lead_flag.withColumn(
        "prev_price", lag(price).over(date_window(*LISTING))
    )
    profiles = with_prev_price.groupBy("seller").agg(
        count_if(prev_price.isNotNull() & ~is_ours(our_seller)).alias("n_rival_steps"),
        count_if(prev_price.isNull()).alias("n_products"),
        avg((price != prev_price).cast("double")).alias("change_rate"),
        avg(col("leads").cast("double")).alias("lead_rate"),
    )
    return profiles.filter(col("n_rival_steps") >= max(min_steps, 1)).drop(
        "n_rival_steps"
    )


def segment_rivals(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Add a ``segment`` to the output of ``build_rival_profiles`` using k-means on standardised features.

    The product count is log-scaled. Segments are numbered in ascending order of product count.
    """
    profiles = checkpoint(profiles.orderBy("seller"))
    features = [log("n_products"), col("change_rate"), col("lead_rate")]
    moments = profiles.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return profiles.withColumn("segment", lit(0).cast("long"))
    standardised = (
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev
    )
    vectors = profiles.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(k=n_segments, maxIter=100, tol=1e-3, seed=1).fit(vectors)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(vectors).select(
        *profiles.columns, segment_ids[col("prediction")].cast("long").alias("segment")
    )
