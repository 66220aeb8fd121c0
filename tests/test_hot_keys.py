"""Data skew tests: with a third of all rows on one hot key, results stay exact and the key is split across tasks."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from offerlens.operators import groups, joins
from offerlens.operators.ordering import with_row_number
from offerlens.operators.overlap import seller_overlap, pair_sellers_by_subset
from offerlens.operators.ranking import compute_our_product_ranks
from tests.support import US, assert_same_rows, get_physical_plan

N_ROWS = 30_000


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Generate skewed data where key 0 has a third of the rows, and a third of those share one value."""
    rng = np.random.default_rng(4)
    keys = np.where(rng.random(N_ROWS) < 1 / 3, 0, rng.integers(1, 3000, N_ROWS))
    values = np.where(
        rng.random(N_ROWS) < 1 / 3, 19.99, rng.integers(-100, 4000, N_ROWS) / 100
    )
    return pd.DataFrame({"id": rng.permutation(N_ROWS), "key": keys, "value": values})


@pytest.fixture
def rows(spark, table, configure):
    """Load the skewed data into Spark, disabling auto-broadcast and partition coalescing to simulate a large table."""
    configure(
        {
            groups.GROUP_ROWS_SETTING: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    return spark.createDataFrame(pa.Table.from_pandas(table))


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_hot_key_bucket_is_flagged_as_skewed(rows):
    skewed_rows = rows.where(groups.detect_skewed_groups(rows, ["key"]))
    assert_same_rows(
        skewed_rows, rows.where("pmod(hash(key), 32768) = pmod(hash(0L), 32768)")
    )
    assert groups.detect_skewed_groups(rows.where("key > 0"), ["key"]) is None


def test_unique_keys_are_not_skewed_when_mean_bucket_size_is_at_limit(spark, configure):
    configure({groups.GROUP_ROWS_SETTING: "100"})
    assert groups.detect_skewed_groups(spark.range(3_200_000), ["id"]) is None


def test_seller_overlap_on_popular_products_generates_only_qualifying_pairs(spark):
    rng = np.random.default_rng(0)
    assortments = {
        f"{seller_id:04}": set(rng.choice(60, 3, replace=False).astype(str).tolist())
        for seller_id in range(1000)
    }
    listings = [
        (seller, product) for seller in assortments for product in assortments[seller]
    ]
    offers = spark.createDataFrame(listings, "seller string, product string")
    expected = [
        (a, b, 3, 1.0)
        for a in assortments
        for b in assortments
        if a < b and assortments[a] == assortments[b]
    ]
    assert_same_rows(seller_overlap(offers, 3), expected)
    assert pair_sellers_by_subset(offers, 3, 8).count() == len(expected) > 0


def test_rank_within_handles_skew(rows, table):
    ranked = groups.rank_within(
        rows, ["key"], "value", groups.detect_skewed_groups(rows, ["key"])
    )
    values_by_key = table.groupby("key")["value"]
    tie_counts = table.groupby(["key", "value"])["id"].transform("size")
    expected = zip(
        table["id"],
        values_by_key.rank(method="min").astype(int),
        tie_counts,
        values_by_key.transform("size"),
    )
    assert_same_rows(ranked.select("id", "rank", "n_equal", "n_total"), expected)
    assert get_max_partition_fraction(ranked.where("rank > 0")) < 0.2


def test_median_within_handles_skew(rows, table):
    medians = groups.median_within(
        rows, ["key"], "value", groups.detect_skewed_groups(rows, ["key"])
    )
    assert_same_rows(
        medians, table.groupby("key")["value"].agg(["median", "size"]).itertuples()
    )


def test_with_row_number_handles_skew(rows, table):
    ordered = table.sort_values(["value", "id"])
    numbered = with_row_number(rows, ["value", "id"])
    assert_same_rows(numbered.select("row_id", "id"), enumerate(ordered["id"], 1))
    assert get_max_partition_fraction(numbered) < 0.2

    numbered_by_key = with_row_number(
        rows.withColumn("key", nullif("key", lit(0))), ["value", "id"], within=["key"]
    )
    assert_same_rows(
        numbered_by_key.select("row_id", "id"),
        zip(ordered.groupby("key").cumcount() + 1, ordered["id"]),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_splits_hot_key_unlike_plain_join(rows, how):
    min_values = rows.groupBy("key").agg(F.min("value").alias("low"))
    assert (
        get_max_partition_fraction(
            rows.join(min_values, "key", how).where("coalesce(low, 0) <= value")
        )
        > 1 / 3
    )
    assert (
        get_max_partition_fraction(
            joins.lookup_join(rows, min_values, ["key"], how).where(
                "coalesce(low, 0) <= value"
            )
        )
        < 0.2
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1_000_000, True), (1000, False)])
def test_join_side_is_broadcast_only_if_measured_size_is_within_limit(
    rows, configure, limit, is_broadcast
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            joins.BROADCAST_BYTES_SETTING: str(limit),
        }
    )
    joined = rows.join(
        joins.materialize_join_side(
            rows.groupBy("key").agg(lit("text").alias("label"))
        ),
        "key",
    )
    assert joined.count() == N_ROWS
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast


def test_tiled_join_distributes_hot_key_pairs_across_partitions(rows, table):
    left = rows.select("key", "id")
    right = rows.where("id < 60").select("key", col("id").alias("other"))
    pairs = joins.tiled_join(left, right, "key", joins.find_skewed_keys(left, "key"))
    expected_count = len(table.merge(table[table["id"] < 60], on="key"))
    assert pairs.count() == pairs.distinct().count() == expected_count
    assert get_max_partition_fraction(pairs) < 0.3


def test_our_product_ranks_use_skew_join_for_product_with_many_sellers(rows, table):
    offers = rows.select(
        col("key").cast("string").alias("product"),
        lit("2026-01-06").cast("date").alias("offer_date"),
        col("id").cast("string").alias("seller"),
        col("value").alias("price"),
    )
    our_offers = offers.withColumns({"seller": lit(US), "price": lit(19.99)})
    ranks = compute_our_product_ranks(offers.unionByName(our_offers)).select(
        col("product").cast("long"), "our_rank"
    )
    assert_same_rows(
        ranks, ((table["value"] < 19.99).groupby(table["key"]).sum() + 1).items()
    )
    assert "skew=true" in get_physical_plan(ranks)
