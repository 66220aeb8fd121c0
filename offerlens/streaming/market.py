"""Streaming jobs that incrementally maintain market views. All read a stream of ``offer_history``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from offerlens.defaults import OUR_SELLER
from offerlens.functions.money import TOTAL_TYPE
from offerlens.functions.text import hash_name
from offerlens.operators.day_filter import DayFilter
from offerlens.operators.joins import materialize_join_side
from offerlens.operators.market import (
    merge_seller_totals,
    build_market_series,
    compute_seller_totals,
)
from offerlens.operators.offers import (
    LISTING,
    PRODUCT_DAY,
    collect_dates,
    filter_named_offers,
    split_sellers,
)
from offerlens.streaming.job import StreamJob
from offerlens.streaming.tables import DatePartitionedTable, UpsertTable

_OFFER_SCHEMA = (
    "offer_id bigint, product string, offer_date date, seller string, price double"
)
_SELLER_TOTAL_SCHEMA = (
    f"offer_date date, seller string, total {TOTAL_TYPE}, min_price double"
)


class MarketSeries(StreamJob):
    """Maintains the daily market comparison and our overall rank.

    Each batch recomputes the dates it affects from the per-seller ``totals``.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, our_seller: str = OUR_SELLER
    ):
        super().__init__(spark, folder)
        self.our_seller = our_seller
        self.totals = DatePartitionedTable(
            spark, f"{self.folder}/totals", _SELLER_TOTAL_SCHEMA, col("offer_date")
        )
        self.series = UpsertTable(
            spark,
            f"{self.folder}/series",
            "offer_date date, min_market_price double, avg_market_price double, our_price double, our_rank bigint",
            ["offer_date"],
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = self.totals.append(batch_id, compute_seller_totals(batch))
        totals = self.totals.read_dates(
            collect_dates(batch_totals), before=batch_id + 1
        )
        series = build_market_series(merge_seller_totals(totals), self.our_seller)
        self.series.upsert(batch_id, series.filter(col("min_market_price").isNotNull()))

    def result(self) -> DataFrame:
        return self.series.read()


class LatestPrices(StreamJob):
    """Maintains the latest offer for each listing in the ``board`` table.

    Any batch can update any listing, so this is a streaming aggregation: Spark's state store holds one small row
    per listing and emits the rows that a batch has changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.board = UpsertTable(
            spark,
            f"{self.folder}/board",
            "product string, seller string, offer_id bigint, offer_date date, price double, first_date date, "
            "n_offers bigint",
            LISTING,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        listings = filter_named_offers(stream).groupBy(*LISTING)
        return listings.agg(
            F.max(struct("offer_date", "landed_at", "offer_id", "price")).alias(
                "newest"
            ),
            F.min("offer_date").alias("first_date"),
            count("*").alias("n_offers"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.board.has(batch_id):
            # The state store only advances when the batch is evaluated, so run it even though it is already written.
            batch.write.format("noop").mode("append").save()
        self.board.upsert(batch_id, batch.select("*", "newest.*"))

    def result(self) -> DataFrame:
        return self.board.read()


class Undercuts(StreamJob):
    """Tracks competitor offers below our lowest price for the same product and date.

    Either side may arrive first, so all ``offers`` are retained. Each batch evaluates its own competitor offers and
    re-evaluates earlier ones where it lowers our price. The join to our prices uses a short hash of the product
    name instead of the name itself.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, our_seller: str = OUR_SELLER
    ):
        super().__init__(spark, folder)
        self.our_seller = our_seller
        self.offers = DatePartitionedTable(
            spark, f"{self.folder}/offers", _OFFER_SCHEMA, col("offer_date")
        )
        self.undercuts = UpsertTable(
            spark,
            f"{self.folder}/undercuts",
            f"{_OFFER_SCHEMA}, our_price double",
            ["offer_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_named_offers(stream)
            .filter(col("price") > 0)
            .select(*self.offers.columns)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_offers = self.offers.append_unshuffled(batch_id, batch, "product")
        offers = DayFilter(batch_offers).passing(
            self.offers.read_dates(collect_dates(batch_offers), before=batch_id + 1)
        )
        competitor_offers, our_offers = split_sellers(offers, self.our_seller)
        price = col("price")
        is_new = col("batch_id") == batch_id
        our_min_prices = materialize_join_side(
            our_offers.groupBy(*PRODUCT_DAY).agg(
                F.min(price).alias("our_price"),
                F.min(when(~is_new, price)).alias("our_price_before"),
            )
        )
        join_key = hash_name(col("product"))
        joined = (
            competitor_offers.withColumn("key", join_key)
            .drop("product")
            .join(our_min_prices.withColumn("key", join_key), ["key", "offer_date"])
        )
        is_undercut = price < col("our_price")
        was_undercut = ~is_new & (price < col("our_price_before"))
        is_affected = is_new | ~col("our_price").eqNullSafe(col("our_price_before"))
        updates = joined.filter(is_affected & (is_undercut | was_undercut))
        self.undercuts.upsert(batch_id, updates, is_removed=~is_undercut)

    def result(self) -> DataFrame:
        return self.undercuts.read()
