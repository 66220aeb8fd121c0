"""Exactly-once streaming ingestion of offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from offerlens.actions import run_concurrently
from offerlens.functions.dates import utc_date
from offerlens.operators.cleaning import validate_offers
from offerlens.operators.joins import lookup_join
from offerlens.operators.pages import PAGE_KEYS, extract_page_offers
from offerlens.scratch import scratch_table
from offerlens.sources.tables import SCHEMAS
from offerlens.streaming.job import StreamJob, deduplicate_batch
from offerlens.streaming.tables import DatePartitionedTable


class OfferIngest(StreamJob):
    """Cleans a stream of ``raw_offers`` and writes each record exactly once to either ``offers`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        offer_ddl = "raw_id bigint, channel string, product string, offer_date date, seller string, price double"
        raw_ddl = SCHEMAS["raw_offers"]
        landed_date = utc_date(col("landed_at"))
        self.offers = DatePartitionedTable(
            spark,
            f"{self.folder}/offers",
            f"{offer_ddl}, landed_at timestamp",
            landed_date,
        )
        self.quarantine = DatePartitionedTable(
            spark, f"{self.folder}/quarantine", f"{raw_ddl}, reason string", landed_date
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate_batch(
            batch, batch_id, [self.offers, self.quarantine], ["raw_id"], "landed_at"
        )
        _append_accepted_and_rejected(
            validate_offers(deduplicated), batch_id, self.offers, self.quarantine
        )

    def result(self) -> DataFrame:
        return self.offers.read()


class PageOffers(StreamJob):
    """Extracts offers from a stream of ``page_responses``. Unwatched pages and fetch errors go to ``rejected``."""

    def __init__(self, spark: SparkSession, folder: str | None, watch_urls: DataFrame):
        super().__init__(spark, folder)
        self.listed = (
            watch_urls.select(*PAGE_KEYS).distinct().withColumn("is_listed", lit(True))
        )
        fetch_ddl = (
            "response_id bigint, channel string, url string, fetched_at timestamp"
        )
        offer_ddl = "product string, offer_date date, seller string, price_raw string"
        rejection_ddl = "reason string, fetch_error string"
        fetch_date = utc_date(col("fetched_at"))
        self.offers = DatePartitionedTable(
            spark, f"{self.folder}/offers", f"{fetch_ddl}, {offer_ddl}", fetch_date
        )
        self.rejected = DatePartitionedTable(
            spark,
            f"{self.folder}/rejected",
            f"{fetch_ddl}, {rejection_ddl}",
            fetch_date,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Parse pages in their input partitions so that response bodies are never shuffled.
        parsed = scratch_table(extract_page_offers(batch))
        deduplicated = deduplicate_batch(
            parsed,
            batch_id,
            [self.offers, self.rejected],
            ["response_id"],
            "fetched_at",
        )
        fetches = lookup_join(deduplicated, self.listed, PAGE_KEYS, "left")
        reason = when(col("fetch_error").isNotNull(), "fetch_error").when(
            col("is_listed").isNull(), "unlisted"
        )
        validated = fetches.withColumns(
            {"reason": reason, "offer_date": utc_date(col("fetched_at"))}
        )
        _append_accepted_and_rejected(validated, batch_id, self.offers, self.rejected)

    def result(self) -> DataFrame:
        return self.offers.read().drop("fetched_at")


def _append_accepted_and_rejected(
    df: DataFrame,
    batch_id: int,
    accepted: DatePartitionedTable,
    rejected: DatePartitionedTable,
) -> None:
    """Append rows with a null ``reason`` to ``accepted`` and all other rows to ``rejected``."""
    df, is_rejected = scratch_table(df), col("reason").isNotNull()
    run_concurrently(
        df.sparkSession,
        lambda: accepted.append(batch_id, df.filter(~is_rejected)),
        lambda: rejected.append(batch_id, df.filter(is_rejected)),
    )
