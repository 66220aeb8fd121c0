"""Streaming jobs that monitor fetch attempts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from offerlens.functions.dates import utc_date, utc_hour
from offerlens.operators.pages import PAGE_KEYS
from offerlens.operators.responses import HTTP_OK, is_successful_fetch
from offerlens.operators.search import SEARCH_CHANNEL
from offerlens.streaming.job import StreamJob, deduplicate_batch
from offerlens.streaming.tables import DatePartitionedTable, UpsertTable

RETRY_GAP_MINUTES = 15

_HTTP_THROTTLED = 429
_OUTCOME_TYPES = ["errors", "ok", "throttled", "other"]


def union_fetch_attempts(
    page_responses: DataFrame, search_responses: DataFrame
) -> DataFrame:
    """Union page and search responses into one batch or streaming DataFrame of attempts, without response bodies."""
    common_columns = ["http_status", "fetch_error", "fetched_at"]
    pages = page_responses.select(
        "channel", col("response_id").alias("attempt_id"), *common_columns
    )
    return pages.union(
        search_responses.select(lit(SEARCH_CHANNEL), "search_id", *common_columns)
    )


class FetchHealth(StreamJob):
    """Counts the attempts in a ``union_fetch_attempts`` stream by channel, hour and outcome."""

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.attempts = DatePartitionedTable(
            spark,
            f"{self.folder}/attempts",
            "channel string, attempt_id bigint, fetched_at timestamp, kind string",
            utc_date(col("fetched_at")),
        )
        self.counts = ["n_attempts", *(f"n_{outcome}" for outcome in _OUTCOME_TYPES)]
        schema = ", ".join(
            [
                "channel string, hour_start timestamp",
                *(f"{name} bigint" for name in self.counts),
            ]
        )
        self.hours = UpsertTable(
            spark, f"{self.folder}/hours", schema, ["channel", "hour_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        outcome = (
            when(col("fetch_error").isNotNull(), "errors")
            .when(col("http_status") == HTTP_OK, "ok")
            .when(col("http_status") == _HTTP_THROTTLED, "throttled")
            .otherwise("other")
        )
        return stream.withColumn("kind", outcome).select(*self.attempts.columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate_batch(
            batch, batch_id, [self.attempts], ["channel", "attempt_id"], "fetched_at"
        )
        increments = self.attempts.append(batch_id, deduplicated).select(
            "channel",
            utc_hour(col("fetched_at")).alias("hour_start"),
            lit(1).alias("n_attempts"),
            *(
                (col("kind") == outcome).cast("int").alias(f"n_{outcome}")
                for outcome in _OUTCOME_TYPES
            ),
        )
        by_hour = increments.unionByName(
            self.hours.read(before=batch_id, like=increments)
        ).groupBy(*self.hours.keys)
        self.hours.upsert(
            batch_id, by_hour.agg(*(F.sum(name).alias(name) for name in self.counts))
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class RetrySessions(StreamJob):
    """Sessionizes a stream of ``page_responses`` per page, grouping attempts at most ``gap_minutes`` apart.

    Sessions are stored as intervals and merged with those from each batch, so a late-arriving attempt can bridge two
    sessions. Each batch is pre-aggregated by page and gap-sized time bucket, which bounds the rows per page by the
    time span rather than the number of fetches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        gap_minutes: int = RETRY_GAP_MINUTES,
    ):
        super().__init__(spark, folder)
        self.gap = timedelta(minutes=gap_minutes)
        self.attempts = DatePartitionedTable(
            spark,
            f"{self.folder}/attempts",
            "response_id bigint, channel string, url string, fetched_at timestamp, is_good boolean",
            utc_date(col("fetched_at")),
        )
        self.sessions = UpsertTable(
            spark,
            f"{self.folder}/sessions",
            "channel string, url string, started_at timestamp, n_attempts bigint, n_failures bigint, "
            "last struct<fetched_at: timestamp, response_id: bigint, is_good: boolean>",
            [*PAGE_KEYS, "started_at"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("is_good", is_successful_fetch()).select(
            *self.attempts.columns
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate_batch(
            batch, batch_id, [self.attempts], ["response_id"], "fetched_at"
        )
        new_attempts = self.attempts.append(batch_id, deduplicated)
        time_bucket = floor(
            unix_micros("fetched_at") / (self.gap // timedelta(microseconds=1))
        ).alias("stretch")
        new_intervals = new_attempts.groupBy(*PAGE_KEYS, time_bucket).agg(
            F.min("fetched_at").alias("started_at"),
            count("*").alias("n_attempts"),
            count_if(~col("is_good")).alias("n_failures"),
            F.max(struct("fetched_at", "response_id", "is_good")).alias("last"),
        )
        min_micros = new_attempts.agg(F.min(unix_micros("fetched_at"))).first()[0]
        is_merge_candidate = (
            col("last.fetched_at")
            >= timestamp_micros(lit(min_micros).cast("long")) - self.gap
        )
        stored_sessions = self.sessions.read(
            before=batch_id, where=is_merge_candidate, like=new_attempts
        )
        merged = self._merge(new_intervals.drop("stretch").unionByName(stored_sessions))
        self.sessions.upsert(
            batch_id, merged, is_removed=col("started_at") > col("session_start")
        )

    def result(self) -> DataFrame:
        sessions_with_failures = self.sessions.read().filter(col("n_failures") > 0)
        return sessions_with_failures.selectExpr(
            *PAGE_KEYS,
            "started_at",
            "last.fetched_at as ended_at",
            "n_attempts",
            "n_failures",
            "last.is_good as recovered",
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Return one row per page and interval start, with its merged session's ``session_start`` and aggregates."""
        page_window = Window.partitionBy(*PAGE_KEYS).orderBy("started_at")
        previous_end = F.max("last.fetched_at").over(
            page_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = coalesce(
            col("started_at") > previous_end + self.gap, lit(True)
        )
        session_window = Window.partitionBy(*PAGE_KEYS, "session_start")
        return (
            intervals.withColumn("begins", is_new_session)
            .withColumn(
                "session_start",
                F.max(when(col("begins"), col("started_at"))).over(page_window),
            )
            .withColumn(
                "is_repeat",
                col("started_at").eqNullSafe(lag("started_at").over(page_window)),
            )
            .withColumns(
                {
                    "n_attempts": F.sum("n_attempts").over(session_window),
                    "n_failures": F.sum("n_failures").over(session_window),
                    "last": F.max("last").over(session_window),
                }
            )
            .filter(~col("is_repeat"))
        )
