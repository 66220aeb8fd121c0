"""Streaming jobs that maintain rank changes and their alerts. Both read a stream of ``offer_history``."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, lit, octet_length, stack

from offerlens.defaults import OUR_SELLER
from offerlens.functions.money import (
    TOTAL_TYPE,
    sum_totals,
    mean_from_total,
    price_to_total,
)
from offerlens.functions.text import hash_name
from offerlens.operators.alerts import (
    SUBJECT,
    build_alert_messages,
    format_rank_change,
    get_subscriptions,
)
from offerlens.operators.day_filter import DayFilter, product_slot
from offerlens.operators.groups import Shares, rank_within, first_per_group
from offerlens.operators.joins import lookup_join
from offerlens.operators.offers import (
    LISTING,
    PRODUCT_DAY,
    collect_dates,
    filter_named_offers,
)
from offerlens.operators.ranking import get_last_two_ranks, rank_changed
from offerlens.operators.runs import last_dates
from offerlens.scratch import scratch_table
from offerlens.streaming.job import StreamJob
from offerlens.streaming.tables import AppendTable, DatePartitionedTable, UpsertTable

_LISTING_DAY = [*PRODUCT_DAY, "seller"]
_TOTALS_SCHEMA = f"product string, offer_date date, seller string, total {TOTAL_TYPE}"
_RANKS_SCHEMA = (
    "product string, prev_date date, prev_rank bigint, curr_date date, curr_rank bigint"
)
_MESSAGE_SCHEMA = (
    "setting_id bigint, sender string, recipients array<string>, to_header string, subject string, n_changes bigint, "
    "body string"
)


class RankWatch(StreamJob):
    """Tracks the rank of each ``seller`` in ``watched`` on the last two dates on which it offered a product.

    Each batch appends its price totals to ``totals``. A rank is recomputed only where the batch has offers for one
    of these two dates, using that date's totals, so a late offer can update or retract a change. Only these totals
    are shuffled with their full names, once, and each ranking task emits only the ranks of watched sellers. The
    dates are looked up by short keys, and all other rows are filtered out at read time.
    """

    def __init__(self, spark: SparkSession, folder: str | None, watched: DataFrame):
        super().__init__(spark, folder)
        self.watched = watched.select("seller")
        self.totals = DatePartitionedTable(
            spark, f"{self.folder}/totals", _TOTALS_SCHEMA, col("offer_date")
        )
        self.ranks = UpsertTable(
            spark, f"{self.folder}/ranks", f"seller string, {_RANKS_SCHEMA}", LISTING
        )

    @abstractmethod
    def announce(self, rank_changes: DataFrame, batch_id: int) -> None:
        """Write notifications for the rank changes that a batch has added or updated."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = filter_named_offers(batch).withColumn(
            "total", price_to_total(col("price"))
        )
        batch_totals = self.totals.append_unshuffled(batch_id, totals, "product")
        batch_filter = DayFilter(batch_totals)
        stored_ranks = scratch_table(
            self.ranks.read(before=batch_id, where=batch_filter.has_product())
        )
        unpivot_expr = stack(
            lit(2), "prev_date", "prev_rank", "curr_date", "curr_rank"
        ).alias("offer_date", "rank")
        prior_ranks = stored_ranks.select(*LISTING, unpivot_expr).dropna()
        stale_days = scratch_table(
            batch_filter.passing(
                self._last_two_dates(batch_totals, prior_ranks), col("slot")
            )
        )
        ranks = self._rank(stale_days, batch_id).unionByName(
            batch_filter.held_back(prior_ranks)
        )
        current_ranks = self.ranks.upsert(
            batch_id, get_last_two_ranks(ranks, LISTING, "rank")
        )
        self.announce(
            current_ranks.filter(rank_changed()).join(
                stored_ranks, stored_ranks.columns, "left_anti"
            ),
            batch_id,
        )

    def changes(self) -> DataFrame:
        """Return the current rank changes of all watched sellers."""
        return self.ranks.read().filter(rank_changed())

    def _last_two_dates(self, batch_totals: DataFrame, earlier: DataFrame) -> DataFrame:
        """Return the last two dates of each watched ``listing``, with the ``slot`` of its product."""
        batch_days = batch_totals.join(self.watched, "seller", "left_semi").select(
            *_LISTING_DAY
        )
        days = batch_days.unionByName(earlier.select(*_LISTING_DAY))
        keys = {"slot": product_slot(), "listing": _listing_key()}
        return last_dates(days.withColumns(keys), list(keys), 2)

    def _totals_for(self, days: DataFrame, batch_id: int) -> DataFrame:
        """Return the totals for the given products and dates, cheap to scan twice (for counting and for ranking).

        Most listings need the latest two dates, which are read directly from their partitions. An older date is needed
        only for the listings that ended on it, so these few totals are filtered once and materialized.
        """
        day_filter = DayFilter(days, col("slot"))
        dates = collect_dates(days)
        latest_totals = day_filter.passing(
            self.totals.read_dates(dates[-2:], before=batch_id + 1)
        )
        if len(dates) <= 2:
            return latest_totals
        older_totals = day_filter.passing(
            self.totals.read_dates(dates[:-2], before=batch_id + 1)
        )
        return latest_totals.unionByName(scratch_table(older_totals))

    def _rank(self, days: DataFrame, batch_id: int) -> DataFrame:
        totals = self._totals_for(days, batch_id)
        shares = Shares(totals, PRODUCT_DAY)
        ranks = shares.work(
            totals,
            lambda df: rank_within(_compute_day_prices(df), PRODUCT_DAY, "price", None),
            lambda df: rank_within(
                scratch_table(_compute_day_prices(df)),
                PRODUCT_DAY,
                "price",
                shares.crowded,
            ),
        )
        watched_ranks = ranks.join(self.watched, "seller", "left_semi")
        requested_ranks = watched_ranks.withColumn("listing", _listing_key()).join(
            days, ["listing", "offer_date"]
        )
        return requested_ranks.select(*_LISTING_DAY, "rank")


class RankChangeMonitor(RankWatch):
    """Tracks our own rank changes and appends one row to ``outbox`` for each new or updated change."""

    def __init__(
        self, spark: SparkSession, folder: str | None, our_seller: str = OUR_SELLER
    ):
        super().__init__(
            spark,
            folder,
            spark.range(1, numPartitions=1).select(lit(our_seller).alias("seller")),
        )
        self.outbox = AppendTable(
            spark,
            f"{self.folder}/outbox",
            f"{_RANKS_SCHEMA}, subject string, line string",
        )

    def announce(self, rank_changes: DataFrame, batch_id: int) -> None:
        self.outbox.append(
            batch_id,
            rank_changes.withColumns(
                {"subject": lit(SUBJECT), "line": format_rank_change()}
            ),
        )

    def result(self) -> DataFrame:
        return self.changes().drop("seller")


class AlertOutbox(RankWatch):
    """Builds one ready-to-send email per batch for each alert setting whose seller has new or updated rank changes.

    Messages are appended to ``outbox``, and ``lines`` records which batch reported which change. A seller is tracked
    starting from the first batch in which it appears in ``settings``.
    """

    def __init__(self, spark: SparkSession, folder: str | None, settings: DataFrame):
        self.subscribed = get_subscriptions(settings)
        super().__init__(spark, folder, self.subscribed)
        self.lines = AppendTable(
            spark,
            f"{self.folder}/lines",
            f"seller string, {_RANKS_SCHEMA}, line string",
        )
        self.outbox = AppendTable(spark, f"{self.folder}/outbox", _MESSAGE_SCHEMA)

    def announce(self, rank_changes: DataFrame, batch_id: int) -> None:
        alert_lines = self.lines.append(
            batch_id, rank_changes.withColumn("line", format_rank_change())
        )
        self.outbox.append(batch_id, build_alert_messages(alert_lines, self.subscribed))

    def result(self) -> DataFrame:
        batch_ids = self.outbox.batch_ids()
        lines = self.lines.read_batches(batch_ids).join(
            self.changes(), LISTING, "left_semi"
        )
        latest_lines = first_per_group(lines, LISTING, [desc("batch_id")]).select(
            *LISTING, "line", "batch_id"
        )
        lines_by_setting = lookup_join(
            latest_lines, self.subscribed.select("seller", "setting_id"), ["seller"]
        )
        alerts = lookup_join(
            lines_by_setting,
            self.outbox.read_batches(batch_ids),
            ["setting_id", "batch_id"],
        )
        return alerts.select(
            "setting_id",
            "product",
            "sender",
            "recipients",
            "to_header",
            "subject",
            "line",
        )


def _compute_day_prices(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_LISTING_DAY).agg(
        mean_from_total(sum_totals(col("total"))).alias("price")
    )


def _listing_key() -> Column:
    return hash_name(
        concat_ws(":", octet_length("seller").cast("string"), "seller", "product")
    )
