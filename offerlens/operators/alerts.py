"""Build alert messages from rank changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    lit,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from offerlens.defaults import OUR_SELLER
from offerlens.functions.text import recipient_lists
from offerlens.operators.catalog import with_category
from offerlens.operators.groups import (
    detect_skewed_groups,
    rank_within,
    top_n_per_group,
)
from offerlens.operators.offers import LISTING, LISTING_DAY, PRODUCT_DAY
from offerlens.operators.ordering import RANGE_ID_COLUMN, with_row_number
from offerlens.operators.ranking import (
    get_last_two_ranks,
    get_latest_day_prices,
    rank_changed,
)
from offerlens.scratch import scratch_table

# Alert template: subject, header, one line per rank change, footer.
SUBJECT = "Rank Change Alert"
BODY_HEADER = "Rank change detected:"
RANK_CHANGE_TEMPLATE = "- %s: %s (on %s) -> %s (on %s)"
ALERT_FOOTER = "Automated notification (Task 4)."

# Spark's maximum string size, minus headroom for the rest of the row.
_LARGEST_BODY_BYTES = 2**31 - 2**24


def format_rank_change() -> Column:
    """Format a rank change as one line of an alert."""
    fields = (
        col(name).cast("string")
        for name in ("prev_rank", "prev_date", "curr_rank", "curr_date")
    )
    return format_string(RANK_CHANGE_TEMPLATE, "product", *fields)


def build_alert_body(*order_by: str, lines: Column | None = None) -> Column:
    """Aggregate rank changes, or preformatted blocks of ``lines``, into an alert body sorted by ``order_by``."""
    joined_lines = _concat_sorted_lines(
        format_rank_change() if lines is None else lines, *order_by
    )
    return concat_ws("\n\n", lit(BODY_HEADER), joined_lines, lit(ALERT_FOOTER))


def get_subscriptions(settings: DataFrame, our_seller: str = OUR_SELLER) -> DataFrame:
    """Return the alert settings that have recipients, with the watched ``seller`` and a recipients array."""
    return settings.select(
        "setting_id",
        coalesce("our_seller", lit(our_seller)).alias("seller"),
        "sender",
        recipient_lists(col("recipients")).alias("recipients"),
    ).filter(size("recipients") > 0)


def watched_rank_changes(
    offers: DataFrame,
    watched: DataFrame,
    *,
    unchanged_too: bool = False,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the current rank changes of each ``seller`` in ``watched``, ranking once for all sellers.

    With ``unchanged_too``, return the ``get_last_two_ranks`` row of every watched listing. That result can be passed
    as ``earlier`` for an incremental run, in which case ``offers`` must contain only later dates.
    """
    prices = get_latest_day_prices(offers, offers.join(watched, "seller", "left_semi"))
    ranks = rank_within(
        prices, PRODUCT_DAY, "price", detect_skewed_groups(prices, PRODUCT_DAY)
    )
    ranks = ranks.join(watched, "seller", "left_semi").select(*LISTING_DAY, "rank")
    if earlier is not None:
        ranks = ranks.unionByName(
            earlier.selectExpr(*LISTING, "curr_date as offer_date", "curr_rank as rank")
        )
    latest = get_last_two_ranks(ranks, ["seller", "product"], "rank")
    return scratch_table(latest if unchanged_too else latest.filter(rank_changed()))


def get_watched_sellers(subscriptions: DataFrame, our_seller: str) -> DataFrame:
    """Return every ``seller`` in ``subscriptions``, plus ``our_seller`` even if it has no subscription."""
    return subscriptions.select("seller").union(
        subscriptions.sparkSession.range(1).select(lit(our_seller))
    )


def build_alert_messages(changes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Build one message per subscription listing all of its seller's changes, skipping sellers with none.

    The body is built once per seller from ``build_line_blocks``. Raises ``ValueError`` if it would exceed Spark's
    string size limit; ``build_paginated_messages`` has no such limit.
    """
    sizes = changes.groupBy("seller").agg(
        F.sum(octet_length(format_rank_change()) + 1).alias("n_bytes")
    )
    for seller, n_bytes in sizes.filter(col("n_bytes") > _LARGEST_BODY_BYTES).take(1):
        raise ValueError(
            f"An alert on {seller!r} would have {n_bytes} bytes. Use paged_rank_alerts instead."
        )
    digests = (
        build_line_blocks(changes)
        .groupBy("seller")
        .agg(
            F.sum("n_changes").alias("n_changes"),
            build_alert_body("first_product", lines=col("lines")).alias("body"),
        )
    )
    return _join_subscriptions(digests, subscriptions, lit(SUBJECT))


def build_line_blocks(changes: DataFrame) -> DataFrame:
    """Build sorted ``lines`` per seller and product range, so that one seller's sort is spread across tasks."""
    partitioned = changes.repartitionByRange("seller", "product").withColumn(
        RANGE_ID_COLUMN, spark_partition_id()
    )
    return partitioned.groupBy("seller", RANGE_ID_COLUMN).agg(
        F.min("product").alias("first_product"),
        count("*").alias("n_changes"),
        _concat_sorted_lines(format_rank_change(), "product").alias("lines"),
    )


def build_paginated_messages(
    changes: DataFrame, subscriptions: DataFrame, max_lines: int
) -> DataFrame:
    """Like ``build_alert_messages``, but split into numbered messages (``part``) of at most ``max_lines`` changes."""
    numbered = with_row_number(changes, ["product"], "line_no", within=["seller"])
    digests = numbered.groupBy(
        "seller", ceil(col("line_no") / max_lines).alias("part")
    ).agg(count("*").alias("n_changes"), build_alert_body("product").alias("body"))
    subject = when(col("part") == 1, SUBJECT).otherwise(
        format_string(f"{SUBJECT} (part %d)", "part")
    )
    return _join_subscriptions(digests, subscriptions, subject, "part")


def build_category_digests(
    changes: DataFrame, catalog: DataFrame, top_n: int
) -> DataFrame:
    """Return each category's rank change count and an alert body listing its ``top_n`` largest changes."""
    categorised = scratch_table(with_category(changes, catalog))
    magnitude = F.abs(col("curr_rank") - col("prev_rank"))
    top_changes = top_n_per_group(
        categorised, ["category"], [magnitude.desc(), "product"], top_n
    )
    digests = top_changes.groupBy("category").agg(
        count("*").alias("n_shown"), build_alert_body("place").alias("body")
    )
    return (
        categorised.groupBy("category")
        .agg(count("*").alias("n_changes"))
        .join(digests, "category")
    )


def _concat_sorted_lines(lines: Column, *order_by: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(*order_by, lines.alias("lines"))))["lines"], "\n"
    )


def _join_subscriptions(
    digests: DataFrame, subscriptions: DataFrame, subject: Column, *keys: str
) -> DataFrame:
    return subscriptions.join(digests, "seller").select(
        "setting_id",
        *keys,
        "sender",
        "recipients",
        array_join("recipients", ", ").alias("to_header"),
        subject.alias("subject"),
        "n_changes",
        "body",
    )
