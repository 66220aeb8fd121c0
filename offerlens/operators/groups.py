"""Exact ranks and medians within groups of any size.

A window function sorts each group in one task, which is cheapest for regular groups but does not scale to skewed
ones. ``detect_skewed_groups`` returns the predicate, passed as ``crowded``, that identifies skewed groups. These are
reduced to their distinct values and range-partitioned; each partition is counted independently and offset by the
counts of the preceding partitions. Grouping keys must not be null.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from offerlens.operators.joins import lookup_join
from offerlens.operators.ordering import RANGE_ID_COLUMN
from offerlens.scratch import scratch_table

# Session config key for the row count up to which a group is processed in a single task.
GROUP_ROWS_SETTING = "spark.offerlens.groupRows"
_DEFAULT_GROUP_ROWS = 100_000
_NUM_BUCKETS = 1 << 15
# Session config key for the average number of rows per task that ``Shares`` targets.
TASK_ROWS_SETTING = "spark.offerlens.taskRows"
_DEFAULT_TASK_ROWS = 500_000

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity transform)."""
    return rows


class Shares:
    """Partition a table by group, scaling the partition count with the row count to keep task size bounded.

    One scan of the key columns computes the task count (``n_tasks``) and the skew predicate (``crowded``).
    A caller that already scans the table can skip it by passing ``counts``, the ``count`` per ``group_bucket``.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
    ):
        self.keys = list(keys)
        n_rows, self.crowded = _measure_skew(rows, keys, counts)
        self.n_tasks = estimate_task_count(rows.sparkSession, n_rows)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by the keys, so aggregations and windows on them or a superset need no further shuffle."""
        return (
            rows.repartition(self.n_tasks, *self.keys)
            if self.n_tasks
            else rows.repartition(*self.keys)
        )

    def work(
        self,
        rows: DataFrame,
        regular_fn: Transform,
        skewed_fn: Transform,
        pre_shuffle_fn: Transform = unchanged,
    ) -> DataFrame:
        """Union the results of ``regular_fn`` on the repartitioned regular groups and ``skewed_fn`` on skewed groups.

        ``pre_shuffle_fn`` shrinks the regular rows before repartitioning. It must neither merge nor split groups.
        """
        return _apply_by_skew(
            rows,
            self.crowded,
            lambda df: regular_fn(self.deal(pre_shuffle_fn(df))),
            skewed_fn,
        )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count for ``n_rows`` rows, at least one per core, or None if they fit in a single task."""
    n_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    return max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else None


def group_bucket(keys: Sequence[str]) -> Column:
    """Return the hash ``bucket`` of a row's keys, used for skew detection."""
    return pmod(F.hash(*keys), lit(_NUM_BUCKETS))


def detect_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` matching every group too large for one task, or None if there are none.

    Rows are counted per hash bucket, so only the key columns are read, and neither the shuffle nor the result
    grows with the table. A bucket is skewed if its count exceeds both ``GROUP_ROWS_SETTING`` and twice the mean.
    Small groups in such a bucket are also treated as skewed, which does not affect results. ``rows`` may be
    any table whose groups are at least as large as those of the table to be ranked.
    """
    return _measure_skew(rows, keys)[1]


def rank_within(
    rows: DataFrame, keys: Sequence[str], value_col: str, crowded: Column | None
) -> DataFrame:
    """Add each row's ``rank`` within its group by ascending ``value_col``. Ties leave gaps, as in SQL ``RANK``.

    Also adds ``n_equal``, the number of rows in the group with the same value, and ``n_total``, the group size.
    """

    def rank_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(value_col)
        n_below = rank().over(window).cast("long") - 1
        return df.withColumns(
            {
                "n_below": n_below,
                "n_equal": count("*").over(window) - n_below,
                "n_total": count("*").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )

    def rank_with_range_partitions(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            _add_cumulative_counts_by_range(
                _count_values(df, keys, value_col), keys, value_col
            ),
            [*keys, value_col],
        )

    ranked = _apply_by_skew(rows, crowded, rank_with_window, rank_with_range_partitions)
    return ranked.withColumn("rank", col("n_below") + 1).drop("n_below")


def aggregate_within(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    crowded: Column | None,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row. Each expression must be a single aggregate function."""
    window_exprs = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    return _apply_by_skew(
        rows,
        crowded,
        lambda df: df.withColumns(window_exprs),
        lambda df: aggregate_and_join(df, keys, aggregates),
    )


def aggregate_and_join(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by ``keys`` and join the result back. Equivalent to ``aggregate_within`` with all groups skewed."""
    return lookup_join(
        rows,
        rows.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ),
        keys,
    )


def compute_value_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str, crowded: Column | None
) -> DataFrame:
    """Return one row per group and distinct value, with the row counts ``n_below``, ``n_equal`` and ``n_total``."""
    return _apply_by_skew(
        _count_values(rows, keys, value_col),
        crowded,
        lambda value_counts: _add_cumulative_counts(value_counts, keys, value_col),
        lambda value_counts: _add_cumulative_counts_by_range(
            value_counts, keys, value_col
        ),
    )


def median_from_counts(value_col: str) -> Column:
    """Aggregate ``compute_value_counts`` output to the exact median, averaging the middle two for an even count."""
    midpoint = col("n_total") / 2
    return avg(
        when(
            midpoint.between(col("n_below"), col("n_below") + col("n_equal")),
            col(value_col),
        )
    )


def median_within(
    rows: DataFrame, keys: Sequence[str], value_col: str, crowded: Column | None
) -> DataFrame:
    """Return one row per group, with the exact ``median`` of ``value_col`` and the count ``n_values``."""
    value_counts = compute_value_counts(rows, keys, value_col, crowded)
    return value_counts.groupBy(*keys).agg(
        median_from_counts(value_col).alias("median"),
        F.sum("n_equal").alias("n_values"),
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark pushes a limit of up to 1,000 below the shuffle, so each task emits at most ``n`` rows per group.
    """
    ranked = rows.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("place") <= n).withColumn(
        "place", col("place").cast("long")
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order_by, 1).drop("place")


def _measure_skew(
    rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> tuple[int, Column | None]:
    threshold = int(
        rows.sparkSession.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS))
    )
    bucket = group_bucket(keys)
    if counts is None:
        counts = rows.groupBy(bucket.alias("bucket")).count()
    large_buckets = collect_list(
        when(col("count") > threshold, struct("bucket", "count"))
    )
    n_rows, bucket_sizes = counts.agg(F.sum("count"), large_buckets).first()
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes
        if size > 2 * n_rows / _NUM_BUCKETS
    ]
    return n_rows or 0, bucket.isin(skewed_buckets) if skewed_buckets else None


def _apply_by_skew(
    rows: DataFrame, crowded: Column | None, regular_fn: Transform, skewed_fn: Transform
) -> DataFrame:
    if crowded is None:
        return regular_fn(rows)
    return regular_fn(rows.filter(~crowded)).unionByName(
        skewed_fn(rows.filter(crowded))
    )


def _count_values(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return rows.groupBy(*keys, value_col).agg(count("*").alias("n_equal"))


def _add_cumulative_counts(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_total = F.sum("n_equal").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_total = F.sum("n_equal").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return value_counts.withColumns(
        {"n_below": running_total - col("n_equal"), "n_total": group_total}
    )


def _add_cumulative_counts_by_range(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    partitioned = scratch_table(
        value_counts.repartitionByRange(*keys, value_col).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )
    range_counts = partitioned.groupBy(*keys, RANGE_ID_COLUMN).agg(
        F.sum("n_equal").alias("n_equal")
    )
    offsets = _add_cumulative_counts(range_counts, keys, RANGE_ID_COLUMN).select(
        *keys, RANGE_ID_COLUMN, col("n_below").alias("shift"), "n_total"
    )
    with_offsets = (
        _add_cumulative_counts(partitioned, [*keys, RANGE_ID_COLUMN], value_col)
        .drop("n_total")
        .join(offsets, [*keys, RANGE_ID_COLUMN])
    )
    return with_offsets.withColumn("n_below", col("n_below") + col("shift")).drop(
        RANGE_ID_COLUMN, "shift"
    )
