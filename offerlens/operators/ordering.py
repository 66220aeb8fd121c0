"""Sort, number and preview rows without moving the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from offerlens.scratch import checkpoint

RANGE_ID_COLUMN = "_slice"


def range_sort(
    df: DataFrame, keys: Sequence[str], n_ranges: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``keys`` in ascending order, with nulls first and strings by code point.

    If ``n_ranges`` is omitted, the session determines the number of partitions.
    """
    partitioned = (
        df.repartitionByRange(n_ranges, *keys)
        if n_ranges
        else df.repartitionByRange(*keys)
    )
    return partitioned.sortWithinPartitions(*keys)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "row_id",
    within: Sequence[str] = (),
    n_ranges: int | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at 1 for each ``within`` group.

    Rows are numbered within each range partition, then offset by the row counts of the preceding partitions.
    The partitions are checkpointed because their bounds are sampled and must be identical in both steps.
    Without ``within``, the result is ordered by row number.
    """
    indexed = checkpoint(
        range_sort(df, [*within, *order_by], n_ranges).withColumns(
            {
                "_list": struct(lit(name).alias("_name"), *within),
                RANGE_ID_COLUMN: spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = indexed.groupBy("_list", RANGE_ID_COLUMN).agg(
        count("*").alias("n_rows"), F.max("_place").alias("last_place")
    )
    cumulative_count = F.sum("n_rows").over(
        Window.partitionBy("_list").orderBy(RANGE_ID_COLUMN)
    )
    offsets = partition_stats.select(
        "_list", RANGE_ID_COLUMN, (cumulative_count - col("last_place")).alias("_shift")
    )
    if not within:
        # Without grouping there is only one offset per partition, so the table is small enough to broadcast.
        offsets = broadcast(offsets)
    return indexed.join(offsets, ["_list", RANGE_ID_COLUMN]).select(
        (col("_place") + col("_shift")).alias(name), *df.columns
    )


def head_tail(
    df: DataFrame, keys: Sequence[str], n: int, from_end: bool = False
) -> DataFrame:
    """Return the first or last ``n`` rows by ``keys``, numbered in ascending order in ``line_no``."""
    limited = df.orderBy(*keys, ascending=not from_end).limit(n)
    row = struct(*keys, *(column for column in df.columns if column not in keys))
    indexed = limited.agg(sort_array(collect_list(row)).alias("rows")).select(
        posexplode("rows").alias("at", "row")
    )
    return indexed.select(
        (col("at") + 1).cast("long").alias("line_no"),
        *(f"row.{name}" for name in df.columns),
    )
