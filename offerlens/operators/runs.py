"""Time series operators. A *series* has one row per key and ``offer_date``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    getbit,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    unix_date,
)

from offerlens.operators.groups import top_n_per_group
from offerlens.operators.offers import date_window


def run_length_encode(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the first row of each run of equal, non-null values in ``value_col``. Date gaps do not break a run.

    Adds the run's ``last_date`` and ``n_dates``, the preceding row's ``prev_value`` and ``prev_date``, and
    ``next_date``, the start of the next run. Both windows share one shuffle and one sort.
    """
    window = date_window(*keys)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = series.withColumns(
        {
            "prev_value": lag(value_col).over(window),
            "prev_date": lag("offer_date").over(window),
            "dates_left": count("*").over(unbounded_window)
            - row_number().over(window)
            + 1,
            "final_date": F.max("offer_date").over(unbounded_window),
        }
    ).filter(~col(value_col).eqNullSafe(col("prev_value")))
    return run_starts.withColumns(
        {
            "last_date": coalesce(lead("prev_date").over(window), "final_date"),
            "n_dates": col("dates_left") - lead("dates_left", default=0).over(window),
            "next_date": lead("offer_date").over(window),
        }
    ).drop("dates_left", "final_date")


def forward_fill(series: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Forward-fill each row over up to ``days`` missing dates, adding its ``age`` in days.

    This turns an as-of join into an equi-join on the date.
    """
    gap = datediff(lead("offer_date").over(date_window(*keys)), "offer_date")
    return (
        series.withColumn("max_age", least(gap - 1, lit(days)))
        .withColumn("age", explode(sequence(lit(0), "max_age")))
        .withColumn("offer_date", date_add("offer_date", "age"))
        .drop("max_age")
    )


def last_dates(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the last ``n`` distinct dates per key. The input may have multiple rows per key and date.

    Dates are packed into 64-day bitmaps so that each key's rows are partially aggregated before the shuffle.
    """
    epoch_day = unix_date("offer_date")
    bit = pmod(epoch_day, lit(64))
    bitmaps = df.groupBy(*keys, (epoch_day - bit).alias("first_day")).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias("days")
    )
    latest_bits = F.slice(
        F.filter(sequence(lit(63), lit(0)), lambda pos: getbit("days", pos) == 1), 1, n
    )
    dates = bitmaps.withColumn("bit", explode(latest_bits)).select(
        *keys, date_from_unix_date(col("first_day") + col("bit")).alias("offer_date")
    )
    return top_n_per_group(dates, keys, [desc("offer_date")], n).drop("place")
