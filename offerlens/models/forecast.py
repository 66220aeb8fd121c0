"""Forecast each product's lowest rival price for the next day."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_add,
    datediff,
    exp,
    floor,
    get,
    lag,
    lead,
    lit,
    log,
    size,
    sort_array,
    stack,
    when,
)

from offerlens.defaults import OUR_SELLER
from offerlens.models.training import clip
from offerlens.operators.offers import (
    PRODUCT_DAY,
    filter_min_one_cent,
    is_ours,
    latest_date,
    filter_named_offers,
    day_range_window,
)
from offerlens.scratch import scratch_table

# Log price changes beyond this threshold are treated as parsing errors.
_MAX_LOG_CHANGE = 0.5
_N_RECENT_LOWS = 5


def forecast_lows(
    offers: DataFrame, backtest_days: int, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Forecast the lowest rival price one day ahead for the table's last ``backtest_days`` days and the day after.

    The baseline is the median of recent lows, which is robust to a misparsed price. A linear model, trained only on
    days before the backtest, adjusts it using the latest lows and the change on the same weekday a week earlier.
    """
    baseline = col("base")
    deltas = {
        "last": col("recent")[0] - baseline,
        "second_last": col("recent")[1] - baseline,
        "last_week": col("week_ago") - baseline,
        "weekly_move": col("week_ago") - col("week_and_day_ago"),
    }
    samples = _with_lag_features(
        _get_lows_with_forecast_rows(offers, backtest_days, our_seller)
    )
    samples = scratch_table(
        samples.withColumns(
            {name: _zero_if_outlier(delta) for name, delta in deltas.items()}
        ).drop("recent")
    )
    training = samples.filter(~col("is_backtest")).withColumn(
        "label", _zero_if_outlier(col("level") - baseline)
    )
    forecast = exp(
        baseline + clip(_fit_correction(training, list(deltas)), _MAX_LOG_CHANGE)
    )
    return samples.filter("is_backtest").select(
        "product",
        col("offer_date").alias("forecast_date"),
        "last_low",
        "actual",
        forecast.alias("forecast"),
    )


def _get_lows_with_forecast_rows(
    offers: DataFrame, backtest_days: int, our_seller: str
) -> DataFrame:
    """Return the ``actual`` low per product and date, plus a next-day row with a null low per backtest product."""
    rivals = filter_named_offers(filter_min_one_cent(offers)).filter(
        ~is_ours(our_seller)
    )
    is_last = lead("offer_date").over(day_range_window("product")).isNull()
    stacked_days = stack(lit(2), "offer_date", "actual", "next_day", lit(None)).alias(
        "offer_date", "actual"
    )
    return (
        rivals.groupBy(*PRODUCT_DAY)
        .agg(F.min("price").alias("actual"))
        .withColumn("latest", latest_date(offers))
        .withColumn("is_backtest", datediff("latest", "offer_date") < backtest_days)
        .withColumn(
            "next_day", when(col("is_backtest") & is_last, date_add("latest", 1))
        )
        .select("product", "is_backtest", stacked_days)
        .filter(col("offer_date").isNotNull())
    )


def _with_lag_features(lows: DataFrame) -> DataFrame:
    """Add log-scale lag features and drop rows without a ``last_low``."""
    window = day_range_window("product")
    lags = {
        "last_low": lag("actual").over(window),
        "recent": array(
            *(
                lag("level", offset).over(window)
                for offset in range(1, _N_RECENT_LOWS + 1)
            )
        ),
        "week_ago": F.max("level").over(window.rangeBetween(-7, -7)),
        "week_and_day_ago": F.max("level").over(window.rangeBetween(-8, -8)),
    }
    with_lags = (
        lows.withColumn("level", log("actual"))
        .withColumns(lags)
        .filter(col("last_low").isNotNull())
    )
    return with_lags.withColumn("base", _median(array_compact("recent")))


def _fit_correction(training: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a linear regression and return its prediction. If all labels are zero, predict the last plausible low."""
    if training.filter(col("label") != 0).isEmpty():
        return col("last")
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training
    )
    model = LinearRegression(solver="normal", regParam=1e-4, fitIntercept=False).fit(
        vectors
    )
    return sum(
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )


def _median(values: Column) -> Column:
    ordered, n = sort_array(values), size(values)
    return (
        get(ordered, floor((n - 1) / 2).cast("int"))
        + get(ordered, floor(n / 2).cast("int"))
    ) / 2


def _zero_if_outlier(log_change: Column) -> Column:
    return when(F.abs(log_change) <= _MAX_LOG_CHANGE, log_change).otherwise(0.0)
