"""Predict the risk of losing the price lead by our next offer."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    exp,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    when,
)

from offerlens.defaults import OUR_SELLER
from offerlens.models.training import clip, with_probability
from offerlens.operators.contests import compute_lead_status
from offerlens.operators.offers import (
    ONE_CENT,
    PRODUCT_DAY,
    latest_date,
    day_range_window,
)
from offerlens.scratch import scratch_table

_REG_PARAM = 1e-3
_LOOKBACK_DAYS = 14


def predict_lead_loss_risk(
    offers: DataFrame, backtest_days: int, our_seller: str = OUR_SELLER
) -> DataFrame:
    """Return the predicted ``risk`` and actual outcome (``lost``) for each product and backtest day where we lead.

    Features use no future data, and the model is trained only on leads whose outcome was known before the backtest.
    """
    window = day_range_window("product")
    lookback_window = window.rangeBetween(-_LOOKBACK_DAYS, 0)
    lead_history = compute_lead_status(offers, our_seller).withColumns(
        {
            "lost": ~lead("leads").over(window),
            "outcome_date": lead("offer_date").over(window),
            "led_before": lag("leads", default=True).over(window),
            "lead_share": avg(col("leads").cast("double")).over(lookback_window),
            "our_earlier_price": lag("our_price", 3).over(window),
            "most_rivals": F.max("n_rivals").over(lookback_window),
            "rival_low_of_days": F.min("rival_price").over(window.rangeBetween(-2, 0)),
            "rival_low_of_weeks": F.min("rival_price").over(lookback_window),
            "rival_price_a_week_before_tomorrow": F.min("rival_price").over(
                window.rangeBetween(-6, -6)
            ),
        }
    )

    features = _build_features()
    backtest_start = date_sub(latest_date(offers), backtest_days - 1)
    samples = scratch_table(
        lead_history.filter("leads").select(
            *PRODUCT_DAY,
            "lost",
            (col("offer_date") >= backtest_start).alias("is_backtest"),
            (col("outcome_date") < backtest_start).alias("is_training"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        samples
    )
    training = vectors.filter("is_training").select(
        "features", col("lost").cast("double").alias("label")
    )
    scored = with_probability(
        vectors.filter("is_backtest"), training, "risk", _REG_PARAM
    )
    return scored.select(*PRODUCT_DAY, "lost", "risk")


def _build_features() -> dict[str, Column]:
    def relative_gap(price_col: str) -> Column:
        return (col(price_col) - col("our_price")) / greatest(
            F.abs("our_price"), lit(ONE_CENT)
        )

    def proximity(price_col: str) -> Column:
        """Return 1 if the price is at or below ours, decaying exponentially towards 0 a few percent above it."""
        return when(col(price_col).isNull(), 0.0).otherwise(
            exp(-greatest(relative_gap(price_col), lit(0)) / 0.03)
        )

    def undercuts_our_price(price_col: str) -> Column:
        return coalesce(relative_gap(price_col) < 0, lit(False))

    return {
        "rival_close_now": proximity("rival_price"),
        "rival_close_lately": proximity("rival_low_of_weeks"),
        "beaten_days_ago": undercuts_our_price("rival_low_of_days"),
        "beaten_a_week_before_tomorrow": undercuts_our_price(
            "rival_price_a_week_before_tomorrow"
        ),
        "crowd": log1p("n_rivals"),
        "rival_absent": col("n_rivals") < col("most_rivals"),
        "new_lead": ~col("led_before"),
        "new_lead_by_absence": ~col("led_before")
        & (col("n_rivals") < col("most_rivals")),
        "share_led": col("lead_share"),
        "our_recent_cut": clip(relative_gap("our_earlier_price"), 0.3),
    }
