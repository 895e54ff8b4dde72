"""Forecast each stock's volatility one month ahead."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    lag,
    lit,
    log,
    trunc,
    when,
)

from tickerloom.functions.aggregates import exact_stddev
from tickerloom.functions.numbers import clip_or_zero
from tickerloom.functions.windows import before, by_date
from tickerloom.models.linear import linear_score
from tickerloom.storage.scratch import checkpoint

MIN_RETURNS = 5

_FEATURES = ("last_level", "usual_level")
# Offset, in percent, added before the log transform to avoid log(0) in zero-volatility months.
_VOLATILITY_FLOOR = 0.01
# Exceeds the log volatility of any storable return; prevents overflow from an ill-conditioned fit.
_MAX_LOG_VOLATILITY = 20.0


def forecast_latest_month(
    panel: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Forecast the latest month's volatility from earlier months and return it with the actuals.

    Volatility is mean-reverting, so log volatility is regressed on its one-month lag and the
    stock's expanding mean. Falls back to the previous month if there is too little history to fit.
    """
    monthly_features = checkpoint(_build_monthly_features(panel, min_returns))
    target_month = monthly_features.agg(F.max("date")).scalar()
    examples = monthly_features.dropna(
        subset=["previous_volatility", "actual_volatility"]
    )
    training = examples.filter(col("date") < target_month).select(
        col("level").alias("label"),
        array_to_vector(array(*_FEATURES)).alias("features"),
    )
    can_fit = (count("*") > len(_FEATURES) + 1) & (F.min("label") < F.max("label"))
    forecast = col("previous_volatility")
    if training.agg(can_fit).first()[0]:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(training)
        log_volatility = clip_or_zero(
            linear_score(model, _FEATURES), _MAX_LOG_VOLATILITY
        )
        forecast = greatest(exp(log_volatility) - _VOLATILITY_FLOOR, lit(0.0))
    return examples.filter(col("date") == target_month).select(
        "ticker", "previous_volatility", "actual_volatility", forecast.alias("forecast")
    )


def _build_monthly_features(panel: DataFrame, min_returns: int) -> DataFrame:
    """Compute volatility and lagged features per ticker and month. `date` is the month's first day."""
    volatility = when(
        count("daily_return") >= min_returns, exact_stddev("daily_return")
    )
    is_consecutive = lag("date").over(by_date()) == add_months("date", -1)
    return (
        panel.groupBy("ticker", trunc("date", "month").alias("date"))
        .agg(volatility.alias("actual_volatility"))
        .withColumn("level", log(col("actual_volatility") + _VOLATILITY_FLOOR))
        .withColumns(
            {
                "previous_volatility": when(
                    is_consecutive, lag("actual_volatility").over(by_date())
                ),
                "last_level": lag("level").over(by_date()),
                "usual_level": avg("level").over(before()),
            }
        )
    )
