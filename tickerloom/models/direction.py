"""The chance that a stock's next bar is up, learned on the past and scored on a later period."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    exp,
    lag,
    lead,
    lit,
    try_divide,
    weekday,
    when,
)

from tickerloom.functions.numbers import clip_or_zero
from tickerloom.functions.windows import by_date, rolling_window
from tickerloom.models.linear import linear_score
from tickerloom.operators.metrics import RSI_BARS
from tickerloom.operators.series import by_series
from tickerloom.storage.scratch import checkpoint

HOLDOUT_DAYS = 90

_FEATURES = (
    "move",
    "scaled_move",
    "previous_move",
    "strength",
    "flat_share",
    "monday",
    "friday",
)


def predict_next_bar_direction(
    panel: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Score the last `holdout_days` with a logistic regression fitted to the time before.

    An example trains the model only if its outcome, too, was known by the cutoff.
    """
    rows = checkpoint(_build_features(panel))
    cutoff = rows.agg(date_sub(F.max("date"), holdout_days)).scalar()
    examples = rows.dropna(subset="went_up")
    training = examples.filter(col("next_date") <= cutoff).select(
        col("went_up").cast("double").alias("label"),
        array_to_vector(array(*_FEATURES)).alias("features"),
    )
    ups, total = training.agg(count_if(col("label") == 1), count("*")).first()
    probability = lit((ups + 1) / (total + 2))
    if 0 < ups < total:
        # Every iteration is a job, so one task per core keeps their overhead down.
        training = training.coalesce(panel.sparkSession.sparkContext.defaultParallelism)
        model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(training)
        probability = 1 / (1 + exp(-linear_score(model, _FEATURES)))
    held_out = examples.filter(col("date") > cutoff)
    return held_out.select(
        "ticker", "date", "went_up", probability.alias("up_probability")
    )


def _build_features(panel: DataFrame) -> DataFrame:
    """Features from each row and earlier ones only, with the next row's date and outcome."""
    move = col("daily_return")
    recent = rolling_window(RSI_BARS)
    following = lead(move).over(by_date())
    # Clipping keeps bad quotes and splits from dominating the fit.
    features = {
        "move": clip_or_zero(move, 5.0),
        "scaled_move": clip_or_zero(try_divide(move, "usual_move"), 3.0),
        "previous_move": clip_or_zero(try_divide("previous_return", "usual_move"), 3.0),
        "strength": clip_or_zero(try_divide("mean_move", "usual_move"), 1.0),
        "monday": (weekday("date") == 0).cast("double"),
        "friday": (weekday("date") == 4).cast("double"),
    }
    return (
        panel.select("ticker", "date", move.cast("double"))
        .transform(by_series)
        .withColumns(
            {
                "next_date": lead("date").over(by_date()),
                "went_up": when(move.isNotNull(), following > 0),
                "previous_return": lag(move).over(by_date()),
                "mean_move": avg(move).over(recent),
                "usual_move": avg(F.abs(move)).over(recent),
                "flat_share": avg((move == 0).cast("double")).over(recent),
            }
        )
        .withColumns(features)
        .select("ticker", "date", "next_date", "went_up", *_FEATURES)
    )
