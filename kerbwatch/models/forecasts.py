"""Forecast a run's loss risk and final delay from what is known at departure.

Both are ridge-penalised linear models over hashed features, so an unseen route contributes nothing
to a prediction. All features are coarse, and runs with identical features are aggregated before
fitting. The size of the training set therefore depends on the network, not the length of history.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from kerbwatch.functions.clock import day_period, is_weekday, local_hour
from kerbwatch.functions.numbers import clip
from kerbwatch.operators.runs import RUN_KEY, filter_decided_runs, is_lost
from kerbwatch.session import checkpoint
from kerbwatch.settings import (
    LEGACY_SPINE,
    DEFAULT_RULE,
    DEFAULT_STUDY,
    GhostRule,
    Study,
)

Forecast = Callable[[DataFrame], DataFrame]

HELD_OUT_DAYS = 2

_NUM_HASH_FEATURES = 1 << 14
_LOSS_FEATURES = ["route_id", "cohort", "hour", "period", "minutes_late"]
_DELAY_FEATURES = ["route_id", "cohort", "operator_hour", "route_period"]

# Ridge penalties on the summed loss, so regularisation weakens as the training data grows.
_LOSS_PENALTY = 8.0
_DELAY_PENALTY = 200.0

# Gains above this many seconds per stop are feed errors, and would dominate a least-squares fit.
MAX_DELAY_GAIN_PER_STOP = 60


def fit_loss_risk(runs: DataFrame, study: Study = DEFAULT_STUDY) -> Forecast:
    """Fit on decided runs and return a function that adds ``risk``, the probability of loss."""
    training_data = checkpoint(
        _with_features(runs, study)
        .groupBy(*_LOSS_FEATURES, is_lost().cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    weight = col("weight")
    num_runs, num_lost = (
        training_data.agg(F.sum(weight), F.sum(weight * col("label"))).fillna(0).first()
    )
    if num_lost in (0, num_runs):
        return lambda df: df.withColumn("risk", lit((num_lost + 0.5) / (num_runs + 1)))

    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=_LOSS_FEATURES, outputCol="features"
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_LOSS_PENALTY / num_runs,
        standardization=False,
        maxIter=50,
    ).fit(hasher.transform(training_data))

    def forecast(df: DataFrame) -> DataFrame:
        scored = model.transform(hasher.transform(_with_features(df, study)))
        risk = F.round(vector_to_array("probability")[1], 6)
        return scored.select(*df.columns, risk.alias("risk"))

    return forecast


def fit_final_delay(
    runs: DataFrame,
    study: Study = DEFAULT_STUDY,
    wildest_gain: int = MAX_DELAY_GAIN_PER_STOP,
) -> Forecast:
    """Fit on completed runs and return a function that adds ``predicted_delay``, in seconds.

    The target is the delay gained per stop; a prediction adds the total gain to the first delay.
    Each run's gain is clipped to +/- ``wildest_gain`` seconds per stop; 0 disables clipping.
    """
    num_stops = col("total_stops").cast("long")
    gain = col("final_delay").cast("long") - col("first_delay")
    clipped_gain = (
        clip(gain, -wildest_gain * num_stops, wildest_gain * num_stops)
        if wildest_gain
        else gain
    )
    training_data = checkpoint(
        _with_features(runs, study)
        .groupBy(*_DELAY_FEATURES)
        .agg(
            (F.sum(clipped_gain) / F.sum(num_stops)).alias("label"),
            F.sum(num_stops).alias("weight"),
        )
    )
    training_stats = training_data.agg(F.sum("weight"), F.min("label"), F.max("label"))
    total_weight, min_label, max_label = training_stats.fillna(0).first()

    def predict_delay(gain_per_stop: Column) -> Column:
        return F.round(col("first_delay") + num_stops * gain_per_stop, 2).alias(
            "predicted_delay"
        )

    if min_label == max_label:
        return lambda df: df.select("*", predict_delay(lit(min_label)))

    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=_DELAY_FEATURES, outputCol="features"
    )
    model = LinearRegression(
        weightCol="weight",
        regParam=_DELAY_PENALTY / total_weight,
        standardization=False,
        maxIter=50,
    ).fit(hasher.transform(training_data))

    def forecast(df: DataFrame) -> DataFrame:
        scored = model.transform(hasher.transform(_with_features(df, study)))
        return scored.select(*df.columns, predict_delay(col("prediction")))

    return forecast


def backtest_loss_risk(runs: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return the held-out runs with their ``lost`` label and out-of-sample ``risk``."""
    train_runs, test_runs = _train_test_split(filter_decided_runs(runs), study)
    return fit_loss_risk(train_runs, study)(test_runs).select(
        *RUN_KEY, is_lost().alias("lost"), "risk"
    )


def backtest_final_delay(
    runs: DataFrame,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE,
    wildest_gain: int = MAX_DELAY_GAIN_PER_STOP,
) -> DataFrame:
    """Return the actual and predicted final delay of held-out runs observed from start to end."""
    complete_runs = runs.filter(
        (col("status") == "complete") & (col("first_sequence") <= rule.max_first_stop)
    ).dropna(subset=["first_delay", "final_delay"])
    train_runs, test_runs = _train_test_split(complete_runs, study)
    scored = fit_final_delay(train_runs, study, wildest_gain)(test_runs)
    return scored.select(*RUN_KEY, "first_delay", "final_delay", "predicted_delay")


def _train_test_split(runs: DataFrame, study: Study) -> tuple[DataFrame, DataFrame]:
    service_date = col("service_date")
    runs = checkpoint(runs.filter(service_date <= study.last_day))
    train_end = study.last_day - timedelta(days=HELD_OUT_DAYS)
    return runs.filter(service_date <= train_end), runs.filter(service_date > train_end)


def _with_features(runs: DataFrame, study: Study) -> DataFrame:
    hour = local_hour("first_seen", study.zone)
    weekday = is_weekday("service_date")
    period = concat_ws("/", weekday, day_period("first_seen", study))
    return runs.withColumns(
        {
            "cohort": concat_ws("/", "operator", col("spine") == LEGACY_SPINE),
            "hour": hour.cast("string"),
            "period": period,
            "operator_hour": concat_ws("/", "operator", weekday, hour),
            "route_period": concat_ws("/", "route_id", period),
            "minutes_late": clip(F.round(col("first_delay") / 60), -2, 8),
        }
    )
