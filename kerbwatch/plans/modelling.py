"""Reports based on statistical estimation, significance tests and predictive models."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.inputs import InputTables
from kerbwatch.models import (
    disruptions,
    effects,
    forecasts,
    profiles,
    redesign,
    significance,
)
from kerbwatch.operators.outages import find_collector_outages
from kerbwatch.settings import DEFAULT_RULE, DEFAULT_STUDY, GhostRule, Study


def delay_gap_significance(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Run Welch's t-test on the operators' delay gap in each period, with one sample per run."""
    samples = significance.build_run_samples(
        InputTables(spark, source).observations, study
    )
    return significance.welch_test(samples)


def bootstrap_delay_gap(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the operators' rush-hour delay ratio, by run."""
    samples = significance.build_run_samples(
        InputTables(spark, source).observations, study
    )
    return significance.bootstrap_ratio(samples)


def route_hour_effects(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each route's mean delay, controlling for the hours in which it runs.

    The raw mean penalizes routes that run mostly at rush hour. ``adjusted_mean`` is the route's
    delay in seconds at the network's average hour effect.
    """
    return effects.fit_route_hour_effects(
        InputTables(spark, source).observations, study
    )


def redesign_effect(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Estimate the gap between each operator's redesigned and other routes, controlling for hour.

    The gap is in percentage points. ``measure`` is ``lost_pct`` or ``on_time_pct``, and each
    complete or lost run is a sample. ``std_error`` is clustered by route and requires ten routes.
    """
    inputs = InputTables(spark, source)
    samples = redesign.compute_run_metrics(
        inputs.observations, inputs.stop_counts, study, rule
    )
    return redesign.redesign_effect(samples)


def route_delay_profiles(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group routes into four clusters by weekday delay profile.

    A profile is a route's median delay in four periods of the day, minus its all-day median. Routes
    whose delay peaks only in the evening cluster together, regardless of their overall delay.
    """
    observations = InputTables(spark, source).observations
    return profiles.cluster_profiles(profiles.build_delay_profiles(observations, study))


def loss_risk_model(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Predict the loss risk of runs in the study's last two days, training on earlier days.

    ``risk`` uses only features available at departure. ``lost`` is the actual outcome.
    """
    return forecasts.backtest_loss_risk(
        InputTables(spark, source).runs(study, rule), study
    )


def final_delay_model(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE,
    wildest_gain: int = forecasts.MAX_DELAY_GAIN_PER_STOP,
) -> DataFrame:
    """Predict the final delay of runs in the study's last two days, as of their departure.

    During training, delay gain is capped at ``wildest_gain`` seconds per stop; 0 disables the cap.
    """
    runs = InputTables(spark, source).runs(study, rule)
    return forecasts.backtest_final_delay(runs, study, rule, wildest_gain)


def disruption_episodes(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Detect episodes of anomalous delay or loss, per route or network-wide, with affected routes.

    Baselines are estimated per route and hour from the full history. ``kind`` is ``delay`` or
    ``loss``. ``observed`` and ``normal`` hold the typical delay in seconds or the loss rate, and
    ``score`` is their difference in standard errors. ``during_outage`` indicates that the collector
    was down for ``outage_minutes`` of the episode, which makes running buses appear lost.
    """
    inputs = InputTables(spark, source)
    route_hours = disruptions.aggregate_route_hours(
        inputs.observations, inputs.stop_counts, study, rule
    )
    episodes = disruptions.detect_episodes(
        disruptions.with_baseline(route_hours, study)
    )
    return disruptions.with_outages(
        episodes, find_collector_outages(inputs.observations)
    )
