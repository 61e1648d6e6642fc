"""Delay reports."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.inputs import InputTables
from kerbwatch.operators import delays, revisions
from kerbwatch.settings import DEFAULT_STUDY, Study


def delay_gap(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the percentage difference in mean weekday delay between two operators per period.

    The study's ``subject`` is compared with its ``base``, on all routes and on legacy routes only.
    """
    observations = InputTables(spark, source).observations_on(
        study.first_day, study.last_day
    )
    return delays.delay_gap(delays.filter_study_period(observations, study), study)


def delay_cube(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build a cube of mean, median and 90th-percentile delay by operator, spine, day type and hour.

    A null dimension marks a subtotal over all its values. Medians are not additive, so every
    subtotal is computed exactly here.
    """
    return delays.delay_cube(InputTables(spark, source).observations, study)


def worst_routes(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each operator's ten most delayed routes in the morning peak and in the evening peak.

    Routes are ranked by mean weekday delay and need at least 30 reported delays to qualify.
    """
    return delays.worst_routes(InputTables(spark, source).observations, study)


def segment_delay_gain(spark: SparkSession, source: str) -> DataFrame:
    """Compute the change in delay between consecutive stops to show where delay accumulates."""
    return delays.segment_delay_gain(InputTables(spark, source).observations)


def measured_punctuality(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the on-time rate of stop calls per operator, spine and day.

    By default a call is on time from one minute early to just under six minutes late. This is an
    independent counterpart to the punctuality figures published by the transport authority.
    """
    return delays.compute_punctuality(InputTables(spark, source).observations, study)


def approx_delay_quantiles(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate median and tail delay quantiles per route and period. Robust to outliers."""
    return delays.estimate_delay_quantiles(
        InputTables(spark, source).observations, study
    )


def approx_late_stop_leaders(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find the stops that each account for at least 0.5 percent of all late calls."""
    return delays.find_top_late_stops(InputTables(spark, source).observations, study)


def zero_delay_bias(spark: SparkSession, source: str) -> DataFrame:
    """Measure the bias in each operator's mean delay from treating zero delays as missing.

    The ``stored`` metrics match the observation table. The ``literal`` metrics use the same
    sightings from the archive with zeros preserved.
    """
    return revisions.zero_delay_bias(InputTables(spark, source).sightings())


def prediction_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure, per route, how much a stop's reported delay changes from its first poll to its last.

    The observation table keeps only the last value. Drift is the last value minus the first, in
    seconds, and a revision is any poll that changed the value.
    """
    return revisions.prediction_drift(InputTables(spark, source).sightings())
