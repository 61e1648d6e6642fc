"""Reports on the counts and accuracy of stored ghost flags."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.inputs import InputTables
from kerbwatch.models.causes import attribute_causes
from kerbwatch.operators import flag_audit, ghost_rates, outages
from kerbwatch.settings import DEFAULT_RULE, DEFAULT_STUDY, GhostRule, Study


def completion_at_loss(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the completion of flagged trips at the time of loss, by operator and spine.

    Completion is the last observed stop sequence divided by the scheduled stop count. Unlike the
    ghost rate, it does not depend on how an operator assigns trip ids.
    """
    return ghost_rates.completion_at_loss(InputTables(spark, source).flags)


def ghosts_per_route(spark: SparkSession, source: str) -> DataFrame:
    """Count flags per route, including routes with none. Does not depend on trip id counts."""
    inputs = InputTables(spark, source)
    return ghost_rates.ghosts_per_route(inputs.flags, inputs.routes)


def ghost_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute flags per observed trip id, by operator and spine. Id rotation biases this rate."""
    inputs = InputTables(spark, source)
    return ghost_rates.ghost_rate(inputs.flags, inputs.observations)


def legacy_ghost_rate_ratio(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the operators' ghost rate ratio on legacy routes, with a 95% confidence interval.

    Redesigned routes are split unevenly between the two operators, so only legacy routes are
    comparable. Returns a single row that includes the underlying counts.
    """
    inputs = InputTables(spark, source)
    flags = inputs.flags
    observations = inputs.observations
    return ghost_rates.compute_ghost_rate_ratio(
        flags, observations, study.subject, study.base
    )


def ghost_flag_outcomes(
    spark: SparkSession, source: str, *, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Classify each flagged trip by whether it later completed, resumed or never reappeared.

    Flags are never retracted, so this report audits them. ``outcome`` is ``completed``, ``resumed``
    or ``gone``, or ``no_data`` if the stored observations do not cover the flag.
    """
    inputs = InputTables(spark, source)
    return flag_audit.classify_flag_outcomes(
        inputs.flags, inputs.observations, rule
    ).select(
        "trip_id", "route_id", "operator", "final_sequence", "final_seen", "outcome"
    )


def ghost_vehicle_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Report each flagged vehicle's position when its trip was lost, and whether it kept moving.

    Uses positions within 15 minutes of the loss. ``verdict`` is ``moving`` if the vehicle then
    moved more than 200 metres away, ``standing`` if not, and ``dark`` if it sent no more positions.
    """
    inputs = InputTables(spark, source)
    return flag_audit.get_vehicle_evidence(
        inputs.flags, inputs.read("vehicle_positions")
    )


def ghosts_in_outages(spark: SparkSession, source: str) -> DataFrame:
    """Summarize collector outages in the stored history and the flags each may have caused.

    An outage is a gap of more than five minutes in which no stop was first or last seen. A flag is
    suspect if its trip was last seen in the two minutes before an outage.
    """
    inputs = InputTables(spark, source)
    return outages.ghosts_in_outages(inputs.observations, inputs.flags)


def ghost_cause_attribution(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Attribute a likely cause to each flag, with supporting evidence and a confidence level.

    ``cause`` is ``false_alarm``, ``feed_outage``, ``short_working``, ``failed_tracker``,
    ``radio_dead_spot`` or ``cancelled_service``. Each requires a different fix. Flags older
    than the stored positions have less evidence and a lower ``confidence``.
    """
    inputs = InputTables(spark, source)
    return attribute_causes(
        inputs.flags,
        inputs.observations,
        inputs.read("vehicle_positions"),
        inputs.stop_counts,
        inputs.read("bus_stops"),
        study.as_of,
        rule,
    )
