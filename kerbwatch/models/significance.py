"""Significance tests for the difference in delay between the two operators.

Delays within a run are correlated, so treating stops as independent would overstate significance.
The sampling unit is therefore a whole run.
"""

from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    percentile,
    rint,
    sequence,
    sqrt,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from kerbwatch.functions.clock import day_period, is_weekday
from kerbwatch.operators.delays import (
    DELAY_COLUMN,
    PERIODS,
    RUSH_PERIODS,
    filter_reported_delays,
)
from kerbwatch.operators.runs import RUN_KEY
from kerbwatch.scale.sizing import repartition_if_small
from kerbwatch.session import checkpoint
from kerbwatch.settings import DEFAULT_STUDY, Study

RESAMPLES = 1000

_SIDES = ("subject", "base")
_POISSON_TERMS = 16

# Resampled delays are summed as fixed-point integers, so summation order cannot affect the result.
_TICKS_PER_SECOND = 1 << 14


def build_run_samples(
    observations: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return ``side``, ``period`` and mean ``delay`` for each weekday run of the two operators."""
    side = when(col("operator") == study.subject, "subject").otherwise("base")
    return (
        filter_reported_delays(observations)
        .filter(is_weekday("service_date") & (col("trip_id") != ""))
        .filter(col("operator").isin(study.subject, study.base))
        .groupBy(side.alias("side"), *RUN_KEY)
        .agg(
            avg(DELAY_COLUMN).alias("delay"),
            day_period(F.min("first_seen_at"), study).alias("period"),
        )
    )


def welch_test(samples: DataFrame) -> DataFrame:
    """Compute Welch's t-statistic (subject minus base) and its degrees of freedom per period."""
    aggregates = []
    for side in _SIDES:
        delay = _when_side(side, col("delay"))
        # Merging partial variances of equal values can leave floating-point error instead of 0.
        variance = var_samp(delay) * (F.min(delay) < F.max(delay)).cast("int")
        aggregates += [
            F.count(delay).alias(f"{side}_runs"),
            avg(delay).alias(f"{side}_mean"),
            try_divide(variance, F.count(delay)).alias(f"{side}_error"),
        ]
    diff_variance = col("subject_error") + col("base_error")
    subject_term, base_term = (
        try_divide(col(f"{side}_error") ** 2, col(f"{side}_runs") - 1)
        for side in _SIDES
    )
    return _fill_missing_periods(
        samples.groupBy("period").agg(*aggregates), PERIODS
    ).select(
        "period",
        "subject_runs",
        "base_runs",
        "subject_mean",
        "base_mean",
        try_divide(col("subject_mean") - col("base_mean"), sqrt(diff_variance)).alias(
            "t_value"
        ),
        try_divide(diff_variance**2, subject_term + base_term).alias(
            "degrees_of_freedom"
        ),
    )


def bootstrap_ratio(
    samples: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Estimate the subject/base mean delay ratio per rush period, with a 95% percentile interval.

    Uses the Poisson bootstrap: each run gets a Poisson(1) weight in each resample, so partitions
    are resampled independently. Weights come from a hash of the run, so results are reproducible.
    """
    rush_samples = checkpoint(
        samples.filter(col("period").isin(*RUSH_PERIODS)).select(
            "period",
            "side",
            "delay",
            xxhash64(lit(seed), "side", *RUN_KEY).alias("run"),
        )
    )
    decimal_delay = col("delay").cast("decimal(26,15)")
    means = (avg(_when_side(side, decimal_delay)).cast("double") for side in _SIDES)
    point_estimate = rush_samples.groupBy("period").agg(
        *(
            F.count(_when_side(side, decimal_delay)).alias(f"{side}_runs")
            for side in _SIDES
        ),
        try_divide(*means).alias("delay_ratio"),
    )
    weight = col("weight")
    bounds = percentile("ratio", [0.025, 0.975])
    interval = (
        repartition_if_small(rush_samples, "run")
        .withColumn("ticks", rint(col("delay") * _TICKS_PER_SECOND).cast("long"))
        .withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .withColumn("draw", xxhash64("run", "resample"))
        .withColumn("weight", _uniform_to_poisson(col("draw")))
        .groupBy("period", "resample", "side")
        .agg(try_divide(F.sum(weight * col("ticks")), F.sum(weight)).alias("mean"))
        .groupBy("period", "resample")
        .agg(
            try_divide(
                *(F.max(_when_side(side, col("mean"))) for side in _SIDES)
            ).alias("ratio")
        )
        .groupBy("period")
        .agg(bounds[0].alias("ratio_low"), bounds[1].alias("ratio_high"))
    )
    has_ratio = col("delay_ratio").isNotNull()
    return _fill_missing_periods(
        point_estimate.join(interval, "period"), RUSH_PERIODS
    ).withColumns(
        {name: when(has_ratio, col(name)) for name in ("ratio_low", "ratio_high")}
    )


def _when_side(side: str, value: Column) -> Column:
    return when(col("side") == side, value)


def _uniform_to_poisson(draw: Column) -> Column:
    """Map a uniform 64-bit ``draw`` to a Poisson(1) count using the inverse CDF."""
    cdf = accumulate(exp(-1) / factorial(count) for count in range(_POISSON_TERMS))
    first_bound, *remaining_bounds = (
        int((probability - 0.5) * 2**64) for probability in cdf
    )
    count_expr = when(draw < first_bound, 0)
    for count, bound in enumerate(remaining_bounds, start=1):
        count_expr = count_expr.when(draw < bound, count)
    return count_expr.otherwise(_POISSON_TERMS)


def _fill_missing_periods(stats: DataFrame, periods: tuple[str, ...]) -> DataFrame:
    all_periods = stats.sparkSession.tvf.explode(lit(list(periods))).toDF("period")
    return all_periods.join(stats, "period", "left").fillna(
        {f"{side}_runs": 0 for side in _SIDES}
    )
