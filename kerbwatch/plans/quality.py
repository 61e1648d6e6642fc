"""Data quality reports on feed health and stored table coverage."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.inputs import InputTables
from kerbwatch.operators import coverage, feed_health, outages


def feed_outages(spark: SparkSession, source: str) -> DataFrame:
    """Find intervals in which a feed delivered no data, and count the missed polls in each.

    Trips that end during an outage look like ghosts, so check this report before trusting a spike
    in flags.
    """
    return outages.feed_outages(InputTables(spark, source).read("feed_entities"))


def feed_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate, late, incomplete and conflicting feed entities per hour.

    Two entities conflict if they reference the same trip or vehicle in the same poll. Only one of
    them can be stored.
    """
    return feed_health.compute_feed_quality(
        InputTables(spark, source).read("feed_entities")
    )


def unlisted_routes(spark: SparkSession, source: str) -> DataFrame:
    """Find ids dropped by the route filter, so new or misspelt ones can be added to the lists.

    ``near_match`` is a listed id that differs only in case or in leading or trailing spaces.
    """
    inputs = InputTables(spark, source)
    return feed_health.unlisted_routes(
        inputs.read("feed_entities"), inputs.read("route_lists")
    )


def observation_null_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the null rate of each optional observation field, to show which are usable."""
    return coverage.compute_null_rates(InputTables(spark, source).observations)


def collection_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the routes, trips, rows and dates collected, per operator and overall."""
    return coverage.summarize_coverage(InputTables(spark, source).observations)


def trip_id_reuse(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often each operator reuses a trip id across days.

    An id is flagged only once, so heavier reuse makes the flag rate per id less meaningful.
    """
    return coverage.trip_id_reuse(InputTables(spark, source).observations)


def approx_distinct_trips(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily and cumulative distinct trip ids per operator, to track id rotation."""
    return coverage.estimate_distinct_trip_growth(
        InputTables(spark, source).observations
    )
