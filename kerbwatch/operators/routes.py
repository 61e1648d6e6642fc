"""Build and apply the catalog of in-scope routes, their operators and spines (corridors)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    left,
    length,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from kerbwatch.settings import LEGACY_SPINE, UNKNOWN_OPERATOR


def route_catalog(route_lists: DataFrame, agencies: DataFrame) -> DataFrame:
    """Return one row per route with its spine, agency and operator. Later lists take precedence."""
    routes = (
        route_lists.groupBy("route_id")
        .agg(max_by(struct("spine", "agency_id"), "list_no").alias("entry"))
        .select("route_id", "entry.*")
        .fillna({"spine": LEGACY_SPINE})
    )
    return (
        fill_agency_from_prefix(routes, agencies)
        .join(agencies.select("agency_id", "operator"), "agency_id", "left")
        .fillna({"operator": UNKNOWN_OPERATOR})
        .select("route_id", "spine", "agency_id", "operator")
    )


def fill_agency_from_prefix(routes: DataFrame, agencies: DataFrame) -> DataFrame:
    """Fill a null ``agency_id`` with the lowest agency id whose prefix matches the route id, or ''.

    Exploding each route id into its prefixes makes this an equi-join.
    """
    max_prefix_length = when(col("agency_id").isNull(), length("route_id"))
    agency_prefixes = agencies.select("route_prefix", col("agency_id").alias("owner"))
    return (
        routes.withColumn("length", explode_outer(sequence(lit(0), max_prefix_length)))
        .withColumn("route_prefix", left("route_id", "length"))
        .join(agency_prefixes, "route_prefix", "left")
        .groupBy(*routes.columns)
        .agg(F.min("owner").alias("owner"))
        .withColumn("agency_id", coalesce("agency_id", "owner", lit("")))
        .drop("owner")
    )


def filter_in_scope(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Keep the rows whose ``route_id`` has an exact match in ``routes``."""
    return df.join(routes.select("route_id"), "route_id", "left_semi")


def with_route_labels(
    df: DataFrame, catalog: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Add each row's ``operator`` and ``spine``, dropping out-of-scope routes in the same join.

    With ``keep_unlisted``, unmatched rows are kept with null labels.
    """
    labels = catalog.select("route_id", "operator", "spine")
    return df.join(labels, "route_id", "left" if keep_unlisted else "inner")


def filter_legacy_cohort(df: DataFrame) -> DataFrame:
    """Keep the rows on routes unaffected by the redesign, for a fair comparison of operators."""
    return df.filter(col("spine") == LEGACY_SPINE)
