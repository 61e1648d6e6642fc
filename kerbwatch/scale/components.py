"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from kerbwatch.session import checkpoint

_STEPS_PER_DRAW = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected (``node``, ``neighbour``) edge list.

    Returns ``node`` and ``component``, the id of a representative node of its component.
    Each step maps every node to the lowest-hashing node among itself and its neighbours. This
    shrinks any graph, including chains, by a constant factor, so the step count is logarithmic.
    Each hash seed is reused for a few steps so that a star graph of any size contracts in two.
    """
    edges = edges.select("node", "neighbour")
    active_edges = checkpoint(edges.union(edges.select("neighbour", "node")).distinct())
    labels = active_edges.select("node", col("node").alias("component")).distinct()
    for step in count():
        if active_edges.filter(col("node") != col("neighbour")).isEmpty():
            return labels
        candidate_hash = xxhash64("candidate", lit(step // _STEPS_PER_DRAW))
        representatives = checkpoint(
            active_edges.select(
                "node", explode(array("node", "neighbour")).alias("candidate")
            )
            .groupBy(col("node").alias("follower"))
            .agg(min_by("candidate", candidate_hash).alias("leader"))
        )
        labels = _relabel_nodes(labels, "component", representatives)
        contracted = _relabel_nodes(
            _relabel_nodes(active_edges, "node", representatives),
            "neighbour",
            representatives,
        )
        active_edges = checkpoint(
            contracted.filter(col("node") != col("neighbour")).distinct()
        )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    return (
        df.join(representatives.withColumnRenamed("follower", column), column, "left")
        .withColumn(column, coalesce("leader", column))
        .select(*df.columns)
    )
