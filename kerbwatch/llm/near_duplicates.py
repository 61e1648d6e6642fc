"""Near-duplicate clustering using weighted MinHash LSH over TF-IDF shingles.

Exact duplicates are collapsed first. Two distinct texts share an edge if their signatures match on
a band and their exact weighted Jaccard similarity meets the threshold; clusters are the connected
components of that graph. Bucket sizes are not capped, and candidate pairs are never materialised:

1. Prune texts whose unique shingles alone keep them below the threshold, either globally or per
   bucket.
2. Compare each bucket member with the pivot, the most representative member. This resolves a group
   of near duplicates in linear time.
3. If a bucket still contains multiple clusters, compare members outside the largest cluster with
   all members, in blocks of bounded size (panels).

Null text is treated as empty, and texts are never truncated. Different texts with the same id
belong to the same cluster. A text whose only id is null is matched only with exact duplicates.
Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kerbwatch.llm.corpus import count_partitions
from kerbwatch.llm.exact_duplicates import ExactDuplicateGroups, drop_exact_duplicates
from kerbwatch.llm.kernels.arrays import GOLDEN_RATIO_64, mix64
from kerbwatch.llm.kernels.weighted_minhash import (
    SparseVectorSet,
    WeightedMinHashSampler,
    hash_bands,
)
from kerbwatch.llm.parcels import checkpoint_and_free_shuffle
from kerbwatch.llm.shingles import build_shingle_vectors
from kerbwatch.llm.tasks import Columns, map_groups, map_partitions, per_worker
from kerbwatch.scale.components import connected_components
from kerbwatch.scale.sizing import broadcast_if_small, lookup
from kerbwatch.session import checkpoint

_ROW_BYTES = 256
_MEMBERS_PER_PROBE = 32
_EDGES_PER_BATCH = 10_000
_EDGE_SCHEMA = "node long, neighbour long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, LSH misses 1 in 20,000 pairs that are exactly at the threshold.
    ``tile_bytes`` and ``links_per_task`` limit per-task memory and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5
    tile_bytes: int = 4 << 20
    links_per_task: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``kept`` for each row.

    Duplicate rows get the same result. Other columns are dropped.
    """
    exact_groups = ExactDuplicateGroups(docs.select("doc_id", "text"))
    duplicates_df = _find_duplicate_texts(exact_groups.survivors(), similarity)
    return (
        exact_groups.marked()
        .join(
            lookup(duplicates_df.withColumnRenamed("doc_id", "keep_id")),
            "keep_id",
            "left",
        )
        .select("doc_id", coalesce("class_id", "keep_id").alias("class_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one copy of the row with the smallest id in each cluster, preserving all columns.

    If different texts share that id, all of them are kept.
    """
    distinct_df = drop_exact_duplicates(docs)
    duplicates_df = lookup(
        _find_duplicate_texts(distinct_df, similarity).select("doc_id")
    )
    return distinct_df.join(
        duplicates_df, distinct_df["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def _find_duplicate_texts(
    distinct_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for texts whose cluster contains a smaller id."""
    valid_df = distinct_df.filter(col("doc_id").isNotNull())
    vectors_df = checkpoint_and_free_shuffle(
        build_shingle_vectors(valid_df, similarity.shingle_words, similarity.threshold)
    )
    members_df = _assign_lsh_buckets(vectors_df, similarity)
    is_pivot = col("doc_id") == col("pivot")

    pivot_groups_df = members_df.select(
        col("pivot").alias("group"),
        "doc_id",
        "size",
        col("doc_id").alias("label"),
        is_pivot.alias("probe"),
    )
    pivot_edges_df = _build_similarity_edges(
        pivot_groups_df.distinct(), vectors_df, similarity
    )
    labels_df = _find_connected_components(
        pivot_edges_df, similarity.links_per_task
    ).toDF("doc_id", "label")

    non_pivots_df = members_df.filter(~is_pivot).join(
        broadcast_if_small(labels_df), "doc_id", "left"
    )
    unresolved_df = _filter_multi_cluster_buckets(
        non_pivots_df.withColumn("label", coalesce("label", "doc_id"))
    )
    cluster_edges_df = _build_similarity_edges(unresolved_df, vectors_df, similarity)
    merges_df = _find_connected_components(
        cluster_edges_df, similarity.links_per_task
    ).toDF("label", "merged")

    clusters_df = checkpoint(
        labels_df.unionByName(merges_df.select(col("label").alias("doc_id"), "label"))
        .distinct()
        .join(broadcast_if_small(merges_df), "label", "left")
        .select("doc_id", coalesce("merged", "label").alias("label"))
    )
    min_ids_df = clusters_df.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return (
        clusters_df.join(lookup(min_ids_df), "label")
        .filter(col("doc_id") != col("class_id"))
        .select("doc_id", "class_id")
    )


def _find_connected_components(links: DataFrame, links_per_task: int) -> DataFrame:
    """Label each node in ``links`` with a representative node of its connected component.

    Edges are first reduced to star graphs in size-bounded shards, which saves contraction rounds.
    """
    num_shards = count_partitions(links.count(), links_per_task)
    sharded_df = links.withColumn(
        "shard", pmod(xxhash64("node", "neighbour"), num_shards)
    )
    stars_df = checkpoint_and_free_shuffle(
        map_groups(sharded_df, "shard", _reduce_to_stars, _EDGE_SCHEMA)
    )
    return (
        stars_df
        if num_shards == 1
        else checkpoint_and_free_shuffle(connected_components(stars_df))
    )


def _reduce_to_stars(links: pa.Table) -> Columns:
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for node, neighbour in zip(
        links["node"].to_pylist(), links["neighbour"].to_pylist()
    ):
        low, high = sorted((find_root(node), find_root(neighbour)))
        parents[high] = low
    return {"node": list(parents), "neighbour": list(map(find_root, parents))}


def _assign_lsh_buckets(
    vectors_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``size`` and ``pivot`` for buckets with multiple texts.

    Buckets with identical members are deduplicated.
    """
    schema = "doc_id long, total long, shared long, size long, buckets array<long>"
    hashed_df = checkpoint(
        map_partitions(
            vectors_df, partial(_compute_band_hashes, similarity=similarity), schema
        )
    )
    members_df = hashed_df.withColumn("bucket", explode("buckets")).drop("buckets")
    total, shared = col("total"), col("shared")
    buckets_df = (
        members_df.groupBy("bucket")
        .agg(
            count("*").alias("members"),
            F.sum(xxhash64("doc_id").cast("decimal(20, 0)")).alias("roster"),
            max_by("doc_id", struct(shared / total, "doc_id")).alias("pivot"),
            F.min(total).alias("lightest"),
        )
        .filter(col("members") > 1)
        .groupBy("roster", "pivot", "lightest")
        .agg(F.min("bucket").alias("bucket"))
        .drop("roster")
    )
    # Similarity upper bound: assume all shared weight overlaps the bucket's lowest-weight text.
    can_meet_threshold = (
        shared / (total + col("lightest") - shared) >= similarity.threshold
    )
    return checkpoint(
        members_df.join(lookup(buckets_df), "bucket")
        .filter(can_meet_threshold | (col("doc_id") == col("pivot")))
        .select("bucket", "doc_id", "size", "pivot")
    )


def _compute_band_hashes(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    for batch in batches:
        sampler = per_worker(
            WeightedMinHashSampler, similarity.bands * similarity.samples_per_band
        )
        vectors = batch.to_pylist()
        signatures = np.array(
            [sampler.sample(*_features(vector)) for vector in vectors]
        )
        yield {name: batch[name] for name in ("doc_id", "total", "shared")} | {
            "size": [2 * len(vector["keys"]) + _ROW_BYTES for vector in vectors],
            "buckets": list(hash_bands(signatures, similarity.bands)),
        }


def _features(vector: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return feature keys and weights.

    Shingles unique to the text are merged into one feature, which preserves all similarities.
    """
    keys = np.frombuffer(vector["keys"], np.uint64)
    weights = np.frombuffer(vector["weights"], np.int64)
    if unique_weight := vector["total"] - vector["shared"]:
        unique_key = mix64(
            np.array([vector["doc_id"]]).view(np.uint64) + GOLDEN_RATIO_64
        )
        return np.append(keys, unique_key), np.append(weights, unique_weight)
    return keys, weights


def _filter_multi_cluster_buckets(members_df: DataFrame) -> DataFrame:
    """Keep buckets with multiple clusters and mark members outside the largest one as probes."""
    multi_cluster_df = (
        members_df.groupBy("bucket", "label")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            count("*").alias("labels"), F.max(struct("size", "label")).alias("largest")
        )
        .filter(col("labels") > 1)
        .select("bucket", col("largest.label").alias("largest"))
    )
    return members_df.join(lookup(multi_cluster_df), "bucket").select(
        col("bucket").alias("group"),
        "doc_id",
        "size",
        "label",
        (col("label") != col("largest")).alias("probe"),
    )


def _build_similarity_edges(
    members_df: DataFrame, vectors_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build enough edges between labels to connect each probe to all similar members of its group.

    A group's probes and its full member set are separately hash-partitioned into tiles. A panel
    pairs one probe tile with one member tile. A small probe set is cheap to replicate, so its
    group's members are spread over many small tiles.
    """
    members_df = checkpoint(members_df)
    is_probe = col("probe")
    probe_bytes = F.sum(when(is_probe, col("size")))
    member_tile_bytes = least(
        probe_bytes * _MEMBERS_PER_PROBE, lit(similarity.tile_bytes)
    )
    tiling_df = members_df.groupBy("group").agg(
        ceil(probe_bytes / similarity.tile_bytes).alias("height"),
        ceil(F.sum("size") / member_tile_bytes).alias("width"),
    )
    height, width = col("height"), col("width")
    row = pmod(xxhash64("doc_id"), height)
    column = pmod(xxhash64("doc_id"), width)
    member_panels = sequence(column, height * width - 1, width)
    probe_panels = sequence(row * width, row * width + width - 1)
    panels = when(is_probe, array_union(member_panels, probe_panels)).otherwise(
        member_panels
    )
    panel_rows_df = (
        members_df.join(lookup(tiling_df), "group")
        .withColumn("panel", explode(panels))
        .withColumn("probe", is_probe & (floor(col("panel") / width) == row))
        .join(vectors_df.hint("merge"), "doc_id")
        .select("group", "panel", "label", "probe", "total", "keys", "weights")
        .repartition("group", "panel")
        .sortWithinPartitions("group", "panel")
    )
    compare = partial(_compare_panels, threshold=similarity.threshold)
    return checkpoint_and_free_shuffle(
        map_partitions(panel_rows_df, compare, _EDGE_SCHEMA)
    )


def _compare_panels(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    panels = (list(panel) for _, panel in groupby(rows, itemgetter("group", "panel")))
    edges = (
        edge for panel in panels for edge in _find_spanning_edges(panel, threshold)
    )
    while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield dict(zip(("node", "neighbour"), zip(*edge_batch)))


def _find_spanning_edges(
    panel: list[dict], threshold: float
) -> Iterator[tuple[int, int]]:
    keys, weights, totals, labels, probe_flags = (
        [row[name] for row in panel]
        for name in ("keys", "weights", "total", "label", "probe")
    )
    vectors = SparseVectorSet(keys, weights, totals)
    labels = np.array(labels)
    for probe_idx in np.flatnonzero(probe_flags):
        probe_label = int(labels[probe_idx])
        in_other_cluster = labels != probe_label
        if not in_other_cluster.any():
            return
        for label in set(
            labels[
                in_other_cluster & (vectors.similarities(probe_idx) >= threshold)
            ].tolist()
        ):
            labels[labels == label] = probe_label
            yield probe_label, label
