"""Near-duplicate clustering with Order MinHash, verified by banded alignment.

Two texts are connected by an edge if they share a sketch and their shingle sequences meet the similarity threshold,
where similarity is one minus the edit distance divided by the longer length. Clusters are the connected components
of this graph, computed without enumerating all pairs in a bucket:

1. Collapse texts with identical word sequences into one node.
2. Align each node with the hub of each of its buckets. The connected components are the initial clusters.
3. Find the remaining edges, which can only be in buckets that span several clusters. Similar texts must share one of
   their rarest shingles (prefix filtering), so joining on those finds every such edge while skipping large groups of
   texts that only share a passage.
4. Merge clusters connected by at least one edge. If the prefix join would be large, sampled passes merge clusters
   first, and a final full pass covers all pairs from the clusters that are still separate.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.alignment import is_within_edit_distance
from aerolag.llm.arrays import split_batches
from aerolag.llm.components import find_connected_components
from aerolag.llm.corpus import KEY, KEY_SCHEMA, key_columns, select_keyed_texts
from aerolag.llm.order_minhash import Shingles
from aerolag.llm.packed import Batches
from aerolag.llm.scratch import materialize

_BLOCK_BYTES = 2**19
_EPSILON = 1e-9
_TRIAL_GROWTH = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    With the defaults, the probability that an edited copy shares no sketch with its original is about 1 in 4,000 at
    the threshold, and about 1 in 30 million at a shingle Jaccard similarity of 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketches: int = 24
    sketch_length: int = 3

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sketches, self.sketch_length) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes positive"
            )

    def needed_overlap(self, length: Column) -> Column:
        return F.ceil(length * self.threshold - _EPSILON)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its cluster) and ``class_size`` (cluster row count).

    Case and whitespace are ignored. Texts shorter than a shingle only match texts with the same words. Null, empty
    and blank texts form one cluster. Duplicate rows are all counted. Rows with a null id are clustered normally, and
    a cluster containing only such rows has a null ``class_id``. Empty input produces an empty result.
    """
    assignments = _assign_clusters(docs, config)
    clusters = assignments.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return assignments.join(materialize(clusters, "near-classes"), "root").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified row of ``docs`` per cluster, keeping the smallest id (nulls last)."""
    min_key = F.min(F.struct(F.col("doc_id").isNull(), F.struct(*KEY).alias("key")))
    canonical_keys = (
        _assign_clusters(docs, config).groupBy("root").agg(min_key["key"].alias("key"))
    )
    keyed_docs = docs.select(
        F.struct(*key_columns()).alias("key"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    )
    deduplicated = keyed_docs.withColumn("repeat", row_number).filter(
        F.col("repeat") == 1
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key and the ``root`` node that identifies its cluster."""
    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    sketches = materialize(_compute_sketches(texts, config), "sketches")
    representative = F.min(
        F.struct(F.struct(*KEY).alias("key"), "length", "sketch")
    ).alias("example")
    nodes = sketches.groupBy("digest").agg(representative).select("digest", "example.*")
    nodes = materialize(
        nodes.sortWithinPartitions("digest").withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "wordings",
    )

    candidates = _find_candidates(nodes, texts)
    hub_edges = materialize(
        _aligned(_build_hub_pairs(candidates, config), candidates, config), "hub-links"
    )
    clusters = find_connected_components(hub_edges)
    roots = _merge_clusters(
        clusters, _find_unresolved_candidates(candidates, clusters), config
    )

    digest_roots = nodes.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root")
    )
    return sketches.join(digest_roots, "digest").select(*KEY, "root")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _BLOCK_BYTES):
            shingles = Shingles(batch["text"], config.shingle_words)
            sketches = shingles.sketches(config.sketches, config.sketch_length)
            digests = [
                hashlib.blake2b(hashes, digest_size=16).digest()
                for hashes in shingles.per_text(shingles.hashes)
            ]
            sketch_columns = {
                "digest": digests,
                "length": shingles.counts,
                "sketch": list(sketches),
            }
            yield pa.record_batch({name: batch[name] for name in KEY} | sketch_columns)

    return texts.mapInArrow(
        sketch_batches, f"{KEY_SCHEMA}, digest binary, length long, sketch array<long>"
    )


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select("node", *columns, F.explode("sketch").alias("bucket"))


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their text, shared sketches and total bucket size (``centrality``)."""
    members = _explode_buckets(nodes)
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter(F.col("count") > 1), "shared-buckets"
    )
    collisions = members.join(shared_buckets, "bucket").groupBy("node")
    collisions = collisions.agg(
        F.sum("count").alias("centrality"), F.collect_list("bucket").alias("sketch")
    )
    candidate_nodes = collisions.join(nodes.select("node", "key", "length"), "node")
    joined = texts.select(F.struct(*KEY).alias("key"), "text").join(
        candidate_nodes, "key"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("node"))
    return materialize(
        joined.withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
        .drop("key", "repeat"),
        "candidates",
    )


def _build_hub_pairs(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each node (``left``) with the highest-centrality member (``right``) of each of its buckets."""
    members = _explode_buckets(candidates, "centrality", "length")
    hubs = materialize(
        members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node", "length")).alias("hub")
        ),
        "hubs",
    )
    pairs = members.join(hubs, "bucket").filter(F.col("node") != F.col("hub.node"))
    length_filter = F.least("length", "hub.length") >= config.needed_overlap(
        F.greatest("length", "hub.length")
    )
    return (
        pairs.filter(length_filter)
        .select(F.col("node").alias("left"), F.col("hub.node").alias("right"))
        .distinct()
    )


def _with_cluster(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return (
        df.join(clusters, "node", "left")
        .withColumn("team", F.coalesce("root", "node"))
        .drop("root")
    )


def _find_unresolved_candidates(
    candidates: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return candidates and their cluster id (``team``) from multi-cluster buckets that still have unchecked pairs."""
    members = _explode_buckets(_with_cluster(candidates, clusters), "team")
    is_unresolved = ((F.count("*") > 2) & (F.min("team") != F.max("team"))).alias(
        "mixed"
    )
    buckets = materialize(
        members.groupBy("bucket").agg(is_unresolved).filter("mixed"), "mixed-buckets"
    )
    unresolved = (
        members.join(buckets, "bucket", "left_semi").select("node", "team").distinct()
    )
    return materialize(candidates.join(unresolved, "node"), "contested")


def _merge_clusters(
    clusters: DataFrame, unresolved: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Merge all clusters connected by an edge and return the ``root`` of each ``node``.

    Each pass samples one in ``stride`` nodes on one side of the join, so the first pass costs about as much as
    scanning the prefix shingles. The final pass has a stride of one and is exhaustive.
    """
    prefixes = _select_prefix_shingles(unresolved, config)
    pair_budget = max(prefixes.count(), 1)
    while True:
        cross_cluster = _find_cross_cluster_shingles(prefixes)
        stride = math.ceil(
            (cross_cluster.agg(F.sum("pairs")).first()[0] or 0) / pair_budget
        )
        if stride:
            pairs = _find_prefix_pairs(prefixes, cross_cluster, stride, config)
            edges = materialize(_aligned(pairs, unresolved, config), "team-links")
            clusters = (
                clusters
                if edges.isEmpty()
                else find_connected_components(edges.union(clusters))
            )
        if stride <= 1:
            return clusters
        prefixes = materialize(_with_cluster(prefixes, clusters), "rare-shingles")
        pair_budget *= _TRIAL_GROWTH


def _select_prefix_shingles(
    unresolved: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Select each node's rarest shared shingles for prefix filtering.

    ``overlap`` is the maximum possible overlap with a text that shares no rarer shingle. A shingle is kept only if
    this bound meets the threshold.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _BLOCK_BYTES):
            shingles = Shingles(batch["text"], config.shingle_words)
            node_ids = np.repeat(batch["node"].to_numpy(), shingles.counts)
            yield pa.record_batch(
                {"node": node_ids, "shingle": shingles.labelled.view(np.int64)}
            )

    node_shingles = unresolved.select("node", "text").mapInArrow(
        explode_shingles, "node long, shingle long"
    )
    shared_shingles = materialize(
        node_shingles.groupBy("shingle").count().filter(F.col("count") > 1),
        "shared-shingles",
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    ranked = node_shingles.join(shared_shingles, "shingle").withColumn(
        "overlap", F.row_number().over(frequency_window)
    )
    prefixes = ranked.join(unresolved.select("node", "length", "team"), "node").drop(
        "count"
    )
    return materialize(
        prefixes.filter(F.col("overlap") >= config.needed_overlap(F.col("length"))),
        "rare-shingles",
    )


def _find_cross_cluster_shingles(prefixes: DataFrame) -> DataFrame:
    """Return shingles that span clusters, with their most frequent cluster (``leader``) and estimated ``pairs``."""
    total_count = F.sum("count")
    top_cluster = F.max(F.struct("count", "team"))
    shingles = prefixes.groupBy("shingle", "team").count().groupBy("shingle")
    shingles = shingles.agg(
        top_cluster["team"].alias("leader"),
        ((total_count - top_cluster["count"]) * total_count).alias("pairs"),
    )
    return materialize(shingles.filter(F.col("pairs") > 0), "disputed-shingles")


def _find_prefix_pairs(
    prefixes: DataFrame, cross_cluster: DataFrame, stride: int, config: SimilarityConfig
) -> DataFrame:
    """Return cross-cluster pairs whose overlap bound at their rarest shared shingle meets the threshold."""
    # A shingle's most frequent cluster is never self-joined, so the cost is linear in the size of that cluster.
    minority_nodes = prefixes.join(cross_cluster.drop("pairs"), "shingle").filter(
        F.col("team") != F.col("leader")
    )
    sampled_nodes = prefixes.filter(F.xxhash64("node") % stride == 0)
    # AQE only splits a skewed shingle when both join sides are fresh shuffles, so each join runs as a separate step.
    pairs = (
        materialize(minority_nodes, "outsiders")
        .alias("one")
        .join(sampled_nodes.alias("other"), "shingle")
    )
    pairs = pairs.filter(
        (F.col("one.team") < F.col("other.team"))
        | (F.col("other.team") == F.col("leader"))
    )
    min_overlap = config.needed_overlap(F.greatest("one.length", "other.length"))
    pairs = pairs.filter(F.least("one.overlap", "other.overlap") >= min_overlap)
    node_columns = ("one.node", "other.node")
    return pairs.select(
        F.least(*node_columns).alias("left"), F.greatest(*node_columns).alias("right")
    ).distinct()


def _aligned(pairs: DataFrame, nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the pairs that share a sketch and pass the edit distance check."""

    def filter_similar_pairs(batches: Batches) -> Batches:
        for batch in split_batches(batches, "left_text", _BLOCK_BYTES):
            left, right = (
                Shingles(batch[side], config.shingle_words)
                for side in ("left_text", "right_text")
            )
            yield batch.select(["left", "right"]).filter(
                pa.array(_verify_similarity(left, right, config.threshold))
            )

    for side in ("left", "right"):
        side_nodes = nodes.select("node", "sketch", "text").toDF(
            side, f"{side}_sketch", f"{side}_text"
        )
        pairs = pairs.join(side_nodes, side)
    collisions = pairs.filter(F.arrays_overlap("left_sketch", "right_sketch")).drop(
        "left_sketch", "right_sketch"
    )
    return collisions.mapInArrow(filter_similar_pairs, "left long, right long")


def _verify_similarity(
    left: Shingles, right: Shingles, threshold: float
) -> Iterator[bool]:
    per_text_arrays = (
        side.per_text(values)
        for side in (left, right)
        for values in (side.hashes, side.labelled)
    )
    for left_hashes, left_labelled, right_hashes, right_labelled in zip(
        *per_text_arrays
    ):
        max_length = max(len(left_hashes), len(right_hashes))
        max_edits = int(max_length * (1 - threshold) + _EPSILON)
        # Each unmatched shingle costs an edit, so this lower bound rejects most false positives cheaply.
        min_edits = max_length - len(
            np.intersect1d(left_labelled, right_labelled, assume_unique=True)
        )
        yield min_edits <= max_edits and is_within_edit_distance(
            left_hashes, right_hashes, max_edits
        )
