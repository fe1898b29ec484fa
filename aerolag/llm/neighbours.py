"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Vectors are mapped onto a sphere, where a larger inner product means a shorter distance, and sorted along several
curves. Spark range-partitions each ordering and splits it into blocks. Each query is scored against a window of blocks
around its position on every curve, and the top hits from all windows are merged and ranked by exact score.

The required window size depends on the data, so it is estimated: a bounded sample of the queries is answered by
brute force, and the windows are sized to reach the target recall on that sample.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import counts_to_offsets, concat_ranges
from aerolag.llm.hilbert import curve_keys
from aerolag.llm.packed import Batches
from aerolag.llm.scratch import materialize
from aerolag.operators.ranking import first_positions, with_global_row_numbers

log = logging.getLogger(__name__)

_TOP_K_SCHEMA = "point long, best array<struct<cost:double,vec_id:long,point:long>>"
_SCORES_PER_BATCH = 2**20
_MAX_BLOCK_ROWS = 8192


@dataclass(frozen=True)
class CurveConfig:
    """Search settings: ``count`` curves in ``axes`` dimensions, tuned to a target ``recall`` on ``sample`` queries."""

    count: int = 8
    axes: int = 10
    recall: float = 0.95
    sample: int = 200


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the ``recall`` measured on the sample and the fraction of a curve in each window."""

    neighbours: DataFrame
    recall: float
    window_share: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    config: CurveConfig = CurveConfig(),
) -> SearchResult:
    """Find the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based ``rank``, ``vec_id``
    and the exact double-precision ``score``; ties are broken by the smaller id. Rows with a null id are ignored, as
    are vectors that are null, all zeros or contain a null or non-finite component. Shorter vectors are zero-padded,
    and duplicate ids keep the lexicographically greatest vector. The result is empty if either input is empty.
    """
    if k < 1 or not 0 < config.recall <= 1:
        raise ValueError(
            "At least one neighbour must be asked for, with a recall above 0 and at most 1"
        )
    valid_df = materialize(
        _select_valid_vectors(vectors, asking=False).union(
            _select_valid_vectors(queries, asking=True)
        ),
        "vectors",
    )
    # Keep k + 1 hits at every step, because a query may match itself.
    max_hits = k + 1
    points = _deduplicate_vectors(valid_df, max_hits)
    num_points, dim = points.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    block_rows = min(2 * math.isqrt(num_points) + max_hits, _MAX_BLOCK_ROWS)
    last_block = max(num_points - 1, 0) // block_rows
    blocks = _assign_curve_blocks(points, dim, config, num_points, block_rows)
    radius, recall = _estimate_search_radius(points, blocks, dim, max_hits, config)
    log.info(
        "Windows of %d among %d blocks have a recall of %.3f on the sample",
        2 * radius + 1,
        last_block + 1,
        recall,
    )

    results = materialize(
        _search_blocks(points, blocks, dim, max_hits, radius, last_block), "neighbours"
    )
    # Fall back to a full scan of the first curve for queries with too few hits.
    num_candidates = (
        points.filter(~F.col("asking")).agg(F.sum(F.size("ids"))).first()[0] or 0
    )
    complete = results.filter(F.size("best") >= min(max_hits, num_candidates))
    remaining = points.join(complete, "point", "left_anti")
    if not remaining.filter("asking").isEmpty():
        results = complete.union(
            _search_blocks(
                remaining,
                blocks.filter("curve = 0"),
                dim,
                max_hits,
                last_block,
                last_block,
            )
        )

    query_results = valid_df.filter("asking").join(
        points.filter("asking").join(results, "point"), "vector"
    )
    top_k = F.slice(
        F.filter("best", lambda hit: hit["vec_id"] != F.col("vec_id")), 1, k
    )
    hits = query_results.select(
        F.col("vec_id").alias("query_id"), F.posexplode(top_k).alias("rank", "hit")
    )
    score = (0.0 - F.col("hit.cost")).alias("score")
    neighbours = hits.select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", score
    )
    return SearchResult(
        neighbours, recall, min((2 * radius + 1) / (last_block + 1), 1.0)
    )


def _select_valid_vectors(vectors: DataFrame, asking: bool) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    valid_by_id = vectors.filter(F.col("vec_id").isNotNull() & is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return valid_by_id.agg(F.max(vector).alias("vector"), F.lit(asking).alias("asking"))


def _deduplicate_vectors(df: DataFrame, max_hits: int) -> DataFrame:
    """Deduplicate query and candidate vectors separately. Duplicates always tie, so keep only the smallest ``ids``."""
    top_rows = first_positions(df, ["asking", "vector"], ["vec_id"], max_hits)
    points = top_rows.groupBy("asking", "vector").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")
    )
    numbered = points.sortWithinPartitions("asking", "ids").withColumn(
        "point", F.monotonically_increasing_id()
    )
    return materialize(numbered, "distinct-vectors")


def _assign_curve_blocks(
    points: DataFrame, dim: int, config: CurveConfig, num_points: int, block_rows: int
) -> DataFrame:
    """Assign each point to a ``block`` on every ``curve``."""
    norm = F.aggregate("vector", F.lit(0.0), F.hypot)
    max_norm = points.filter(~F.col("asking")).agg(F.max(norm)).first()[0] or 1.0

    def compute_keys(batches: Batches) -> Batches:
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dim)
            norms = np.hypot.reduce(np.abs(matrix), axis=1)
            scale = np.where(np.asarray(batch["asking"]), norms, max_norm)
            augmented = np.column_stack(
                [
                    matrix / scale[:, None],
                    np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0)),
                ]
            )
            for curve in range(config.count):
                keys = curve_keys(augmented, curve, config.axes)
                yield pa.record_batch(
                    {
                        "curve": np.full(len(batch), curve),
                        "key": keys,
                        "point": batch["point"],
                    }
                )

    keys = points.mapInArrow(compute_keys, "curve long, key long, point long")
    block = F.floor(
        (F.col("position") - 1 - F.col("curve") * num_points) / block_rows
    ).alias("block")
    return materialize(
        with_global_row_numbers(keys, keys.columns).select("point", "curve", block),
        "curve-places",
    )


def _estimate_search_radius(
    points: DataFrame, blocks: DataFrame, dim: int, max_hits: int, config: CurveConfig
) -> tuple[int, float]:
    """Return the search radius in blocks that meets the target recall on a query sample, and the recall achieved."""
    sample = (
        points.filter("asking")
        .orderBy(F.xxhash64("ids"))
        .limit(config.sample)
        .toArrow()
    )

    def score_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            yield from _compute_top_k(
                sample, pa.Table.from_batches([batch]), dim, max_hits
            )

    exact_hits = _merge_top_k(
        points.filter(~F.col("asking")).mapInArrow(score_brute_force, _TOP_K_SCHEMA),
        max_hits,
    )
    exact_hits = exact_hits.join(points.select("point", "ids"), "point").select(
        "point", "ids", F.explode("best").alias("hit")
    )
    exact_hits = exact_hits.filter(F.col("hit.vec_id") != F.col("ids")[0]).select(
        "point", F.col("hit.point").alias("neighbour")
    )
    pairs = exact_hits.join(blocks, "point").join(
        blocks.toDF("neighbour", "curve", "their_block"), ["neighbour", "curve"]
    )
    gaps = pairs.groupBy("point", "neighbour").agg(
        F.min(F.abs(F.col("block") - F.col("their_block"))).alias("gap")
    )
    gaps = sorted(row.gap for row in gaps.collect()) or [0]
    radius = max(gaps[math.ceil(config.recall * len(gaps)) - 1], 1)
    return radius, sum(gap <= radius for gap in gaps) / len(gaps)


def _search_blocks(
    points: DataFrame,
    blocks: DataFrame,
    dim: int,
    max_hits: int,
    radius: int,
    last_block: int,
) -> DataFrame:
    """Return the top hits (``best``) for each query point within ``radius`` blocks of its own block."""

    def score_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _compute_top_k(queries, candidates, dim, max_hits), _top_k_arrow_schema()
        )

    def select_with_blocks(asking: bool) -> DataFrame:
        joined = points.filter(F.col("asking") == asking).join(blocks, "point")
        return joined.select(
            *(
                F.col(name).alias(name)
                for name in ("curve", "block", "point", "vector", "ids")
            )
        )

    block = F.col("block")
    block_range = F.sequence(
        F.greatest(block - radius, F.lit(0)), F.least(block + radius, F.lit(last_block))
    )
    queries = (
        select_with_blocks(True)
        .drop("ids")
        .withColumn("block", F.explode(block_range))
        .groupBy("curve", "block")
    )
    candidates = select_with_blocks(False).groupBy("curve", "block")
    return _merge_top_k(
        queries.cogroup(candidates).applyInArrow(score_block, _TOP_K_SCHEMA), max_hits
    )


def _merge_top_k(partial_hits: DataFrame, max_hits: int) -> DataFrame:
    """Merge each point's partial top-k lists. Salted two-stage aggregation limits group size in wide searches."""
    top_k = F.slice(
        F.array_distinct(F.sort_array(F.flatten(F.collect_list("best")))), 1, max_hits
    ).alias("best")
    return (
        partial_hits.groupBy("point", F.pmod(F.hash("best"), 16))
        .agg(top_k)
        .groupBy("point")
        .agg(top_k)
    )


def _top_k_arrow_schema() -> pa.Schema:
    hit_type = pa.struct(
        {"cost": pa.float64(), "vec_id": pa.int64(), "point": pa.int64()}
    )
    return pa.schema({"point": pa.int64(), "best": pa.list_(hit_type)})


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _compute_top_k(
    queries: pa.Table, candidates: pa.Table, dim: int, max_hits: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits among the candidates. A hit's ``cost`` is its negated score."""
    if not len(candidates) or not len(queries):
        return
    candidate_matrix = _to_matrix(candidates["vector"].combine_chunks(), dim)
    ids = candidates["ids"].combine_chunks()
    id_counts = ids.value_lengths().to_numpy()
    kth = min(max_hits, len(candidate_matrix))
    for batch in queries.to_batches(_SCORES_PER_BATCH // len(candidate_matrix) + 1):
        query_matrix = _to_matrix(batch["vector"], dim)
        scores = query_matrix @ candidate_matrix.T
        # Matrix multiplication rounding is not reproducible, so rescore hits near or above the cutoff in component order.
        tolerance = (
            1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(candidate_matrix).max()
        )
        query_idx, hit_idx = np.nonzero(
            scores >= (np.partition(scores, -kth, axis=1)[:, -kth] - tolerance)[:, None]
        )
        cost = np.zeros(len(query_idx))
        for component in range(dim):
            cost -= (
                query_matrix[query_idx, component]
                * candidate_matrix[hit_idx, component]
            )

        vec_id = ids.flatten().to_numpy()[
            concat_ranges(counts_to_offsets(id_counts)[hit_idx], id_counts[hit_idx])
        ]
        query_idx, cost, hit_idx = (
            np.repeat(column, id_counts[hit_idx])
            for column in (query_idx, cost, hit_idx)
        )
        counts = np.bincount(query_idx, minlength=len(query_matrix))
        top_idx = np.lexsort((vec_id, cost, query_idx))[
            concat_ranges(counts_to_offsets(counts)[:-1], counts.clip(max=max_hits))
        ]
        fields = [
            cost[top_idx],
            vec_id[top_idx],
            candidates["point"].to_numpy()[hit_idx[top_idx]],
        ]
        hits = pa.StructArray.from_arrays(fields, ["cost", "vec_id", "point"])
        top_k = pa.ListArray.from_arrays(
            counts_to_offsets(counts.clip(max=max_hits)).astype(np.int32), hits
        )
        yield pa.record_batch([batch["point"], top_k], _top_k_arrow_schema())
