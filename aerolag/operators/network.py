"""Graph algorithms on the route network. Flights are scanned once; iterations use only the aggregated routes."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.functions.flights import ROUTE_KEY
from aerolag.operators.distances import route_distances
from aerolag.operators.joins import broadcast_if_small
from aerolag.session import materialize

# Number of PageRank iterations between checkpoints.
_ITERATIONS_PER_PASS = 10


def _drop_self_loops(flights: DataFrame) -> DataFrame:
    return flights.filter(F.col("origin") != F.col("dest"))


def shortest_connections(flights: DataFrame) -> DataFrame:
    """Compute the shortest distance and minimum number of legs for all pairs of connected airports.

    Each iteration extends only the paths that the previous one found or shortened, until convergence.
    """
    routes = materialize(
        route_distances(_drop_self_loops(flights).filter(F.col("distance") > 0))
    )
    next_hops = broadcast_if_small(routes.toDF("dest", "next_stop", "length"))
    shortest_paths = routes.withColumns(
        {"min_legs": F.lit(1), "direct_distance": F.col("distance")}
    )
    frontier = shortest_paths
    while not frontier.isEmpty():
        candidate_paths = (
            frontier.join(next_hops, "dest")
            .filter(F.col("origin") != F.col("next_stop"))
            .select(
                "origin",
                F.col("next_stop").alias("dest"),
                (F.col("distance") + F.col("length")).alias("distance"),
                (F.col("min_legs") + 1).alias("min_legs"),
            )
        )
        merged = materialize(
            shortest_paths.withColumn("known_distance", F.col("distance"))
            .unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy(ROUTE_KEY)
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in (
                        "distance",
                        "min_legs",
                        "direct_distance",
                        "known_distance",
                    )
                )
            )
        )
        shortest_paths = merged.drop("known_distance")
        frontier = merged.filter(~F.col("distance").eqNullSafe(F.col("known_distance")))
    return shortest_paths


def hub_rank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank of every airport, with routes weighted by flight count.

    Dangling nodes (airports without departures) distribute their score uniformly. That only rescales the fixed
    point, so the iteration omits it and the scores are normalized at the end. Iteration stops when the L1
    change in one step is less than ``tolerance`` times the sum of the scores.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "PageRank converges only with a damping below 1 and a positive tolerance"
        )
    edges = materialize(_build_weighted_edges(flights))
    airports = edges.filter(F.col("origin") == F.col("dest")).selectExpr(
        "origin AS airport", "departures"
    )
    out_edges = broadcast_if_small(
        edges.selectExpr("origin AS airport", "dest", "share")
    )
    scores = airports.select("airport", F.lit(1 / (1 - damping)).alias("score"))
    extrapolate, residual_bound = True, math.inf
    while True:
        history = materialize(_run_power_iterations(scores, out_edges, damping))
        total, residual, gram_matrix = _compute_convergence_stats(history)
        if not total or residual < tolerance * total:
            break
        # Each power iteration scales the residual by at most the damping factor. Disable extrapolation if it is slower.
        extrapolate = extrapolate and residual <= residual_bound
        residual_bound = residual * damping**_ITERATIONS_PER_PASS
        scores = history.select(
            "airport",
            (
                _extrapolate_score(gram_matrix)
                if extrapolate
                else _score_at_step(_ITERATIONS_PER_PASS)
            ).alias("score"),
        )
    return airports.join(
        history.select(
            "airport", (_score_at_step(_ITERATIONS_PER_PASS) / total).alias("hub_score")
        ),
        "airport",
    )


def _build_weighted_edges(flights: DataFrame) -> DataFrame:
    """Weight each route by its share of the origin's departures, and add a zero-weight self-loop per airport.

    The self-loops retain airports with no inbound edges and carry each airport's score history between iterations.
    """
    routes = _drop_self_loops(flights).groupBy(ROUTE_KEY).count()
    with_self_loops = routes.selectExpr(
        "stack(3, origin, dest, count, origin, origin, 0L, dest, dest, 0L) AS (origin, dest, flights)"
    ).distinct()
    departures = F.sum("flights").over(Window.partitionBy("origin"))
    share = F.coalesce(F.try_divide("flights", departures), F.lit(0.0))
    return with_self_loops.select(
        *ROUTE_KEY, departures.alias("departures"), share.alias("share")
    )


def _run_power_iterations(
    scores: DataFrame, out_edges: DataFrame, damping: float
) -> DataFrame:
    """Run one pass of power iterations, recording each airport's initial and subsequent scores in ``trail``."""
    previous_scores = F.first(
        F.when(F.col("airport") == F.col("dest"), F.col("trail")), ignorenulls=True
    )
    updated_scores = F.array_append(
        previous_scores, 1 + damping * F.sum(F.element_at("trail", -1) * F.col("share"))
    )
    dest_airport = F.col("dest").alias("airport")
    history_expr = updated_scores.alias("trail")
    history = scores.select("airport", F.array("score").alias("trail"))
    for _ in range(_ITERATIONS_PER_PASS):
        history = (
            history.join(out_edges, "airport").groupBy(dest_airport).agg(history_expr)
        )
    return history


def _score_at_step(step: int) -> Column:
    return F.get("trail", step)


def _compute_convergence_stats(
    history: DataFrame,
) -> tuple[float | None, float | None, list[list[float]]]:
    """Return the sum of the final scores, the L1 norm of the last score delta, and the Gram matrix of all deltas."""
    deltas = [
        f"(trail[{step + 1}] - trail[{step}])" for step in range(_ITERATIONS_PER_PASS)
    ]
    gram_rows = [
        ", ".join(f"sum({left} * {right})" for right in deltas) for left in deltas
    ]
    gram_sql = ", ".join(f"array({row})" for row in gram_rows)
    return history.selectExpr(
        f"sum(trail[{_ITERATIONS_PER_PASS}])",
        f"sum(abs({deltas[-1]}))",
        f"array({gram_sql})",
    ).first()


def _extrapolate_score(gram_matrix: list[list[float]]) -> Column:
    """Return the weighted mean of the score history that minimizes the residual (reduced rank extrapolation).

    When airport clusters are sparsely connected, plain power iteration needs about four times as many shuffles.
    """
    norms = np.sqrt(np.diag(gram_matrix))
    # A small ridge term keeps the system solvable when the deltas are linearly dependent.
    cosines = gram_matrix / np.outer(norms, norms) + 1e-14 * np.eye(
        _ITERATIONS_PER_PASS
    )
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return sum(
        _score_at_step(step) * weight
        for step, weight in enumerate((weights / weights.sum()).tolist(), 1)
    )
