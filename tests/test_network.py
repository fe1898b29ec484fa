import numpy as np
import pytest

from aerolag.operators import network
from aerolag.plans.distances import airport_hub_rank, shortest_route_distances
from aerolag.plans.distances_sql import ROUTE_LENGTHS, ROUTE_TRAFFIC
from tests.support import make_flights, collect_sorted_rows, sql_rows, table


def to_adjacency_matrix(routes, fill_value):
    airports = sorted({airport for route in routes for airport in route[:2]})
    matrix = np.full((len(airports), len(airports)), fill_value)
    for origin, dest, weight in routes:
        matrix[airports.index(origin), airports.index(dest)] = weight
    return airports, matrix


def floyd_warshall(distances):
    for via in range(len(distances)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return distances


def assert_is_page_rank(result, routes):
    airports, counts = to_adjacency_matrix(routes, 0.0)
    size = len(airports)
    departures = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        departures > 0, counts / np.maximum(departures, 1), 1 / size
    )
    expected_scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )
    actual = sorted(collect_sorted_rows(result))
    assert [row[:2] for row in actual] == list(zip(airports, departures.ravel()))
    assert [row[2] for row in actual] == pytest.approx(expected_scores, rel=1e-7)


def test_shortest_paths_match_floyd_warshall(spark, small_dir):
    airports, direct_miles = to_adjacency_matrix(
        sql_rows(small_dir, ROUTE_LENGTHS), np.inf
    )
    min_miles = floyd_warshall(direct_miles)
    min_legs = floyd_warshall(np.where(np.isfinite(direct_miles), 1, np.inf))
    pairs = [(i, j) for i, j in np.argwhere(np.isfinite(min_miles)) if i != j]
    actual = sorted(collect_sorted_rows(shortest_route_distances(spark, small_dir)))
    assert [(row[0], row[1], row[3]) for row in actual] == [
        (airports[i], airports[j], min_legs[i, j]) for i, j in pairs
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [min_miles[pair] for pair in pairs], rel=1e-12
    )
    assert [row[4] or np.inf for row in actual] == [
        direct_miles[pair] for pair in pairs
    ]


def test_distance_and_leg_count_are_minimized_independently(spark):
    routes = [
        ("A", "B", 1.0),
        ("B", "C", 1.0),
        ("C", "D", 1.0),
        ("A", "D", 9.0),
        ("D", "D", 1.0),
        ("D", "A", 0.0),
    ]
    actual = collect_sorted_rows(
        network.shortest_connections(
            table(spark, "origin string, dest string, distance double", routes)
        )
    )
    assert ("A", "D", 3.0, 1, 9.0) in actual
    assert ["".join(row[:2]) for row in actual] == ["AB", "AC", "AD", "BC", "BD", "CD"]


def test_hub_scores_solve_the_page_rank_equations(spark, odd_dir):
    assert_is_page_rank(
        airport_hub_rank(spark, odd_dir), sql_rows(odd_dir, ROUTE_TRAFFIC)
    )


@pytest.mark.parametrize(
    "routes",
    [
        pytest.param([("A", "B", 1)], id="dead end"),
        pytest.param(
            [("A", "B", 3), ("B", "A", 1), ("C", "A", 1), ("X", "Y", 1), ("Y", "X", 1)],
            id="islands",
        ),
        pytest.param(
            [(f"A{number}", f"A{number + 1}", 1) for number in range(25)],
            id="long chain",
        ),
    ],
)
def test_hub_scores_on_edge_case_graphs(spark, routes):
    legs = [
        {"origin": origin, "dest": dest}
        for origin, dest, count in routes
        for _ in range(count)
    ]
    assert_is_page_rank(
        network.hub_rank(
            make_flights(spark, [*legs, {"origin": "Z", "dest": "Z"}, {"dest": "N"}])
        ),
        routes,
    )
