"""Tests for physical plan properties that matter at scale but would go unnoticed on small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolag.functions.times import is_within_date_range
from aerolag.operators import distances, listings, messages, ranking, rotations, search
from aerolag.operators.requests import filter_scorable
from aerolag.sources.inputs import read_input
from tests.support import physical_plan


@pytest.fixture
def scan(spark, small_dir, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 1_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    return lambda table_name: read_input(spark, small_dir, table_name)


def count_shuffles(df):
    return physical_plan(df).count("Exchange hashpartitioning")


def test_date_range_filter_is_pushed_down(scan):
    day = dt.date(2024, 12, 20)
    plan = physical_plan(
        scan("prediction_tasks").filter(
            is_within_date_range(F.col("requested_at"), day, day)
        )
    )
    assert "GreaterThanOrEqual(requested_at" in plan and "LessThan(requested_at" in plan


def test_find_flight_filters_are_pushed_down(scan):
    plan = physical_plan(
        listings.find_flight(scan("flights"), "Q7", "2024-01-01", "12")
    )
    assert (
        "EqualTo(flight_date,2024-01-01)" in plan and "EqualTo(flight_num,12)" in plan
    )


def test_search_date_filter_is_pushed_down(scan):
    plan = physical_plan(
        search.search_flights(scan("flights"), {"flight_date": "2024-01-01"})
    )
    assert "EqualTo(flight_date,2024-01-01)" in plan


def test_route_distances_prune_columns_and_aggregate_before_shuffle(scan):
    plan = physical_plan(distances.route_distances(scan("flights")))
    assert "ReadSchema: struct<origin:string,dest:string,distance:double>" in plan
    assert plan.index("Exchange") < plan.index("partial_avg")


def test_request_status_uses_one_shuffle_and_no_join(scan):
    status_df = messages.request_status(
        scan("request_messages"), scan("response_messages")
    )
    assert count_shuffles(status_df) == 1 and "Join" not in physical_plan(status_df)


def test_delay_chains_reuse_window_partitioning(scan):
    assert count_shuffles(rotations.delay_chains(scan("flights"))) == 2


def test_top_n_per_group_applies_limit_before_shuffle(scan):
    plan = physical_plan(
        ranking.first_positions(scan("flights"), ["origin"], ["flight_id"], 15)
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_scoring_avoids_shuffles_and_python_udfs(scan, classifier):
    scored_df = classifier.score_requests(filter_scorable(scan("prediction_tasks")))
    assert count_shuffles(scored_df) == 0 and "Python" not in physical_plan(scored_df)
