import itertools

from pyspark.sql import functions as F

from aerolag import Workspace
from aerolag.jobs import legs
from aerolag.operators import delays, fleets, rotations
from aerolag.operators.reports import drop_exact_duplicates, split_into_batches
from aerolag.plans.flights import approx_airport_airplanes
from aerolag.plans.flights_sql import EXACT_AIRPORT_AIRPLANES
from aerolag.session import MAX_TASK_ROWS_KEY
from tests.support import (
    make_flights,
    physical_plan,
    collect_sorted_rows,
    sql_rows,
    collect_column,
)

LEG = {
    "carrier": "Q7",
    "flight_date": "2024-01-01",
    "flight_num": "12",
    "origin": "QAV",
    "dest": "ZEK",
}


def test_deduplication_repartitions_large_input_before_aggregating(spark, configure):
    configure({MAX_TASK_ROWS_KEY: 100})
    deduplicated_df = drop_exact_duplicates(
        make_flights(spark, [{**LEG, "flight_id": i % 3_000} for i in range(3_100)])
    )
    plan = physical_plan(deduplicated_df)
    assert (
        plan.count("Exchange") == 1 and "Aggregate" not in plan.partition("Exchange")[2]
    )
    partition_sizes = collect_column(
        deduplicated_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 150


def test_repartitioned_deduplication_matches_distinct_on_skewed_input(spark, configure):
    configure({MAX_TASK_ROWS_KEY: 20})
    edge_cases = [
        {"flight_id": n, "dep_delay": delay}
        for n in (1, None)
        for delay in (0.0, -0.0, float("nan"), None)
    ]
    reports_df = make_flights(spark, edge_cases * 2 + [{**LEG, "flight_id": 2}] * 200)
    assert sorted(map(repr, drop_exact_duplicates(reports_df).collect())) == sorted(
        map(repr, reports_df.distinct().collect())
    )


def test_upsert_is_order_independent_and_idempotent(spark):
    original_df = make_flights(
        spark,
        [
            {**LEG, "flight_id": 1, "arr_delay": 5.0},
            {**LEG, "flight_id": 3, "dest": None},
        ],
    )
    correction_df = make_flights(spark, [{**LEG, "flight_id": 2}])
    for batches in itertools.permutations([original_df, correction_df]):
        workspace = Workspace.scratch(spark)
        for batch_df in (*batches, batches[0]):
            legs.upsert_flight_reports(workspace, batch_df)
        assert collect_sorted_rows(
            legs.leg_table(workspace).read(), "flight_id", "arr_delay"
        ) == [(2, None)]
        assert set(
            collect_column(legs.report_quarantine(workspace).read(), "flight_id")
        ) == {3}


def test_split_into_batches_preserves_all_rows(spark):
    flight_ids = [-(2**63), -1, 0, 0, 7, 2**63 - 1]
    batches = split_into_batches(
        make_flights(spark, [{"flight_id": flight_id} for flight_id in flight_ids]), 3
    )
    assert [
        flight_id
        for batch_df in batches
        for flight_id in collect_column(batch_df, "flight_id")
    ] == flight_ids


def test_delay_chain_breaks_on_short_delay_null_delay_or_route_gap(spark):
    columns = ("crs_dep_time", "origin", "dest", "dep_delay", "arr_delay")
    daily_legs = [
        ("600", "A", "B", 0.0, 0.0),
        ("0600", "A", "B", 0.0, 40.0),
        ("900", "B", "C", 35.0, 30.0),
        ("1200", "C", "D", 30.0, 29.0),
        ("1400", "D", "E", 50.0, 50.0),
        ("1600", "X", "F", 50.0, 50.0),
        ("1800", "F", "G", None, 60.0),
        ("2000", "G", "H", 45.0, None),
    ]
    flights_df = make_flights(
        spark,
        [{**LEG, "tail_num": "Q1", **dict(zip(columns, leg))} for leg in daily_legs],
    )
    chains = collect_sorted_rows(
        rotations.delay_chains(flights_df),
        "first_flight_id",
        "first_origin",
        "leg_count",
        "knock_on_minutes",
    )
    assert chains == [(2, "A", 3, 65.0), (7, "F", 2, 45.0)]


def test_trailing_week_window_counts_days_without_flights(spark):
    daily_delays = [
        ("2024-01-01", 10.0),
        ("2024-01-08", 20.0),
        ("2024-01-09", 30.0),
        ("2024-02-30", 99.0),
    ]
    flights_df = make_flights(
        spark,
        [
            {"origin": "QAV", "flight_date": day, "dep_delay": delay}
            for day, delay in daily_delays
        ],
    )
    trailing_df = delays.airport_trailing_delays(flights_df)
    assert collect_sorted_rows(
        trailing_df, "mean_dep_delay", "prior_count", "prior_mean_dep_delay"
    ) == [
        (10.0, 0, None),
        (20.0, 1, 10.0),
        (30.0, 1, 20.0),
    ]


def test_airplane_estimates_are_exact_for_small_fleets(spark, odd_dir):
    assert collect_sorted_rows(approx_airport_airplanes(spark, odd_dir)) == sql_rows(
        odd_dir, EXACT_AIRPORT_AIRPLANES
    )


def test_airplane_estimates_are_close_for_large_fleets_and_ignore_duplicates(spark):
    flights_df = spark.range(200_000).selectExpr(
        "'QAV' AS origin",
        "2024 AS flight_year",
        "int(id % 2) AS flight_month",
        "string(id) AS tail_num",
    )
    estimates, estimates_with_duplicates = (
        collect_sorted_rows(
            fleets.airplanes_per_airport(df), "flight_month", "airplane_estimate"
        )
        for df in (flights_df, flights_df.union(flights_df).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert all(
        abs(estimate / (200_000 if month is None else 100_000) - 1) < 0.05
        for month, estimate in estimates
    )
