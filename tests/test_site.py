import itertools
import random

import pytest
from pyspark.sql import functions as F

from aerolag.jobs.site import SiteSummaries
from aerolag.operators import delays, fleets, listings, search_log
from aerolag.operators.ranking import first_positions
from aerolag.operators.search import (
    AIRPLANE_SEARCH_FIELDS,
    FLIGHT_ORDER,
    FLIGHT_SEARCH_FIELDS,
    search_airplanes,
    search_flights,
)
from aerolag.operators.search_log import execute_searches
from aerolag.session import (
    MAX_BROADCAST_BYTES_KEY,
    MAX_GROUP_ROWS_KEY,
    MAX_TASK_ROWS_KEY,
)
from tests.support import make_flights, collect_sorted_rows, table, collect_column

LEG = {
    "carrier": "Q7",
    "flight_date": "2024-01-01",
    "flight_num": "12",
    "origin": "QAV",
    "dest": "ZEK",
}
SEARCH_SCHEMA = ", ".join(
    [
        "search_id bigint",
        *(f"{field} string" for field in FLIGHT_SEARCH_FIELDS),
        "start_at int",
    ]
)


def test_find_flight_returns_earliest_scheduled_leg(spark):
    dep_times = [None, "7:05", "1000", "900", "0900"]
    legs_df = make_flights(
        spark,
        [
            *({**LEG, "crs_dep_time": t} for t in dep_times),
            {**LEG, "flight_num": "012"},
        ],
    )
    assert collect_column(
        listings.find_flight(legs_df, "Q7", "2024-01-01", "12"), "flight_id"
    ) == [4]


def test_route_listing_is_sorted_by_departure_time(spark):
    legs_df = make_flights(
        spark,
        [
            *({**LEG, "dep_time": t} for t in ["1200", None, "0800"]),
            {**LEG, "dest": "XAA"},
        ],
    )
    listing_df = listings.route_flights(legs_df, "QAV", "ZEK", "2024-01-01")
    assert collect_column(listing_df, "flight_id") == [2, 3, 1]
    assert collect_column(listing_df, "flight_count") == [3, 3, 3]


def test_flight_search_ignores_case_but_not_whitespace(spark):
    legs_df = make_flights(
        spark, [{"carrier": "Q7"}, {"carrier": "q7"}, {"carrier": "Q7 "}, {}]
    )
    assert collect_column(
        search_flights(legs_df, {"carrier": "q7", "dest": "", "origin": None}),
        "flight_id",
    ) == [1, 2]
    assert collect_column(search_flights(legs_df, {}), "flight_id") == [1, 3, 2, 4]
    with pytest.raises(ValueError, match="air_time"):
        search_flights(legs_df, {"air_time": "5"})


def test_airplane_search_matches_whole_words_in_every_queried_field(spark):
    airplanes = [
        ("B TRUST, INC.", "Mirquay"),
        ("A-leasing", "MIRQUAY"),
        ("C Trustee", "Mirquay"),
        ("D Trust", None),
    ]
    rows = [
        {"owner_name": owner, "manufacturer": manufacturer}
        for owner, manufacturer in airplanes
    ]
    registry_df = table(
        spark, ", ".join(f"{field} string" for field in AIRPLANE_SEARCH_FIELDS), rows
    )
    page_df = search_airplanes(
        registry_df,
        {"owner_name": "leasing Trust", "manufacturer": "mirquay", "model_name": ""},
    )
    assert collect_column(page_df, "owner_name") == ["A-leasing", "B TRUST, INC."]
    assert collect_sorted_rows(
        search_airplanes(registry_df, {"owner_name": "?!"}),
        "hit_position",
        "total_hits",
    ) == [(None, 0)]


@pytest.mark.parametrize(
    ("starts", "settings"),
    [
        ([None, -3, 0, 7, 15, 60], {}),
        (
            [None, 15, 380, 2**31 - 1],
            {MAX_GROUP_ROWS_KEY: 60, MAX_BROADCAST_BYTES_KEY: 20_000},
        ),
        (
            [0, 50, 380],
            {
                MAX_GROUP_ROWS_KEY: 60,
                "spark.sql.optimizer.windowGroupLimitThreshold": 20,
            },
        ),
    ],
)
def test_execute_searches_matches_brute_force_for_all_filter_combinations(
    spark, configure, starts, settings
):
    configure(settings)
    rng = random.Random(5)
    fields = {*FLIGHT_SEARCH_FIELDS, "dep_time"}
    legs = [
        {
            "flight_id": n,
            **{f: rng.choice(["a", "A", "b", "", None]) for f in sorted(fields)},
        }
        for n in range(350)
    ]
    legs += legs[:1] * 50
    filter_masks = (
        list(itertools.product([False, True], repeat=len(FLIGHT_SEARCH_FIELDS))) * 4
    )
    searches = [
        {
            "search_id": search_id,
            "start_at": rng.choice(starts),
            **{
                f: rng.choice(["a", "A", "B", "a "] if is_filtered else ["", None])
                for f, is_filtered in zip(FLIGHT_SEARCH_FIELDS, mask)
            },
        }
        for search_id, mask in enumerate(filter_masks)
    ]

    legs.sort(
        key=lambda leg: [(leg[column] is None, leg[column]) for column in FLIGHT_ORDER]
    )
    expected = set()
    for search in searches:
        terms = {
            field: search[field].lower()
            for field in FLIGHT_SEARCH_FIELDS
            if search[field]
        }
        hits = [
            leg["flight_id"]
            for leg in legs
            if all((leg[f] or "").lower() == t for f, t in terms.items())
        ]
        start = max(search["start_at"] or 0, 0)
        expected.add((search["search_id"], len(hits), tuple(hits[start : start + 15])))

    results = collect_sorted_rows(
        execute_searches(
            table(spark, SEARCH_SCHEMA, searches), make_flights(spark, legs)
        )
    )
    assert len(results) == len(searches)
    assert set(results) == expected


@pytest.mark.parametrize(
    ("start", "branches"), [(2**31 - 1, [(50, 15)]), (130, [(50, 15), (50, 45)])]
)
def test_execute_searches_prunes_dates_and_ranks_deep_pages_separately(
    spark, configure, monkeypatch, start, branches
):
    def spy_first_positions(df, group_cols, order_by, limit, group_sizes):
        ranking_calls.append((df.count(), limit))
        return first_positions(df, group_cols, order_by, limit, group_sizes)

    ranking_calls = []
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 20})
    monkeypatch.setattr(search_log, "first_positions", spy_first_positions)
    legs_df = make_flights(
        spark, [{**LEG, "flight_date": f"2024-01-0{1 + i // 50}"} for i in range(200)]
    )
    searches_df = table(
        spark,
        SEARCH_SCHEMA,
        [{"search_id": 1, "carrier": "q7"}, {"search_id": 2, "start_at": start}],
    )
    ids = tuple(range(1, 201))
    assert collect_sorted_rows(execute_searches(searches_df, legs_df)) == [
        (1, 200, ids[:15]),
        (2, 200, ids[start : start + 15]),
    ]
    assert sorted(ranking_calls) == branches


def test_execute_searches_repartitions_large_splits_and_skewed_dates_before_ranking(
    spark, configure, monkeypatch
):
    def spy_first_positions(df, group_cols, order_by, limit, group_sizes):
        partition_sizes.extend(
            collect_column(df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return first_positions(df, group_cols, order_by, limit, group_sizes)

    partition_sizes = []
    configure({MAX_TASK_ROWS_KEY: 50})
    monkeypatch.setattr(search_log, "first_positions", spy_first_positions)
    legs_df = make_flights(
        spark,
        [LEG] * 997 + [{**LEG, "flight_id": 1}] + [{**LEG, "flight_date": None}] * 2,
    ).coalesce(1)
    searches_df = table(
        spark, SEARCH_SCHEMA, [{"search_id": 1}, {"search_id": 2, "start_at": 990}]
    )
    expected = [
        (1, 1_000, (1, *range(1, 15))),
        (2, 1_000, (*range(990, 998), 999, 1_000)),
    ]
    assert collect_sorted_rows(execute_searches(searches_df, legs_df)) == expected
    assert sum(partition_sizes) == 1_000 and max(partition_sizes) <= 75


def test_merge_fleet_pages_preserves_order(spark):
    tail_numbers = tuple(f"Q{i}" for i in range(7))
    rows = [
        {"carrier": "Q7", "tail_num": tail_num}
        for tail_num in (*reversed(tail_numbers), *tail_numbers, "", None)
    ]
    pages_df = fleets.fleet_pages(
        make_flights(spark, [*rows, {"carrier": "XX"}]), page_size=3
    )
    assert sorted(map(len, collect_column(pages_df, "tail_numbers"))) == [0, 1, 3, 3]
    assert collect_sorted_rows(fleets.merge_fleet_pages(pages_df)) == [
        ("Q7", tail_numbers, 7),
        ("XX", (), 0),
    ]


def test_merge_history_pages_preserves_order(spark):
    flight_numbers = [f"{i:02d}" for i in range(11)] + ["05"] * 4
    rows = [
        {"tail_num": "Q1", "flight_num": flight_num}
        for flight_num in reversed(flight_numbers)
    ]
    pages_df = fleets.history_pages(
        make_flights(spark, [*rows, {"tail_num": "Q2"}, {"tail_num": ""}]), page_size=4
    )
    assert sorted(map(len, collect_column(pages_df, "flight_list"))) == [1, 3, 4, 4, 4]
    assert collect_sorted_rows(
        fleets.merge_history_pages(pages_df),
        "tail_num",
        "flight_count",
        "flight_list.flight_num",
    ) == [
        ("Q1", 15, tuple(sorted(flight_numbers))),
        ("Q2", 1, (None,)),
    ]


def test_summaries_are_replaced_and_fetched_by_key(spark, workspace):
    site = SiteSummaries(workspace)
    monthly_flights = [(2025, 1, "Q2"), (2024, 12, "Q1"), (2024, 2, "Q1")]
    current_rows = [
        {**LEG, "flight_year": year, "flight_month": month, "tail_num": tail_num}
        for year, month, tail_num in monthly_flights
    ]
    for rows in ([{"carrier": "ZZ", "tail_num": "Q9"}], current_rows):
        site.rebuild_monthly_totals(make_flights(spark, rows))
        site.rebuild_histories(make_flights(spark, rows))
        site.rebuild_fleets(make_flights(spark, rows))

    assert collect_column(site.monthly_totals(), "flight_month") == [2, 12, 1]
    assert (
        collect_column(site.history("Q1"), "flight_count")
        == collect_column(site.history_page("Q1", 1), "flight_count")
        == [2]
    )
    assert (
        collect_sorted_rows(site.history("Q9"))
        == collect_sorted_rows(site.fleet("ZZ"))
        == []
    )
    columns = (
        "carrier_code",
        "airline_name",
        "site_url",
        "site_domain",
        "logo_url",
        "summary_text",
    )
    airlines_df = table(
        spark,
        ", ".join(f"{name} string" for name in columns),
        [("Q7", None), ("Q7", "Air"), ("XX", "X")],
    )
    assert collect_sorted_rows(
        site.profile(airlines_df, "Q7"), "airline_name", "tail_numbers"
    ) == [("Air", ("Q1", "Q2"))]


def test_histogram_includes_empty_bins(spark):
    flights_df = make_flights(
        spark, [{"weather_delay": minutes} for minutes in (None, 0.0, 1.0, 14.0, 30.0)]
    )
    histogram_df = delays.delay_histogram(flights_df, "weather_delay", [1, 15, 30])
    assert collect_sorted_rows(histogram_df) == [
        ("1-15", 1.0, 2),
        ("15-30", 15.0, 0),
        ("30+", 30.0, 1),
    ]
    with pytest.raises(ValueError, match="rising"):
        delays.delay_histogram(flights_df, "weather_delay", [15, 1])
