"""Compare every plan that has a SQL equivalent with its reference query, on the original and corrupted input tables."""

import pytest

from aerolag.plans import (
    distances,
    distances_sql,
    features,
    features_sql,
    flights,
    flights_sql,
    monitoring,
    monitoring_sql,
    requests,
    requests_sql,
    shipped,
    shipped_sql,
    site,
    site_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, physical_plan

EXPECTED = {
    features.extract_features_full: features_sql.ALL_FEATURES,
    features.import_training_table: features_sql.IMPORTED_FEATURES,
    features.feature_null_profile: features_sql.NULL_PROFILE,
    features.delay_class_totals: features_sql.CLASS_TOTALS,
    features.category_indexes: features_sql.CATEGORY_INDEXES,
    features.training_vectors: features_sql.TRAINING_VECTORS,
    features.request_vectors: features_sql.REQUEST_VECTORS,
    distances.export_route_distances: distances_sql.MEAN_DISTANCES,
    distances.load_route_distances: distances_sql.LOADED_DISTANCES,
    distances.refresh_route_distances: distances_sql.REFRESHED_DISTANCES,
    distances.longest_routes: distances_sql.LONGEST_ROUTES,
    distances.unknown_route_demand: distances_sql.UNKNOWN_ROUTE_DEMAND,
    flights.distinct_flight_rows: flights_sql.DISTINCT_REPORTS,
    flights.merge_flight_reports: flights_sql.CURRENT_LEGS,
    flights.flight_quality_report: flights_sql.QUALITY_REPORT,
    flights.delays_by_calendar_day: flights_sql.CALENDAR_DAY_DELAYS,
    flights.carrier_monthly_delays: flights_sql.CARRIER_MONTHLY_DELAYS,
    flights.worst_routes_per_origin: flights_sql.WORST_ROUTES,
    flights.origin_hourly_delays: flights_sql.HOURLY_DELAYS,
    flights.airport_trailing_delays: flights_sql.TRAILING_DELAYS,
    flights.route_delay_quantiles: flights_sql.ROUTE_DELAY_QUANTILES,
    flights.inbound_delay_effect: flights_sql.INBOUND_DELAY_EFFECT,
    flights.knock_on_delay_chains: flights_sql.DELAY_CHAINS,
    flights.fleet_composition: flights_sql.FLEET_COMPOSITION,
    site.find_flights: site_sql.FIRST_LEGS,
    site.route_day_listings: site_sql.ROUTE_LISTINGS,
    site.search_flights_page: site_sql.EXAMPLE_FLIGHT_PAGE,
    site.search_airplanes_page: site_sql.EXAMPLE_AIRPLANE_PAGE,
    site.answer_flight_searches: site_sql.SEARCH_RESULTS,
    site.flights_by_month: site_sql.MONTHLY_TOTALS,
    site.manufacturer_totals: site_sql.MANUFACTURER_TOTALS,
    site.flights_per_airplane: site_sql.AIRPLANE_HISTORIES,
    site.carrier_fleets: site_sql.CARRIER_FLEETS,
    site.airplane_history_pages: site_sql.HISTORY_PAGES,
    site.carrier_fleet_pages: site_sql.FLEET_PAGES,
    site.carrier_directory: site_sql.CARRIER_DIRECTORY,
    site.airline_profiles: site_sql.AIRLINE_PROFILES,
    site.weather_delay_histogram: site_sql.WEATHER_DELAY_HISTOGRAM,
    requests.enqueue_batch_requests: requests_sql.REQUEST_QUEUE,
    requests.rejected_request_forms: requests_sql.REJECTED_FORMS,
    requests.decode_request_messages: requests_sql.DECODED_REQUESTS,
    requests.request_status: requests_sql.REQUEST_STATUS,
    requests.daily_results_report: requests_sql.EXAMPLE_DAY_RESULTS,
    requests.fetch_daily_requests: requests_sql.EXAMPLE_DAY_TASKS,
    monitoring.reconcile_requests_responses: monitoring_sql.RECONCILIATION,
    monitoring.response_latency_daily: monitoring_sql.DAILY_LATENCY,
    monitoring.served_confusion_matrix: monitoring_sql.SERVED_CONFUSION,
    monitoring.served_accuracy_by_lead_time: monitoring_sql.ACCURACY_BY_LEAD_TIME,
    monitoring.frequent_request_routes: monitoring_sql.FREQUENT_ROUTES,
    monitoring.request_enrichment_audit: monitoring_sql.ENRICHMENT_AUDIT,
    monitoring.unseen_request_categories: monitoring_sql.UNSEEN_CATEGORIES,
    monitoring.request_feature_drift: monitoring_sql.FEATURE_DRIFT,
    streams.stream_enrich_requests: streams_sql.ENRICHED_FORMS,
    streams.stream_rejected_messages: streams_sql.REJECTED_MESSAGES,
    streams.stream_archive_requests: streams_sql.REQUEST_ARCHIVE,
    streams.stream_latest_responses: streams_sql.LATEST_RESPONSES,
    streams.stream_response_table: streams_sql.RESPONSE_TABLE,
    streams.stream_prediction_mix: streams_sql.PREDICTION_DISTRIBUTION,
    streams.stream_overdue_requests: streams_sql.OVERDUE_REQUESTS,
    streams.stream_hourly_demand: streams_sql.HOURLY_DEMAND,
    streams.stream_route_distances: streams_sql.RUNNING_DISTANCES,
    shipped.score_with_shipped_model: shipped_sql.SCORED_TASKS,
    shipped.serve_daily_results: shipped_sql.EXAMPLE_DAY_PAGE,
    shipped.stream_shipped_responses: shipped_sql.PUBLISHED_RESPONSES,
}

SIZE_DEPENDENT = [
    features.request_vectors,
    site.route_day_listings,
    site.answer_flight_searches,
    site.flights_per_airplane,
    site.carrier_fleets,
    monitoring.served_confusion_matrix,
    monitoring.request_enrichment_audit,
    streams.stream_overdue_requests,
]

UNSCALABLE_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


@pytest.mark.parametrize("plan", EXPECTED)
def test_matches_sql_on_original_tables(spark, data_dir, plan):
    result = plan(spark, data_dir)
    assert_matches_sql(result, data_dir, EXPECTED[plan])
    assert not [name for name in UNSCALABLE_OPERATORS if name in physical_plan(result)]


@pytest.mark.parametrize("plan", EXPECTED)
def test_matches_sql_on_corrupted_tables(spark, odd_dir, plan):
    assert_matches_sql(plan(spark, odd_dir), odd_dir, EXPECTED[plan])


@pytest.mark.parametrize("plan", SIZE_DEPENDENT)
def test_matches_sql_with_oversized_groups_and_lookup_tables(
    spark, odd_dir, as_if_huge, plan
):
    assert_matches_sql(plan(spark, odd_dir), odd_dir, EXPECTED[plan])
