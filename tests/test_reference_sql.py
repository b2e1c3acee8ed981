"""Each job equals an independent SQL statement of its result, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from row_comparison import assert_same_rows
from eventide.plans import accounts, cars, fares, feeds, fleet, live, prediction, rides, sql_views, trades, users
from eventide.sources import landing, outputs, trips

CASES = {
    "ride_cleansing": (rides.run_ride_cleansing, rides.RIDE_CLEANSING_SQL),
    "ride_cells": (rides.run_ride_cells, rides.RIDE_CELLS_SQL),
    "ride_event_cell": (rides.run_ride_event_cell, rides.RIDE_EVENT_CELL_SQL),
    "cell_centers": (rides.run_cell_centers, rides.CELL_CENTERS_SQL),
    "ride_durations": (rides.run_ride_durations, rides.RIDE_DURATIONS_SQL),
    "ride_distances": (rides.run_ride_distances, rides.RIDE_DISTANCES_SQL),
    "ride_directions": (rides.run_ride_directions, rides.RIDE_DIRECTIONS_SQL),
    "ride_features": (rides.run_ride_features, rides.RIDE_FEATURES_SQL),
    "dedupe_ride_events": (rides.run_dedupe_ride_events, rides.DEDUPE_RIDE_EVENTS_SQL),
    "latest_ride_per_taxi": (rides.run_latest_ride_per_taxi, rides.LATEST_RIDE_PER_TAXI_SQL),
    "ride_count": (rides.run_ride_count, rides.RIDE_COUNT_SQL),
    "longest_ride_per_cell": (rides.run_longest_ride_per_cell, rides.LONGEST_RIDE_PER_CELL_SQL),
    "long_rides": (rides.run_long_rides, rides.LONG_RIDES_SQL),
    "long_rides_pattern": (rides.run_long_rides_pattern, rides.LONG_RIDES_PATTERN_SQL),
    "event_watermarks": (rides.run_event_watermarks, rides.EVENT_WATERMARKS_SQL),
    "late_event_split": (rides.run_late_event_split, rides.LATE_EVENT_SPLIT_SQL),
    "global_event_sort": (rides.run_global_event_sort, rides.GLOBAL_EVENT_SORT_SQL),
    "trailing_arrivals": (rides.run_trailing_arrivals, rides.TRAILING_ARRIVALS_SQL),
    "hourly_cell_demand": (rides.run_hourly_cell_demand, rides.HOURLY_CELL_DEMAND_SQL),
    "popular_places": (rides.run_popular_places, rides.POPULAR_PLACES_SQL),
    "ride_quality_report": (rides.run_ride_quality_report, rides.RIDE_QUALITY_REPORT_SQL),
    "hourly_tips": (fares.run_hourly_tips, fares.HOURLY_TIPS_SQL),
    "hourly_top_driver": (fares.run_hourly_top_driver, fares.HOURLY_TOP_DRIVER_SQL),
    "driver_daily_earnings": (fares.run_driver_daily_earnings, fares.DRIVER_DAILY_EARNINGS_SQL),
    "group_count": (fares.run_group_count, fares.GROUP_COUNT_SQL),
    "rides_and_fares": (fares.run_rides_and_fares, fares.RIDES_AND_FARES_SQL),
    "expiring_join": (fares.run_expiring_join, fares.EXPIRING_JOIN_SQL),
    "ride_fare_facts": (fares.run_ride_fare_facts, fares.RIDE_FARE_FACTS_SQL),
    "upsert_ride_status": (fares.run_upsert_ride_status, fares.UPSERT_RIDE_STATUS_SQL),
    "event_time_join": (trades.run_event_time_join, trades.EVENT_TIME_JOIN_SQL),
    "latest_value_join": (trades.run_latest_value_join, trades.LATEST_VALUE_JOIN_SQL),
    "customer_version_history": (trades.run_customer_version_history, trades.CUSTOMER_VERSION_HISTORY_SQL),
    "trade_corrections": (trades.run_trade_corrections, trades.TRADE_CORRECTIONS_SQL),
    "watermark_advice": (feeds.run_watermark_advice, feeds.WATERMARK_ADVICE_SQL),
    "fraud_alerts": (accounts.run_fraud_alerts, accounts.FRAUD_ALERTS_SQL),
    "driving_sessions": (cars.run_driving_sessions, cars.DRIVING_SESSIONS_SQL),
    "driving_segments": (cars.run_driving_segments, cars.DRIVING_SEGMENTS_SQL),
    "driving_segments_pattern": (cars.run_driving_segments_pattern, cars.DRIVING_SEGMENTS_PATTERN_SQL),
    "keyed_event_sort": (cars.run_keyed_event_sort, cars.KEYED_EVENT_SORT_SQL),
    "user_event_counts": (users.run_user_event_counts, users.USER_EVENT_COUNTS_SQL),
    "late_event_counts": (users.run_late_event_counts, users.LATE_EVENT_COUNTS_SQL),
    "travel_time_model": (prediction.run_travel_time_model, prediction.TRAVEL_TIME_MODEL_SQL),
    "travel_time_prediction": (prediction.run_travel_time_prediction, prediction.TRAVEL_TIME_PREDICTION_SQL),
    "travel_time_prediction_error": (
        prediction.run_travel_time_prediction_error, prediction.TRAVEL_TIME_PREDICTION_ERROR_SQL),
    "ongoing_rides": (live.run_ongoing_rides, live.ONGOING_RIDES_SQL),
    "nearest_taxi": (live.run_nearest_taxi, live.NEAREST_TAXI_SQL),
    "rule_pair_matches": (live.run_rule_pair_matches, live.RULE_PAIR_MATCHES_SQL),
    "word_count": (landing.run_word_count, landing.WORD_COUNT_SQL),
    "blocklist_filter": (landing.run_blocklist_filter, landing.BLOCKLIST_FILTER_SQL),
    "convert_raw_fares": (landing.run_convert_raw_fares, landing.CONVERT_RAW_FARES_SQL),
    "convert_raw_trips": (landing.run_convert_raw_trips, landing.CONVERT_RAW_TRIPS_SQL),
    "ingest_readings": (landing.run_ingest_readings, landing.INGEST_READINGS_SQL),
    "moving_average": (landing.run_moving_average, landing.MOVING_AVERAGE_SQL),
    "ingest_location_lines": (landing.run_ingest_location_lines, landing.INGEST_LOCATION_LINES_SQL),
    "ingest_rides": (landing.run_ingest_rides, landing.INGEST_RIDES_SQL),
    "ingest_fares": (landing.run_ingest_fares, landing.INGEST_FARES_SQL),
    "ingest_car_events": (landing.run_ingest_car_events, landing.INGEST_CAR_EVENTS_SQL),
    "taxi_sql_views": (sql_views.run_taxi_sql_views, sql_views.TAXI_SQL_VIEWS_SQL),
    "sql_functions": (sql_views.run_sql_functions, sql_views.SQL_FUNCTIONS_SQL),
    "taxi_busy_share_hourly": (fleet.run_taxi_busy_share_hourly, fleet.TAXI_BUSY_SHARE_HOURLY_SQL),
    "fare_outliers_by_distance": (fleet.run_fare_outliers_by_distance, fleet.FARE_OUTLIERS_BY_DISTANCE_SQL),
    "publish_results": (outputs.run_publish_results, outputs.PUBLISH_RESULTS_SQL),
    "trip_history_load": (trips.run_trip_history_load, trips.TRIP_HISTORY_LOAD_SQL),
    "popular_places_sql": (sql_views.run_popular_places_sql, sql_views.POPULAR_PLACES_SQL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(name, spark, duck, sf001):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck.execute(sql).df())


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(name, spark, odd_duck, odd_folder):
    """The same comparison over the small tables with nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_folder), odd_duck.execute(sql).df())
