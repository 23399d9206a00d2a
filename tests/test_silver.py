"""Boundary and edge case tests for the silver tables."""

from datetime import timedelta

import pytest

from cartlake.session import SPARK_ERRORS
from cartlake.silver import (
    incremental_weather_impact,
    silver_api_performance_graded,
    silver_user_behavior,
)
from cartlake.silver.aggregates import (
    USER_BEHAVIOR,
    attach_product_activity,
    standardize_products,
    summarize_api_calls,
    summarize_users,
    summarize_weather,
)
from cartlake.silver.api_grades import API_GRADES, grade_api_calls
from cartlake.silver.behavior import flatten_items, get_malformed_records
from cartlake.silver.events import (
    CLEAN_EVENTS,
    INVALID_EVENTS,
    clean_events,
    write_clean_events,
)
from cartlake.silver.logistics import (
    DisruptionRates,
    describe_disruptions,
    estimate_disruption_costs,
)
from cartlake.silver.sessions import validate_sessions
from cartlake.silver.weather_loads import DAILY_WEATHER, apply_weather_load
from cartlake.sources.inputs import (
    API_LOGS,
    CUSTOMER_BEHAVIOR,
    PRODUCTS,
    USER_EVENTS,
    USER_SESSIONS,
    WEATHER,
)
from tests.support import NOON, at, deliver, event, make_df, collect_sorted_tuples


def make_weather_reading(location, temperature, delay_hours=0, **overrides):
    return {
        "location_id": location,
        "temperature": temperature,
        "data_delay_hours": delay_hours,
        "observation_time": NOON,
        **overrides,
    }


def make_api_calls(service, success_flags):
    return [
        {"api_source": service, "success_flag": flag, "call_timestamp": NOON}
        for flag in success_flags
    ]


def test_engaged_segment_requires_at_least_ten_events(spark):
    events = [event(user_id="9")] * 9 + [event(user_id="10")] * 10
    events.append(event(None, user_id=None, product_id=None))
    users_df = summarize_users(make_df(spark, USER_EVENTS, events))
    assert collect_sorted_tuples(users_df.drop("avg_session_duration")) == [
        (None, 1, 0, None, "new"),
        ("10", 10, 1, NOON.date(), "engaged"),
        ("9", 9, 1, NOON.date(), "new"),
    ]


def test_corrupt_bronze_file_fails_job_and_leaves_silver_unchanged(
    spark, source, warehouse
):
    deliver(source, USER_EVENTS, [event()])
    rows_before = collect_sorted_tuples(
        silver_user_behavior(spark, str(source), warehouse.root)
    )
    (source / USER_EVENTS.name / "bad.parquet").write_text(
        "corrupted on purpose for the test"
    )
    with pytest.raises(SPARK_ERRORS):
        silver_user_behavior(spark, str(source), warehouse.root)
    assert collect_sorted_tuples(warehouse.contents(USER_BEHAVIOR)) == rows_before


def test_product_activity_is_joined_to_every_catalog_record(spark):
    products_df = make_df(
        spark,
        PRODUCTS,
        [{"product_id": product_id} for product_id in (42, 42, 7, None)],
    )
    purchases = [
        event(event_type="purchase", product_id=raw_id)
        for raw_id in ("0042", "42 ", "7")
    ]
    views = [event(product_id=raw_id) for raw_id in ("42", "sku-42", None)]
    capitalized_view = event(event_type="View", product_id="7")
    events_df = make_df(spark, USER_EVENTS, [*purchases, *views, capitalized_view])
    activity_df = attach_product_activity(products_df, events_df)
    assert collect_sorted_tuples(
        activity_df, "product_id", "total_views", "total_purchases", "conversion_rate"
    ) == [
        (None, 0, 0, 0.0),
        (7, 0, 1, 0.0),
        (42, 1, 2, 2.0),
        (42, 1, 2, 2.0),
    ]


def test_weather_category_boundaries_and_impact_score_division_by_zero(spark):
    readings = [
        *(
            make_weather_reading("a", temperature, 5)
            for temperature in (-0.7, -1.1, -1.2)
        ),
        *(make_weather_reading("b", 9.0, delay_hours) for delay_hours in (1, 2)),
        make_weather_reading("c", 10.0),
        make_weather_reading("d", 25.0),
        make_weather_reading("e", None),
    ]
    daily_weather_df = summarize_weather(make_df(spark, WEATHER, readings))
    assert collect_sorted_tuples(
        daily_weather_df, "location_id", "weather_category", "impact_score"
    ) == [
        ("a", "cold", None),
        ("b", "cold", 10.0),
        ("c", "moderate", 0.0),
        ("d", "hot", 0.0),
        ("e", "hot", None),
    ]


def test_null_success_flag_lowers_only_strict_grade(spark):
    logs = (
        make_api_calls("a", [True] * 9 + [False])
        + make_api_calls("b", [True, None])
        + make_api_calls("c", [None])
    )
    logs = make_df(spark, API_LOGS, logs + make_api_calls("d", [True] * 99 + [None]))
    columns = ("api_source", "success_rate", "performance_grade")
    expected_lenient = [
        ("a", 0.9, "Good"),
        ("b", 1.0, "Good"),
        ("c", None, "Poor"),
        ("d", 1.0, "Good"),
    ]
    expected_strict = [
        ("a", 0.9, "B"),
        ("b", 0.5, "C"),
        ("c", 0.0, "C"),
        ("d", 0.99, "A+"),
    ]
    assert (
        collect_sorted_tuples(summarize_api_calls(logs), *columns) == expected_lenient
    )
    assert collect_sorted_tuples(grade_api_calls(logs), *columns) == expected_strict


def test_empty_api_log_warns_and_writes_no_grades(
    spark, empty_tables, warehouse, caplog
):
    assert silver_api_performance_graded(
        spark, str(empty_tables), warehouse.root
    ).isEmpty()
    assert not warehouse.exists(API_GRADES)
    assert "is empty" in caplog.text


def test_price_tiers_and_quality_ratings(spark):
    records = [(1, 49.99, 4.5), (2, 50.0, 3.5), (3, 200.0, 3.49), (4, None, None)]
    products = [
        {
            "product_id": product_id,
            "price": price,
            "rating_score": rating,
            "category": " Straße",
        }
        for product_id, price, rating in records
    ]
    standardized_df = standardize_products(make_df(spark, PRODUCTS, products))
    assert collect_sorted_tuples(
        standardized_df, "product_key", "price_tier", "quality_rating", "category_std"
    ) == [
        ("1", "Low", "Excellent", " STRASSE"),
        ("2", "Medium", "Good", " STRASSE"),
        ("3", "High", "Average", " STRASSE"),
        ("4", "High", "Average", " STRASSE"),
    ]


def test_event_cleaning_accounts_for_every_row_and_is_idempotent(spark, warehouse):
    events = [
        event(event_id="evt_00001", user_id="5"),
        event(
            late=timedelta(1),
            event_id=" EVT_00001",
            user_id="0042 ",
            event_type=" View",
        ),
        event(event_id="evt_1"),
        event(user_id="000"),
        event(product_id="sku-1"),
        event(event_type=None),
        event(None),
    ]
    assert write_clean_events(make_df(spark, USER_EVENTS, events), warehouse) == (
        1,
        1,
        5,
    )
    valid_df = warehouse.read(CLEAN_EVENTS).select(USER_EVENTS.column_names)
    assert collect_sorted_tuples(valid_df, "event_id", "user_id", "event_type") == [
        ("evt_00001", "42", "view")
    ]
    assert collect_sorted_tuples(
        clean_events(valid_df), *valid_df.columns
    ) == collect_sorted_tuples(valid_df)
    assert (
        len(set(collect_sorted_tuples(warehouse.read(INVALID_EVENTS), "failed_rule")))
        == 5
    )


def test_session_deduplication_prefers_closed_record_over_later_open_record(spark):
    def make_session_record(session_id, end_time, page_views=1, ingested_at=NOON):
        timestamps = {
            "start_time": NOON,
            "end_time": end_time,
            "ingestion_timestamp": ingested_at,
        }
        return {"session_id": session_id, "page_views": page_views, **timestamps}

    records = [
        make_session_record("closed", at(seconds=119)),
        make_session_record("closed", None, ingested_at=at(hours=1)),
        make_session_record("reversed", at(seconds=-1)),
        make_session_record("negative", NOON, page_views=-1),
    ]
    sessions_df = validate_sessions(make_df(spark, USER_SESSIONS, records))
    assert collect_sorted_tuples(
        sessions_df, "session_id", "duration_minutes", "page_views", "is_valid_session"
    ) == [
        ("closed", 1, 1, True),
        ("negative", 0, None, False),
        ("reversed", None, 1, False),
    ]


def test_malformed_item_does_not_affect_other_array_items(spark):
    # Synthetic test data: items with invalid types, and records that cannot be parsed.
    items_json = '[{"product_id": 7, "quantity": "2"}, 5, null, "{\\"quantity\\": 1}", {"quantity": 3}]'
    payloads = [
        f'{{"device": 1, "items": {items_json}}}',
        '{"items": {}}',
        '{"items": [{',
        None,
    ]
    behavior_df = make_df(
        spark, CUSTOMER_BEHAVIOR, [{"behavior_data": payload} for payload in payloads]
    )
    assert collect_sorted_tuples(
        flatten_items(behavior_df), "item_no", "product_id", "quantity"
    ) == [
        (1, "7", None),
        (2, None, None),
        (3, None, None),
        (4, None, None),
        (5, None, 3),
    ]
    assert collect_sorted_tuples(
        get_malformed_records(behavior_df), "behavior_data"
    ) == [(None,), ('{"items": [{',)]


def test_late_reading_updates_mean_exactly_once(spark, warehouse):
    initial_df = make_df(
        spark,
        WEATHER,
        [make_weather_reading("a", 1.0, 1), make_weather_reading("a", 2.0, None)],
    )
    late_df = make_df(spark, WEATHER, [make_weather_reading("a", 9.0, 4)])
    loads = [("2025-02", initial_df), ("2025-03", late_df), ("2025-02", initial_df)]
    assert [apply_weather_load(warehouse, *load) for load in loads] == [
        True,
        True,
        False,
    ]
    metric_columns = ("reading_count", "avg_temperature", "delivery_delay_hours")
    columns = (*metric_columns, "load_count", "last_load")
    assert collect_sorted_tuples(warehouse.read(DAILY_WEATHER), *columns) == [
        (3, 4.0, 2, 2, "2025-03")
    ]


def test_incremental_load_processes_new_months_and_new_rows_in_loaded_months(
    spark, source, warehouse
):
    def load_reading(ingested_at):
        deliver(
            source,
            WEATHER,
            [make_weather_reading("a", 1.0, ingestion_timestamp=ingested_at)],
        )
        return incremental_weather_impact(spark, str(source), warehouse.root)

    load_reading(NOON)
    assert collect_sorted_tuples(
        load_reading(at(days=30)), "reading_count", "load_count"
    ) == [(2, 2)]
    assert collect_sorted_tuples(
        load_reading(at(days=31)), "reading_count", "load_count"
    ) == [(3, 2)]
    assert collect_sorted_tuples(
        load_reading(NOON), "reading_count", "load_count", "last_load"
    ) == [(4, 2, "2025-03")]
    rerun_df = incremental_weather_impact(spark, str(source), warehouse.root)
    assert collect_sorted_tuples(rerun_df, "reading_count") == [(4,)]


def test_disruption_cost_sums_holding_refund_and_allocated_incident_costs(spark):
    readings_df = make_df(
        spark,
        WEATHER,
        [make_weather_reading("a", 0.0, 24), make_weather_reading("b", 0.0, None)],
    )
    disruptions_df = describe_disruptions(
        readings_df, make_df(spark, API_LOGS, make_api_calls("pay", [False]))
    )
    orders_df = make_df(
        spark, USER_EVENTS, [event(event_type="purchase", event_value=50.0)] * 4
    )
    rates = DisruptionRates(1.0, 0.5, 10.0, 7)
    costs_df = estimate_disruption_costs(disruptions_df, orders_df, rates)
    assert collect_sorted_tuples(
        costs_df, "location_id", "severity", "estimated_cost", "resolution_minutes"
    ) == [
        ("a", "medium", 2 * 24 * 1.0 + 100 * 0.5 + 10.0 / 2, 24 * 60 + 7),
        ("b", None, None, None),
    ]
