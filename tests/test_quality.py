"""Tests that data quality checks report failures without blocking the pipeline."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake import TableFolder
from cartlake.quality import dq_column_profile
from cartlake.quality.arrivals import freshness_report, detect_volume_anomalies
from cartlake.quality.event_rules import EventRules, event_accuracy_report
from cartlake.quality.expectations import (
    evaluate_suite,
    suite_passed,
    user_behavior_suite,
)
from cartlake.quality.keys import duplicate_report
from cartlake.quality.profile import profile_columns
from cartlake.quality.schemas import compare_schema
from cartlake.quality.warehouse_checks import check_warehouse
from cartlake.silver.aggregates import PRODUCT_ANALYTICS, USER_BEHAVIOR
from cartlake.sources.inputs import (
    INGESTION_TIME_COLUMN,
    STREAMED_TABLES,
    QUALITY_LINEAGE,
    USER_EVENTS,
    USER_POSTS,
)
from cartlake.sources.local_rows import create_local_df
from tests.support import NOON, at, event, make_df, to_local_path, collect_sorted_tuples


def test_empty_tables_warn_unreadable_tables_are_critical_and_results_are_logged(
    spark, empty_tables, warehouse
):
    users = [{"user_id": None, "total_events": 1, "user_segment": "new"}]
    warehouse.overwrite(USER_BEHAVIOR, make_df(spark, USER_BEHAVIOR, users))
    corrupt_dir = to_local_path(warehouse.location(PRODUCT_ANALYTICS))
    corrupt_dir.mkdir()
    (corrupt_dir / "part-0.parquet").write_text("corrupted on purpose for the test")

    report = check_warehouse(TableFolder(spark, str(empty_tables)), warehouse)
    assert report.summary() == {
        "total_checks": 18,
        "passed_checks": 2,
        "failed_checks": 16,
        "critical_failures": 11,
        "success_rate_pct": pytest.approx(100 * 2 / 18),
    }
    lineage_by_layer = warehouse.read(QUALITY_LINEAGE).groupBy("layer")
    assert collect_sorted_tuples(
        lineage_by_layer.agg(F.count("*"), F.count_if("quality_score"))
    ) == [
        ("bronze", 4, 0),
        ("gold", 5, 0),
        ("silver", 9, 2),
        ("validation", 1, 1),
    ]


def test_missing_column_fails_its_expectations_and_others_ignore_nulls(spark):
    df = create_local_df(
        spark, [(None, None), (1, "new")], "total_events int, user_segment string"
    )
    results = evaluate_suite(df, user_behavior_suite())
    failed_expectations = [
        result.expectation for result in results if not result.success
    ]
    assert failed_expectations == ["user_id_exists", "user_id_not_null"]
    assert not suite_passed(results)


def test_accuracy_rule_tolerates_one_failure_per_thousand_rows(spark):
    invalid_events = [
        event(user_id="2001", product_id="0"),
        event(user_id="002000", product_id="9" * 24),
    ]
    events_df = make_df(spark, USER_EVENTS, [event()] * 998 + invalid_events)
    report_df = event_accuracy_report(events_df, EventRules(max_user_id=2000)).filter(
        "failed_rows > 0"
    )
    assert collect_sorted_tuples(report_df, "rule_name", "failed_rows", "passed") == [
        ("product_id_range", 2, False),
        ("user_id_range", 1, True),
    ]


def test_redelivered_record_counts_as_duplicate_but_not_conflict(spark):
    next_day = at(days=1)
    posts = [
        (1, "a", NOON),
        (1, "a", next_day),
        (2, "", NOON),
        (2, None, NOON),
        (None, "a", NOON),
    ]
    rows = [
        {"post_id": post_id, "title": title, INGESTION_TIME_COLUMN: ingested_at}
        for post_id, title, ingested_at in posts
    ]
    report_df = duplicate_report(make_df(spark, USER_POSTS, rows), "post_id")
    assert collect_sorted_tuples(report_df) == [(1, 4, 2, 2, 1, 50.0, False)]


def test_schema_comparison_counts_values_that_overflow_expected_type(spark):
    df = create_local_df(
        spark, zip([2**31 - 1, 2**31, -(2**31), -(2**31) - 1, None]), "id bigint"
    )
    report_df = compare_schema(df, StructType.fromDDL("id int, name string"))
    assert collect_sorted_tuples(report_df, "column_name", "status", "unfit_rows") == [
        ("id", "type_mismatch", 2),
        ("name", "missing", None),
    ]


def test_zero_volume_day_after_two_stable_weeks_is_an_anomaly(spark):
    rows = [("feed", at(days=day)) for day in [*range(14), 15]]
    daily_volume_df = detect_volume_anomalies(
        create_local_df(
            spark, rows, f"table_name string, {INGESTION_TIME_COLUMN} timestamp"
        )
    )
    assert collect_sorted_tuples(
        daily_volume_df.filter("is_anomaly"), "ingested_on", "row_count"
    ) == [(at(days=14).date(), 0)]


def test_freshness_report_counts_ingestion_gaps_over_five_minutes(spark):
    minutes = [1, 6, 12, 12 * 60 - 5, 12 * 60]
    feeds = {
        "busy": make_df(
            spark,
            USER_POSTS,
            [{INGESTION_TIME_COLUMN: at(minutes=minute)} for minute in minutes],
        ),
        "dead": make_df(spark, USER_POSTS, []),
    }
    assert collect_sorted_tuples(
        freshness_report(feeds, at(days=1).date()).drop("last_arrival")
    ) == [
        ("busy", 5.0, 2, 703.0, True),
        ("dead", None, 0, None, False),
    ]


def test_profile_computes_numeric_stats_for_each_data_type(spark):
    rows = [
        ("é😀", True, NOON.date(), at(seconds=0.9), None),
        ("", False, None, None, None),
    ]
    df = create_local_df(
        spark, rows, "a string, b boolean, c date, d timestamp, e double"
    )
    epoch_days = NOON.timestamp() // 86400
    epoch_seconds = NOON.timestamp()
    assert collect_sorted_tuples(profile_columns(df)) == [
        ("a", 2, 0, 2, 0, 2, 1),
        ("b", 2, 0, 2, 0, 1, 0.5),
        ("c", 2, 1, 1, epoch_days, epoch_days, epoch_days),
        ("d", 2, 1, 1, epoch_seconds, epoch_seconds, epoch_seconds),
        ("e", 2, 2, 0, None, None, None),
    ]


def test_approximate_distinct_counts_are_within_tolerance(spark, shop_tables):
    profile_rows = dq_column_profile(spark, str(shop_tables)).collect()
    assert len(profile_rows) == sum(
        len(table.column_names) for table in STREAMED_TABLES
    )
    for row in profile_rows:
        column = pq.read_table(shop_tables / f"{row.table_name}.parquet")[
            row.column_name
        ]
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        assert row.distinct_estimate == pytest.approx(
            pc.count_distinct(column).as_py(), rel=0.05
        )
