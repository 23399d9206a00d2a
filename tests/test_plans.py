"""Tests for multi-stage jobs: reruns, interrupted runs and CLI invocation."""

from datetime import date, timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from cartlake import plans, quality, star
from cartlake.cli import COMMANDS, build_parser, main
from cartlake.gold.business import CUSTOMER_ANALYTICS
from cartlake.jobs import equivalent_sql
from cartlake.late.replay import SESSION_METRICS
from cartlake.plans import live
from cartlake.plans.scorecard import FINDINGS
from cartlake.plans.star_schema import check_star_schema
from cartlake.silver.aggregates import USER_BEHAVIOR, WEATHER_IMPACT
from cartlake.sources.inputs import (
    CUSTOMER_CHANGES,
    PRODUCTS,
    QUALITY_LINEAGE,
    TOPIC_MESSAGES,
    USER_EVENTS,
)
from cartlake.star.customers import DIM_CUSTOMER
from cartlake.star.dates import DIM_DATE
from cartlake.star.facts import FACT_CUSTOMER_ACTIVITY, FACT_OPERATIONAL_METRICS
from cartlake.star.products import DIM_PRODUCT
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    at,
    deliver,
    event,
    make_event_message,
    make_df,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def until_caught_up(monkeypatch):
    """Stop each streaming query once it has processed the available input in one micro-batch."""

    def wait_for_one_batch(queries, seconds):
        for query in queries:
            while not query.lastProgress:
                query.awaitTermination(0.1)
            query.stop()

    monkeypatch.setattr(live, "wait_for", wait_for_one_batch)


def test_message_older_than_previous_run_is_included_in_windows(
    spark, source, warehouse
):
    late_message = make_event_message(at(hours=-50), timedelta(hours=47), "late-events")
    for message in (make_event_message(), late_message):
        deliver(source, TOPIC_MESSAGES, [message])
        report_df = plans.late_data_job(spark, str(source), warehouse.root)
    assert dict(collect_sorted_tuples(report_df))["streaming_session_metrics"] == 4
    assert_matches_sql(report_df, plans.late_data_job, source)


def test_star_schema_writes_all_tables_and_detects_key_violations(
    spark, odd_tables, warehouse
):
    report_df = plans.star_schema_job(spark, str(odd_tables), warehouse.root)
    assert collect_sorted_tuples(report_df, "passed") == [(True,)] * 11
    jobs_by_table = {
        DIM_CUSTOMER: (star.dim_customer_scd2, "_without_keys"),
        DIM_PRODUCT: (star.dim_product, "_without_keys"),
        DIM_DATE: (star.dim_date, ""),
        FACT_CUSTOMER_ACTIVITY: (star.fact_customer_activity, "_without_keys"),
        FACT_OPERATIONAL_METRICS: (star.fact_operational_metrics, ""),
    }
    for table, (job, suffix) in jobs_by_table.items():
        assert_matches_sql(warehouse.read(table), job, odd_tables, suffix)

    warehouse.overwrite(
        DIM_PRODUCT, make_df(spark, DIM_PRODUCT, [{"product_key": 1}] * 2)
    )
    failed_rules = collect_sorted_tuples(
        check_star_schema(warehouse).filter("NOT passed"), "rule_name"
    )
    assert failed_rules == [("product_key_known",), ("product_key_unique",)]


def test_activity_fact_counts_each_session_once(spark, source, warehouse):
    clicks = [
        event(at(minutes=20), event_type="click"),
        event(event_type="tap", session_id=None),
    ]
    views = [
        event(),
        event(),
        *(event(at(minutes=n), session_id="s2") for n in (60, 65)),
    ]
    deliver(source, USER_EVENTS, clicks + views)
    for table in (PRODUCTS, CUSTOMER_CHANGES):
        deliver(source, table, [])
    star.fact_customer_activity(spark, str(source), warehouse.root)
    stored_rows = collect_sorted_tuples(
        warehouse.read(FACT_CUSTOMER_ACTIVITY), "activity_type", "session_duration"
    )
    assert stored_rows == [("click", 20), ("tap", None), ("view", 25)]


def test_scorecard_aggregates_individual_checks(spark, odd_tables, warehouse):
    def get_sql_rows(*jobs):
        return [
            row
            for job in jobs
            for row in run_sql(equivalent_sql(job), odd_tables).to_pylist()
        ]

    def get_pass_flags(*jobs):
        return [row["passed"] for row in get_sql_rows(*jobs)]

    last_day = date(2025, 2, 28)
    last_day_rows = [
        row
        for row in get_sql_rows(quality.dq_timeliness)
        if row["ingested_on"] == last_day
    ]
    latency_checks = [
        value
        for row in last_day_rows
        for name, value in row.items()
        if name.endswith("_ok")
    ]
    expected = {
        "accuracy": get_pass_flags(quality.dq_event_rules, quality.dq_value_ranges),
        "completeness": get_pass_flags(quality.dq_completeness),
        "consistency": get_pass_flags(
            quality.dq_duplicates, quality.dq_session_consistency
        ),
        "integrity": get_pass_flags(quality.dq_referential_integrity),
        "timeliness": latency_checks
        + [row["is_fresh"] for row in get_sql_rows(quality.dq_freshness)],
        "validity": [
            row["status"] == "ok" for row in get_sql_rows(quality.dq_schema_validation)
        ],
    }
    scores_df = plans.quality_scorecard_job(spark, str(odd_tables), warehouse.root)
    assert collect_sorted_tuples(
        scores_df, "dimension", "total_checks", "passed_checks", "meets_threshold"
    ) == [
        (dimension, len(checks), sum(checks), all(checks))
        for dimension, checks in expected.items()
    ]
    findings = collect_sorted_tuples(
        warehouse.read(FINDINGS), "dimension", "check_name"
    )
    assert len(set(findings)) == len(findings)
    assert warehouse.read(QUALITY_LINEAGE).count() == len(expected)


@pytest.mark.usefixtures("until_caught_up")
def test_streaming_jobs_ingest_to_bronze_and_replay_late_dates(
    spark, source, warehouse
):
    deliver(
        source,
        TOPIC_MESSAGES,
        [make_event_message(), make_event_message(late=timedelta(hours=2))],
    )
    for command in ("follow_topics", "follow_late_data"):
        main([command, "--source-dir", str(source), "--warehouse-dir", warehouse.root])
    assert warehouse.read(USER_EVENTS).count() == 2
    assert collect_sorted_tuples(warehouse.read(SESSION_METRICS), "total_events") == [
        (2,)
    ]
    assert not spark.streams.active


@pytest.mark.usefixtures("spark")
def test_cli_forwards_dates_and_writes_output(source, tmp_path):
    deliver(source, USER_EVENTS, [event()])
    options = [
        "--source-dir",
        str(source),
        "--as-of",
        "2025-06-01",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["gold_customer_analytics", *options])
    assert pq.read_table(tmp_path / "out")["churn_risk_score"].to_pylist() == [0.8]


@pytest.mark.usefixtures("spark")
def test_cli_loads_delivery_and_previews_load_log(source, warehouse, capsys):
    (source / "posts.json").write_text('{"post_id": 1}\n')
    options = [
        "--table",
        "bronze_user_posts",
        "--load-id",
        "first",
        "--folder",
        str(source),
    ]
    main(["load_delivery", "--warehouse-dir", warehouse.root, *options])
    assert "bronze_user_posts" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("gold_unit_economics", "market_share", {None}),
        ("gold_unit_economics --daily-market-revenue 200", "market_share", {0.25}),
        (
            "dq_event_rules --max-user-id 5000 --event-types view purchase",
            "passed",
            {True},
        ),
        ("dim_date --holidays 01-06 2025-02-10", "is_holiday", {True}),
    ],
)
def test_cli_sets_job_parameters(source, tmp_path, command, column, expected):
    deliver(
        source,
        USER_EVENTS,
        [event(user_id="2000", event_type="purchase", event_value=50.0)],
    )
    for table in (PRODUCTS, CUSTOMER_CHANGES):
        deliver(source, table, [])
    main([*command.split(), "--source-dir", str(source), "--output", f"{tmp_path}/out"])
    assert set(pq.read_table(tmp_path / "out")[column].to_pylist()) == expected


@pytest.mark.usefixtures("spark")
def test_cli_forwards_kafka_options(warehouse, monkeypatch):
    monkeypatch.setattr(
        live, "kafka_topics", mock_kafka_topics := Mock(side_effect=SimulatedCrash)
    )
    # Dummy broker address for this test.
    options = [
        "--kafka-servers",
        "broker:9092",
        "--kafka-options",
        "startingOffsets=earliest",
    ]
    with pytest.raises(SimulatedCrash):
        main(["follow_late_data", "--warehouse-dir", warehouse.root, *options])
    assert mock_kafka_topics.call_args.kwargs == {
        "failOnDataLoss": "false",
        "startingOffsets": "earliest",
    }


def test_cli_lists_all_jobs_and_requires_date_arguments(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in COMMANDS)
    with pytest.raises(SystemExit):
        parser.parse_args(["silver_to_gold_job", "--source-dir", "tables"])
    assert "--as-of" in capsys.readouterr().err
