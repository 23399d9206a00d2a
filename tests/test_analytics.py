"""Tests for analytics report edge cases and the accuracy of approximate aggregates."""

import bisect

import pytest

from cartlake.analytics import (
    approx_active_users,
    approx_api_latency,
    approx_product_reach,
)
from cartlake.analytics.best_sellers import best_sellers
from cartlake.analytics.estimates import LATENCY_QUANTILES
from cartlake.analytics.funnel import product_funnel
from cartlake.analytics.identity import resolve_identities
from cartlake.analytics.weather import correlate_weather_with_orders
from cartlake.jobs import equivalent_sql
from cartlake.sources.inputs import (
    INGESTION_TIME_COLUMN,
    CUSTOMER_CHANGES,
    PRODUCTS,
    USER_EVENTS,
    WEATHER,
)
from tests.support import (
    at,
    make_customer_change,
    event,
    make_df,
    run_sql,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("job", [approx_active_users, approx_product_reach])
def test_approx_distinct_users_are_within_five_percent(spark, larger_shop_tables, job):
    exact = run_sql(equivalent_sql(job, "_exact"), larger_shop_tables)
    key, *measures = exact.column_names
    exact = exact.sort_by(key)
    estimated = job(spark, str(larger_shop_tables)).toArrow().sort_by(key)
    assert estimated[key].to_pylist() == exact[key].to_pylist()
    for name in measures:
        tolerance = 0.05 if name.startswith(("users_", "unique_")) else 0
        assert estimated[name].to_pylist() == pytest.approx(
            exact[name].to_pylist(), rel=tolerance
        )


def test_latency_quantiles_are_observed_values_within_rank_tolerance(
    spark, larger_shop_tables
):
    groups = run_sql(
        equivalent_sql(approx_api_latency, "_exact"), larger_shop_tables
    ).to_pylist()
    estimates = approx_api_latency(spark, str(larger_shop_tables)).collect()
    estimates_by_key = {(row.api_source, row.call_month): row for row in estimates}
    assert len(estimates_by_key) == len(groups)
    for group in groups:
        row, latencies = (
            estimates_by_key[group["api_source"], group["call_month"]],
            group["sorted_times"],
        )
        assert (row.total_calls, row.max_ms) == (len(latencies), latencies[-1])
        for name, quantile in LATENCY_QUANTILES.items():
            min_rank = bisect.bisect_left(latencies, row[name]) + 1
            max_rank = bisect.bisect(latencies, row[name])
            tolerance = 0.002 * len(latencies) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(latencies)
                <= max_rank + tolerance
            )


def test_funnel_requires_ordered_stages_and_allows_equal_timestamps(spark):
    journeys = {
        "tied": [("view", 0), ("click", 0), ("purchase", 0)],
        "bought early": [("view", 0), ("purchase", 1), ("click", 2)],
        "clicked early": [("click", 0), ("view", 1), ("purchase", 2)],
        "clicked again": [("click", 0), ("view", 1), ("click", 2), ("purchase", 3)],
        "clicked on": [
            ("view", 0),
            ("click", 1),
            ("click", 2),
            ("purchase", 3),
            ("click", 4),
        ],
        "never viewed": [("click", 0), ("purchase", 1)],
    }
    events = [
        event(at(minutes=minute), event_type=step, product_id=name)
        for name, steps in journeys.items()
        for step, minute in steps * 2
    ]
    assert collect_sorted_tuples(
        product_funnel(make_df(spark, USER_EVENTS, events))
    ) == [
        ("bought early", 1, 1, 0, 0.0),
        ("clicked again", 1, 1, 1, 1.0),
        ("clicked early", 1, 0, 0, 0.0),
        ("clicked on", 1, 1, 1, 1.0),
        ("tied", 1, 1, 1, 1.0),
    ]


def test_best_sellers_use_product_version_as_of_order_time(spark):
    versions = [(at(days=-5), "Books", 10.0), (at(minutes=30), "Toys", 7.0)] * 2
    products = [
        {"product_id": 1, INGESTION_TIME_COLUMN: t, "category": c, "price": p}
        for t, c, p in versions
    ]
    order_times = [at(days=-6), at(days=-1), at(minutes=29), at(minutes=30)]
    events = [event(time, event_type="purchase") for time in order_times]
    best_sellers_df = best_sellers(
        make_df(spark, USER_EVENTS, events), make_df(spark, PRODUCTS, products)
    )
    sales = collect_sorted_tuples(
        best_sellers_df, "category", "total_orders", "list_revenue"
    )
    assert sales == [("Books", 2, 20.0), ("Toys", 1, 7.0)]


def test_identity_resolution_links_accounts_by_any_historical_email(spark):
    # Synthetic email addresses.
    emails = [
        ("9", "a@example"),
        ("3", " A@example"),
        ("3", "b@example"),
        ("10", "b@example"),
    ]
    emails += [("4", ""), ("5", " "), ("6", None)]
    changes = [
        make_customer_change(seq, 0, customer_id=customer_id, email=email)
        for seq, (customer_id, email) in enumerate(emails)
    ]
    assert set(
        collect_sorted_tuples(
            resolve_identities(make_df(spark, CUSTOMER_CHANGES, changes))
        )
    ) == {
        *((linked_id, "10", 3) for linked_id in ("10", "3", "9")),
        *((unlinked_id, unlinked_id, 1) for unlinked_id in ("4", "5", "6")),
    }


def test_correlation_is_null_for_constant_series(spark):
    readings = [
        {
            "location_id": "a",
            "observation_time": at(days=n),
            "temperature": -n,
            "wind_speed": 0.1,
        }
        for n in range(3)
    ]
    events = [event(), *(event(at(days=n), event_type="purchase") for n in (1, 2, 2))]
    correlations_df = correlate_weather_with_orders(
        make_df(spark, WEATHER, readings), make_df(spark, USER_EVENTS, events)
    )
    assert collect_sorted_tuples(correlations_df) == [("a", 3, pytest.approx(-1), None)]
