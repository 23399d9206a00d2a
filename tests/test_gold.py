"""Edge case tests for gold-layer business rules."""

import random
from datetime import date, timedelta

import pytest

from cartlake.gold import gold_customer_conversion_features
from cartlake.gold.business import (
    EXECUTIVE_DASHBOARD,
    build_gold,
    rank_products,
    rate_customers,
)
from cartlake.gold.economics import CostModel, unit_economics
from cartlake.gold.features import CONVERSION_FEATURES
from cartlake.gold.trading import daily_churn
from cartlake.silver.aggregates import API_PERFORMANCE, PRODUCT_ANALYTICS, USER_BEHAVIOR
from cartlake.sources.inputs import CUSTOMER_CHANGES, PRODUCTS, USER_EVENTS
from tests.support import (
    NOON,
    at,
    make_customer_change,
    deliver,
    event,
    make_df,
    collect_sorted_tuples,
)

TODAY = date(2025, 3, 1)


def test_customer_tiers_and_churn_risk(spark):
    last_seen = {
        10: TODAY - timedelta(30),
        11: TODAY - timedelta(31),
        20: None,
        21: date.max,
    }
    users = [
        {"total_events": n, "last_activity_date": day} for n, day in last_seen.items()
    ]
    customers_df = rate_customers(make_df(spark, USER_BEHAVIOR, users), TODAY)
    assert collect_sorted_tuples(
        customers_df, "lifetime_value", "customer_tier", "churn_risk_score"
    ) == [
        (250.0, "Bronze", 0.2),
        (275.0, "Silver", 0.8),
        (500.0, "Silver", 0.2),
        (525.0, "Gold", 0.2),
    ]


def test_product_rankings_break_ties_consistently(spark):
    records = [
        (None, 5, 0.5),
        (2, 5, 0.5),
        (2, 5, 0.5),
        (1, 9, 0.09),
        (3, 1, 0.51),
        (4, 0, 0.1),
    ]
    products = [
        {"product_id": product_id, "total_views": views, "conversion_rate": rate}
        for product_id, views, rate in records
    ]
    ranked_df = rank_products(make_df(spark, PRODUCT_ANALYTICS, products))
    columns = ("revenue_rank", "conversion_rank", "product_id", "recommended_action")
    assert collect_sorted_tuples(ranked_df, *columns) == [
        (1, 6, 1, "Discount"),
        (2, 2, 2, "Monitor"),
        (3, 3, 2, "Monitor"),
        (4, 4, None, "Monitor"),
        (5, 1, 3, "Promote"),
        (6, 5, 4, "Monitor"),
    ]


def test_dashboard_keeps_one_row_per_date(spark, warehouse):
    calls_by_date = {
        date(2025, 2, 1): 7,
        date(2025, 2, 20): 40,
        date(2025, 2, 28): 50,
        None: 999,
    }
    silver_tables = {
        API_PERFORMANCE: [
            {"date": day, "total_calls": calls} for day, calls in calls_by_date.items()
        ],
        USER_BEHAVIOR: [
            {"total_events": 2, "last_activity_date": TODAY - timedelta(30)}
        ],
        PRODUCT_ANALYTICS: [],
    }
    for table, rows in silver_tables.items():
        warehouse.overwrite(table, make_df(spark, table, rows))
    tomorrow = TODAY + timedelta(1)
    for as_of in (TODAY, tomorrow, tomorrow):
        build_gold(warehouse, as_of, [EXECUTIVE_DASHBOARD])
    columns = (
        "revenue_growth_rate",
        "customer_retention_rate",
        "customer_satisfaction_index",
    )
    assert collect_sorted_tuples(
        warehouse.read(EXECUTIVE_DASHBOARD), "kpi_date", *columns
    ) == [
        (TODAY, 0.25, 1.0, None),
        (tomorrow, 0.25, 0.0, None),
    ]


def test_daily_churn_matches_set_based_reference(spark):
    rng = random.Random(4)
    visits = [(str(rng.randrange(30)), rng.randrange(150)) for _ in range(90)]
    visits += [
        ("just in time", 0),
        ("just in time", 31),
        ("too late", 0),
        ("too late", 32),
    ]

    def get_active_users(start_day, end_day):
        return {user for user, day in visits if start_day <= day <= end_day}

    expected = {
        at(days=day).date(): len(active - get_active_users(day - 30, day)) / len(active)
        for day in range(200)
        if (active := get_active_users(day - 31, day - 1))
    }
    events_df = make_df(
        spark, USER_EVENTS, [event(at(days=day), user_id=user) for user, day in visits]
    )
    assert dict(daily_churn(events_df).collect()) == pytest.approx(expected)


def test_feature_snapshot_overwrites_only_its_own_date(spark, source, warehouse):
    purchases = [
        event(at(days=day), event_type="purchase", event_value=5.0) for day in (0, 0.5)
    ]
    deliver(source, USER_EVENTS, purchases)
    first_date = at(days=1).date()
    second_date = at(days=2).date()
    for as_of in (first_date, second_date, second_date):
        gold_customer_conversion_features(spark, str(source), warehouse.root, as_of)
    actual = collect_sorted_tuples(
        warehouse.read(CONVERSION_FEATURES), "feature_date", "lifetime_value"
    )
    assert actual == [(first_date, 5.0), (second_date, 10.0)]


def test_unit_economics_use_list_price_as_of_order_time(spark):
    prices = {at(days=-1): 40.0, at(hours=1): 999.0}
    products = [
        {"product_id": 1, "price": p, "ingestion_timestamp": t}
        for t, p in prices.items()
    ]
    events = [event(event_type="purchase", event_value=50.0)] * 2 + [
        event(event_type="click")
    ] * 3
    model = CostModel(
        0.5, fulfilment_per_order=2, marketing_per_click=2, daily_market_revenue=400
    )
    (row,) = unit_economics(
        make_df(spark, USER_EVENTS, events),
        make_df(spark, PRODUCTS, products),
        make_df(
            spark,
            CUSTOMER_CHANGES,
            [make_customer_change(1, 0), make_customer_change(2, 0, customer_id="2")],
        ),
        model,
    ).collect()
    assert (row.business_date, row.revenue, row.cost_of_goods) == (NOON.date(), 100, 40)
    assert (row.total_cost, row.profit, row.profit_margin) == (50, 50, 0.5)
    assert (row.new_customers, row.customer_acquisition_cost, row.market_share) == (
        2,
        3,
        0.25,
    )
