"""Silver layer: cleaned and aggregated tables built from bronze."""

from cartlake.silver.aggregates import (
    silver_api_performance,
    silver_product_analytics,
    silver_product_performance,
    silver_user_behavior,
    silver_weather_impact,
)
from cartlake.silver.api_grades import silver_api_performance_graded
from cartlake.silver.behavior import silver_behavior_items, silver_customer_behavior
from cartlake.silver.events import silver_events_clean
from cartlake.silver.logistics import logistics_cost_estimate, silver_logistics_impact
from cartlake.silver.metrics import metric_robust_baselines, silver_product_metrics
from cartlake.silver.posts import dedup_latest_posts
from cartlake.silver.sessions import silver_user_sessions
from cartlake.silver.weather_loads import incremental_weather_impact

__all__ = [
    "dedup_latest_posts",
    "incremental_weather_impact",
    "logistics_cost_estimate",
    "metric_robust_baselines",
    "silver_api_performance",
    "silver_api_performance_graded",
    "silver_behavior_items",
    "silver_customer_behavior",
    "silver_events_clean",
    "silver_logistics_impact",
    "silver_product_analytics",
    "silver_product_metrics",
    "silver_product_performance",
    "silver_user_behavior",
    "silver_user_sessions",
    "silver_weather_impact",
]
