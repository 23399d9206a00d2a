"""Business-level gold tables for reports and dashboards."""

from cartlake.gold.business import (
    gold_customer_analytics,
    gold_daily_summary,
    gold_executive_dashboard,
    gold_product_performance,
    gold_weather_correlation,
)
from cartlake.gold.economics import gold_unit_economics
from cartlake.gold.features import gold_customer_conversion_features
from cartlake.gold.trading import gold_daily_business_summary

__all__ = [
    "gold_customer_analytics",
    "gold_customer_conversion_features",
    "gold_daily_business_summary",
    "gold_daily_summary",
    "gold_executive_dashboard",
    "gold_product_performance",
    "gold_unit_economics",
    "gold_weather_correlation",
]
