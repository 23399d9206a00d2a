"""Reports that are computed on demand and not persisted."""

from cartlake.analytics.best_sellers import top_products_by_category
from cartlake.analytics.customers import cohort_retention, customer_overview
from cartlake.analytics.estimates import (
    approx_active_users,
    approx_api_latency,
    approx_product_reach,
)
from cartlake.analytics.funnel import conversion_funnel
from cartlake.analytics.identity import customer_identity_groups
from cartlake.analytics.weather import weather_sales_correlation

__all__ = [
    "approx_active_users",
    "approx_api_latency",
    "approx_product_reach",
    "cohort_retention",
    "conversion_funnel",
    "customer_identity_groups",
    "customer_overview",
    "top_products_by_category",
    "weather_sales_correlation",
]
