"""The dimensional model: date, product and customer dimensions, and the fact tables."""

from cartlake.star.customer_merge import dim_customer_scd2_merge
from cartlake.star.customers import dim_customer_scd2
from cartlake.star.dates import dim_date
from cartlake.star.facts import fact_customer_activity, fact_operational_metrics
from cartlake.star.products import dim_product, product_snapshot_diff
from cartlake.star.rollup import star_revenue_rollup

__all__ = [
    "dim_customer_scd2",
    "dim_customer_scd2_merge",
    "dim_date",
    "dim_product",
    "fact_customer_activity",
    "fact_operational_metrics",
    "product_snapshot_diff",
    "star_revenue_rollup",
]
