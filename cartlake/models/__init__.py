"""Customer prediction and segmentation models built with Spark MLlib."""

from cartlake.models.forecasts import (
    gold_customer_outlook,
    predict_churn,
    predict_next_purchase,
)
from cartlake.models.segments import customer_segments

__all__ = [
    "customer_segments",
    "gold_customer_outlook",
    "predict_churn",
    "predict_next_purchase",
]
