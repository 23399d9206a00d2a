"""Multi-stage pipeline jobs: setup, layer builds, late-arriving data and the daily refresh."""

from cartlake.plans.cleansing import silver_cleansing_job
from cartlake.plans.daily_refresh import daily_refresh_job
from cartlake.plans.late_data import late_data_job
from cartlake.plans.layers import (
    bronze_to_silver_job,
    quality_checks_job,
    silver_to_gold_job,
    topics_to_bronze_job,
)
from cartlake.plans.scorecard import quality_scorecard_job
from cartlake.plans.setup import warehouse_setup_job
from cartlake.plans.star_schema import star_schema_job

__all__ = [
    "bronze_to_silver_job",
    "daily_refresh_job",
    "late_data_job",
    "quality_checks_job",
    "quality_scorecard_job",
    "silver_cleansing_job",
    "silver_to_gold_job",
    "star_schema_job",
    "topics_to_bronze_job",
    "warehouse_setup_job",
]
