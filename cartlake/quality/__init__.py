"""Data quality checks for all layers, and the lineage log that records their results."""

from cartlake.quality.arrivals import dq_freshness, dq_timeliness, dq_volume_anomalies
from cartlake.quality.event_rules import dq_completeness, dq_event_rules
from cartlake.quality.expectations import dq_expectations
from cartlake.quality.keys import dq_duplicates, dq_referential_integrity
from cartlake.quality.lineage import dq_run_summary, quality_report_by_layer
from cartlake.quality.profile import dq_column_profile
from cartlake.quality.schemas import dq_schema_validation
from cartlake.quality.values import dq_session_consistency, dq_value_ranges

__all__ = [
    "dq_column_profile",
    "dq_completeness",
    "dq_duplicates",
    "dq_event_rules",
    "dq_expectations",
    "dq_freshness",
    "dq_referential_integrity",
    "dq_run_summary",
    "dq_schema_validation",
    "dq_session_consistency",
    "dq_timeliness",
    "dq_value_ranges",
    "dq_volume_anomalies",
    "quality_report_by_layer",
]
