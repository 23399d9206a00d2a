"""Ingestion from topics and file batches into the bronze layer."""

from cartlake.ingest.rewind import topic_rewind_job
from cartlake.ingest.topic_audit import topic_offset_audit, topic_schema_drift

__all__ = [
    "topic_offset_audit",
    "topic_rewind_job",
    "topic_schema_drift",
]
