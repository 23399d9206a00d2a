"""Stateful streaming jobs and shared runner, watermark and backfill utilities."""

from cartlake.streaming.customers import customer_apply_changes
from cartlake.streaming.sessions import stream_user_sessions
from cartlake.streaming.user_totals import stream_user_behavior_upsert

__all__ = [
    "customer_apply_changes",
    "stream_user_behavior_upsert",
    "stream_user_sessions",
]
