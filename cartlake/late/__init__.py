"""Late-arriving events: routing, alerts, the replay queue and reprocessing."""

from cartlake.late.alerts import late_event_alerts
from cartlake.late.replay import replay_queue_update, replay_session_metrics
from cartlake.late.restatement import late_restatement_by_day, replay_queue_open

__all__ = [
    "late_event_alerts",
    "late_restatement_by_day",
    "replay_queue_open",
    "replay_queue_update",
    "replay_session_metrics",
]
