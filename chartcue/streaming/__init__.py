"""Structured Streaming queries over the change log.

Each function stores its tables and checkpoint under `destination` (a new scratch directory by
default) and returns the stored result. Calling it again with the same destination resumes from the
checkpoint. No watermarks are used, because rows can arrive months late and must not be dropped.
Results are therefore independent of arrival order, batch size and restarts.
"""

from chartcue.streaming.changes import (
    stream_current_status,
    stream_distinct_changes,
    stream_hourly_status_counts,
    stream_note_edit_bursts,
)
from chartcue.streaming.reports import stream_daily_report, stream_note_activity
from chartcue.streaming.worklists import (
    stream_attestation_match,
    stream_overdue_alerts,
    stream_ready_visits,
)

__all__ = [
    "stream_attestation_match",
    "stream_current_status",
    "stream_daily_report",
    "stream_distinct_changes",
    "stream_hourly_status_counts",
    "stream_note_activity",
    "stream_note_edit_bursts",
    "stream_overdue_alerts",
    "stream_ready_visits",
]
