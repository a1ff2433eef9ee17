"""Pipeline stages and business rules for the daily report."""

from chartcue.plans.activity import latest_note_status, note_activity
from chartcue.plans.observations import note_attestation, note_service
from chartcue.plans.report import (
    daily_notes_report,
    finalized_notes_report,
    report_for_window,
)
from chartcue.plans.roster import provider_division, provider_roster
from chartcue.plans.scope import eligible_notes

__all__ = [
    "daily_notes_report",
    "eligible_notes",
    "finalized_notes_report",
    "latest_note_status",
    "note_activity",
    "note_attestation",
    "note_service",
    "provider_division",
    "provider_roster",
    "report_for_window",
]
