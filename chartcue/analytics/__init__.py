"""Additional analytics for coding teams, built on the same tables as the daily report."""

from chartcue.analytics.divisions import (
    division_service_totals,
    provider_monthly_output,
    top_note_types_by_division,
)
from chartcue.analytics.editors import (
    bulk_signing_peaks,
    concurrent_edits,
    history_with_roles,
    last_change_per_user,
    user_work_sessions,
)
from chartcue.analytics.estimates import (
    approx_heavy_users,
    approx_patients_by_division,
    approx_rolling_patients,
    approx_signing_percentiles,
)
from chartcue.analytics.networks import (
    cosigning_teams,
    patient_identity_clusters,
    provider_reliance_rank,
)
from chartcue.analytics.notes import (
    daily_open_backlog,
    note_day_gaps,
    note_observation_pivot,
    patient_note_index,
    unsigned_note_aging,
)
from chartcue.analytics.statuses import (
    changes_after_final,
    current_note_status,
    status_intervals,
    status_transitions,
)
from chartcue.analytics.supervision import (
    cosign_turnaround,
    resident_attestation_rates,
    unattested_cosignatures,
)
from chartcue.analytics.visits import (
    discharge_to_ready_lag,
    latest_note_per_visit,
    reported_visit_worklist,
    status_at_discharge,
    visit_coding_readiness,
    visit_documentation_gaps,
    visit_main_attending,
    visit_review_triggers,
    visit_service_episodes,
)

__all__ = [
    "approx_heavy_users",
    "approx_patients_by_division",
    "approx_rolling_patients",
    "approx_signing_percentiles",
    "bulk_signing_peaks",
    "changes_after_final",
    "concurrent_edits",
    "cosign_turnaround",
    "cosigning_teams",
    "current_note_status",
    "daily_open_backlog",
    "discharge_to_ready_lag",
    "division_service_totals",
    "history_with_roles",
    "last_change_per_user",
    "latest_note_per_visit",
    "note_day_gaps",
    "note_observation_pivot",
    "patient_identity_clusters",
    "patient_note_index",
    "provider_monthly_output",
    "provider_reliance_rank",
    "reported_visit_worklist",
    "resident_attestation_rates",
    "status_at_discharge",
    "status_intervals",
    "status_transitions",
    "top_note_types_by_division",
    "unattested_cosignatures",
    "unsigned_note_aging",
    "user_work_sessions",
    "visit_coding_readiness",
    "visit_documentation_gaps",
    "visit_main_attending",
    "visit_review_triggers",
    "visit_service_episodes",
]
