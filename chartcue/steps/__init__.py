"""Individual report steps, exposed as standalone queries.

Use them to debug a missing or incorrect report row by applying one rule to a table in isolation.
They also serve as usage examples for the operators.
"""

from chartcue.steps.deriving import (
    account_grace_ends,
    awaited_signatures,
    change_days,
    change_status_labels,
    change_writing_delays,
    changes_in_report_terms,
    changes_seen_by_run,
    changes_with_signing_flags,
    note_name_keys,
    service_times,
    stamped_window_changes,
    visit_archive_types,
    visit_end_times,
    windows_when_written,
)
from chartcue.steps.filtering import (
    active_primary_codes,
    attestation_observations,
    in_house_codes,
    memberships_naming_divisions,
    notes_in_lookback,
    open_or_recent_visits,
    providers_who_may_bill,
    unexpired_memberships,
    window_changes,
)
from chartcue.steps.joining import (
    changes_with_attending,
    least_group_names,
    least_primary_codes,
    note_categories,
    notes_in_their_archive,
    notes_on_their_visit,
    notes_with_window_changes,
    providers_with_codes,
    recent_templated_notes,
    resident_authorship,
    topic_observations,
)
from chartcue.steps.reducing import (
    distinct_changes,
    first_observations,
    last_written_rows,
    last_written_times,
    latest_distinct_changes,
    visits_by_patient_name,
)
from chartcue.steps.storing import (
    bucketed_roster,
    declared_notes,
    exported_day,
    staged_roster_sizes,
)

__all__ = [
    "account_grace_ends",
    "active_primary_codes",
    "attestation_observations",
    "awaited_signatures",
    "bucketed_roster",
    "change_days",
    "change_status_labels",
    "change_writing_delays",
    "changes_in_report_terms",
    "changes_seen_by_run",
    "changes_with_attending",
    "changes_with_signing_flags",
    "declared_notes",
    "distinct_changes",
    "exported_day",
    "first_observations",
    "in_house_codes",
    "last_written_rows",
    "last_written_times",
    "latest_distinct_changes",
    "least_group_names",
    "least_primary_codes",
    "memberships_naming_divisions",
    "note_categories",
    "note_name_keys",
    "notes_in_lookback",
    "notes_in_their_archive",
    "notes_on_their_visit",
    "notes_with_window_changes",
    "open_or_recent_visits",
    "providers_who_may_bill",
    "providers_with_codes",
    "recent_templated_notes",
    "resident_authorship",
    "service_times",
    "staged_roster_sizes",
    "stamped_window_changes",
    "topic_observations",
    "unexpired_memberships",
    "visit_archive_types",
    "visit_end_times",
    "visits_by_patient_name",
    "window_changes",
    "windows_when_written",
]
