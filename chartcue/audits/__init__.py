"""Audits for source data quality, report coverage and billing compliance."""

from chartcue.audits.compliance import (
    audit_note_sample,
    duplicate_notes,
    invalid_account_activity,
    signature_flag_mismatches,
)
from chartcue.audits.coverage import (
    ambiguous_lookups,
    history_arrival_delays,
    missed_changes,
    report_exclusion_reasons,
)
from chartcue.audits.source import (
    broken_references,
    key_disagreements,
    source_key_check,
    source_schema_check,
    spelling_variants,
)

__all__ = [
    "ambiguous_lookups",
    "audit_note_sample",
    "broken_references",
    "duplicate_notes",
    "history_arrival_delays",
    "invalid_account_activity",
    "key_disagreements",
    "missed_changes",
    "report_exclusion_reasons",
    "signature_flag_mismatches",
    "source_key_check",
    "source_schema_check",
    "spelling_variants",
]
