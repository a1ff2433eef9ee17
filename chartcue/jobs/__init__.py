"""Jobs that write results to storage. Their run time defaults to the current local time."""

from chartcue.jobs.backfill import (
    backfill_reports,
    recover_late_changes,
    stored_corrections,
)
from chartcue.jobs.daily import (
    DailyResults,
    daily_run,
    export_extract,
    read_extract,
    report_stages,
    stored_activity,
    stored_reports,
)
from chartcue.jobs.handoff import hand_off_report, store_clustered_tables
from chartcue.jobs.landing import (
    history_load_totals,
    history_quarantine,
    history_table,
    landed_days,
    load_history,
)
from chartcue.jobs.merging import coder_table, merge_report

__all__ = [
    "DailyResults",
    "backfill_reports",
    "coder_table",
    "daily_run",
    "export_extract",
    "hand_off_report",
    "history_load_totals",
    "history_quarantine",
    "history_table",
    "landed_days",
    "load_history",
    "merge_report",
    "read_extract",
    "recover_late_changes",
    "report_stages",
    "store_clustered_tables",
    "stored_activity",
    "stored_corrections",
    "stored_reports",
]
