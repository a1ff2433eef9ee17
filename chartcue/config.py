"""Business rules and time settings for a report run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta
from typing import Any

# Occupations whose notes can be billed.
BILLABLE_OCCUPATIONS = (
    "Attending",
    "Resident",
    "Physician",
    "Physician Assistant",
    "Nurse Practitioner",
    "Clinical Psychologist",
    "Licensed Clinical Social Worker",
)

# Source system status codes mapped to the labels shown to coders, plus a fallback label.
STATUS_LABELS = {
    0: "No Document status",
    1: "Incomplete,Appended",
    2: "Complete,Appended",
    3: "Final,Appended",
    4: "Appended",
    5: "Incomplete",
    6: "Complete",
    7: "Final",
    8: "Cancelled",
    9: "In-Progress",
}
UNKNOWN_STATUS_LABEL = "Check SCM"

# Status, signature and entry type codes used by the source system.
FINAL_STATUSES = (2, 3, 6, 7)
UNFINISHED_STATUSES = (1, 5, 9)
CANCELLED_STATUS = 8
FULLY_SIGNED = 4
FREE_TEXT_ENTRY = 1
STRUCTURED_ENTRY = 4


@dataclass(frozen=True)
class ReportConfig:
    """Settings that, together with the source tables, fully determine a run's output.

    Attributes:
        run_time: Timezone-naive local time of the run. It is captured once, here, so every stage
            uses the same value even when a run crosses midnight.
        window: Inclusive start and end of the reporting window. Defaults to the day before the
            run, from 00:00:00 to 23:59:59.
        finalized_only: Report only complete or final notes that are fully signed.
        scheduled_at: Start time of the daily run, also used as the as-of time for past days.
        lookback_days: Maximum age of a note, an ended visit or an observation.
        expiry_grace_days: Grace period during which an expired account is still treated as valid.
        excluded_id_prefix: ID code prefix of external referrers, who cannot sign.
        excluded_groups: Catch-all signature groups that do not identify a division.
        archive_remap: Maps a visit's archive type to the equivalent type used on its notes.
    """

    run_time: datetime = field(default_factory=datetime.now)
    window: tuple[datetime, datetime] | None = None
    finalized_only: bool = False
    scheduled_at: time = time(6)
    lookback_days: int = 365
    expiry_grace_days: int = 1

    occupations: tuple[str, ...] = BILLABLE_OCCUPATIONS
    resident_role: str = "Resident"
    attending_role: str = "Attending"
    id_type: str = "Primary ID"
    excluded_id_prefix: str = "OUTREF"
    excluded_groups: tuple[str, ...] = ("All Physicians",)
    no_division_label: str = "No Division"

    open_visit_status: str = "ADM"
    entry_types: tuple[int, ...] = (FREE_TEXT_ENTRY, STRUCTURED_ENTRY)
    archive_remap: dict[int, int] = field(default_factory=lambda: {99: 0})
    status_labels: dict[int, str] = field(default_factory=STATUS_LABELS.copy)
    unknown_status_label: str = UNKNOWN_STATUS_LABEL
    finalized_label: str = "Finalized"

    attestation_prefix: str = "attestation statement"
    service_item: str = "service topic"

    def __post_init__(self) -> None:
        if any(timestamp.tzinfo for timestamp in (self.run_time, *(self.window or ()))):
            raise ValueError(
                "the tables hold local times, so give times without a zone"
            )
        if self.window and self.window[0] > self.window[1]:
            raise ValueError(f"the window starts at {self.window[0]}, after its end")

    @classmethod
    def from_rules(cls, rules: Mapping[str, Any]) -> ReportConfig:
        """Build a config for the current local time from site-specific rules parsed from JSON."""
        settings = {}
        for name, value in rules.items():
            if isinstance(value, list):
                settings[name] = tuple(value)
            elif isinstance(value, Mapping):
                settings[name] = {
                    int(code): mapped_value for code, mapped_value in value.items()
                }
            else:
                settings[name] = (
                    time.fromisoformat(value) if name == "scheduled_at" else value
                )
        defaults = vars(cls())
        for name, value in settings.items():
            if name not in defaults or type(value) is not type(defaults[name]):
                raise ValueError(f"{name} is not a rule that takes {rules[name]!r}")
        return cls(**settings)

    @property
    def report_date(self) -> date:
        """The date covered by a scheduled run at `run_time`."""
        return self.run_time.date() - timedelta(days=1)

    def weeks_before_report(self, weeks: int) -> datetime:
        """Return the start of the day the given number of weeks before the report date."""
        return datetime.combine(self.report_date - timedelta(weeks=weeks), time.min)

    def for_report_date(self, day: date) -> ReportConfig:
        """Return the config for the scheduled run that covers `day`, which starts the next day."""
        run_time = datetime.combine(day + timedelta(days=1), self.scheduled_at)
        return replace(self, run_time=run_time, window=None)


# Queries default to this fixed run time so that their results are reproducible.
# Jobs and the CLI default to the current local time.
PINNED_RUN = ReportConfig(run_time=datetime(2024, 1, 16, 6))
PINNED_WINDOW = (datetime(2023, 12, 1), datetime(2024, 1, 14, 17, 59, 59, 997000))


def days_between(first_day: date, last_day: date) -> list[date]:
    """Return all dates from `first_day` to `last_day`, inclusive."""
    if first_day > last_day:
        raise ValueError(f"the first day {first_day} is after the last day {last_day}")
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
