"""The daily report, the second result set: built for a single run or a batch of days."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, PINNED_WINDOW, ReportConfig
from chartcue.functions.codes import is_true, yes_no_flag
from chartcue.functions.times import day_of
from chartcue.operators.filters import is_on_days
from chartcue.operators.joins import join_by_first_key
from chartcue.operators.ranking import sort_rows
from chartcue.plans.activity import (
    build_activity,
    enrich_latest_changes,
    get_latest_window_changes,
    get_latest_activity,
)
from chartcue.plans.clock import RunClock, build_daily_run_clock, build_single_run_clock
from chartcue.plans.inputs import read_for_run
from chartcue.plans.observations import build_observation_facts
from chartcue.sources.schemas import NOTE_KEYS, REPORT_SCHEMA
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import Tables

REPORT_ORDER = ("patient_name", "note_type", "service_at", "note_id")


def daily_notes_report(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Build the daily extract that coders use to find visits that may be ready for coding.

    It lists each billable provider's note that changed in the window, in any status, with its
    latest status, attending, attestation, service and division. Rows are sorted by patient name,
    note type, service time and note id. Tied changes or multiple primary codes produce multiple
    rows per note.

    `chartcue.jobs.daily_run` delivers it together with the note activity, using local time.
    """
    tables = read_for_run(spark, source, config)
    return sort_rows(
        build_report_from_history(tables, config, build_single_run_clock(config)),
        REPORT_ORDER,
    )


def report_for_window(
    spark: SparkSession,
    source: str,
    config: ReportConfig = PINNED_RUN,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Build the report for a custom inclusive window, using each note's latest change across it.

    Lookbacks and group expiry are still relative to the run time, and flags use their current
    values, so this is a rerun rather than a point-in-time snapshot. Provide both bounds, as
    arguments or through `config.window`. Only the pinned run time has a default, `PINNED_WINDOW`.
    """
    default_window = PINNED_WINDOW if config.run_time == PINNED_RUN.run_time else None
    window = (start, end) if start or end else config.window or default_window
    if window is None or None in window:
        raise ValueError("give both the start and the end of the window")
    return daily_notes_report(spark, source, replace(config, window=window))


def finalized_notes_report(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Build the report with only fully signed notes that are complete or final.

    The filter is applied before each note's latest change is selected, so a later unsigned change
    does not mask the signature.
    """
    return daily_notes_report(spark, source, replace(config, finalized_only=True))


def _build_report_rows(
    latest: DataFrame, facts: DataFrame, clock: RunClock
) -> DataFrame:
    """Join the latest changes to `build_observation_facts` output and select the report columns.

    The latest changes are distinct and every dropped column is functionally dependent on the note
    id, so the report needs no extra shuffle to deduplicate.
    """
    # Both joins preserve the existing partitioning of the latest changes.
    if clock.shares_run_time:
        joined = join_by_first_key(latest, facts, NOTE_KEYS, "left")
    else:
        joined = latest.join(facts, [*NOTE_KEYS, *clock.keys], "left")
    with_attestation = joined.withColumn(
        "attestation_present", yes_no_flag(F.col("attested"))
    )
    return clock.stamp_window(with_attestation).select(
        *clock.keys, *REPORT_SCHEMA.names
    )


def build_report_from_history(
    tables: Tables, config: ReportConfig, clock: RunClock
) -> DataFrame:
    """Build the unsorted report for each run in `clock` directly from the change log.

    The log is scanned once. Its latest changes are materialized and used to prefilter every other
    large table.
    """
    changes = materialize(
        get_latest_window_changes(tables["note_history"], config, clock)
    )
    latest = enrich_latest_changes(changes, tables, config, clock)
    return _build_report_rows(
        latest, build_observation_facts(tables, config, clock, changes), clock
    )


def build_report_from_activity(
    activity: DataFrame, tables: Tables, config: ReportConfig, clock: RunClock
) -> DataFrame:
    """Build the unsorted report for each run in `clock` from its materialized activity."""
    latest = get_latest_activity(activity, clock.keys)
    return _build_report_rows(
        latest, build_observation_facts(tables, config, clock, activity), clock
    )


def build_report(latest: DataFrame, tables: Tables, config: ReportConfig) -> DataFrame:
    """Build the sorted report for a single run from its materialized latest changes."""
    clock = build_single_run_clock(config)
    facts = build_observation_facts(tables, config, clock, latest)
    return sort_rows(_build_report_rows(latest, facts, clock), REPORT_ORDER)


def build_daily_activity(
    tables: Tables,
    days: Sequence[date],
    config: ReportConfig,
    as_delivered: bool = False,
) -> DataFrame:
    """Build the note activity of the scheduled runs for `days`, with a `report_date` column.

    Each change belongs to exactly one day, so all days are processed in a single pass over the
    tables. Each row is still evaluated against its own day's run time.

    Args:
        as_delivered: Exclude late-arriving history, written after its day's run started.
    """
    clock = build_daily_run_clock(days, config)
    history = tables["note_history"].filter(is_on_days("history_at", days))
    history = history.withColumn("report_date", day_of("history_at"))
    if as_delivered:
        history = history.filter(~is_true(F.col("created_at") > clock.run_time))
    return build_activity({**tables, "note_history": history}, config, clock=clock)
