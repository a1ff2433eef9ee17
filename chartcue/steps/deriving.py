"""The report's column derivations, each applied in isolation to a full table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.codes import replace_sentinel, yes_no_flag
from chartcue.functions.text import normalize_text
from chartcue.functions.times import (
    day_diff,
    day_floor,
    day_of,
    previous_day_window,
    run_clock,
    shift_time,
    to_datetime,
)
from chartcue.plans.clock import build_single_run_clock
from chartcue.plans.signing import is_finalizing, is_full_signature, status_label
from chartcue.sources.tables import scan_table
from chartcue.steps.filtering import window_changes


def changes_in_report_terms(spark: SparkSession, source: str) -> DataFrame:
    """Select change log columns under their report names; `created_at` becomes `signed_at`."""
    return scan_table(spark, source, "note_history").select(
        "note_id",
        F.col("user_id").alias("editor_id"),
        F.col("created_at").alias("signed_at"),
    )


def changes_with_signing_flags(spark: SparkSession, source: str) -> DataFrame:
    """Add full-signature and finalization flags to each change; null if unknown."""
    flags = {"signs_in_full": is_full_signature(), "finalizes": is_finalizing()}
    return scan_table(spark, source, "note_history").withColumns(flags)


def stamped_window_changes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the changes in the report window, with the window bounds added as columns."""
    return build_single_run_clock(config).stamp_window(
        window_changes(spark, source, config)
    )


def change_status_labels(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return each change's status code and the label shown to medical coders."""
    history = scan_table(spark, source, "note_history")
    return history.select(
        "note_id", "status_code", status_label(config).alias("status_label")
    )


def visit_end_times(spark: SparkSession, source: str) -> DataFrame:
    """Return each visit's end time: `discharged_at`, falling back to `closed_at`."""
    ended_at = F.coalesce("discharged_at", "closed_at")
    return scan_table(spark, source, "visits").select(
        "visit_id", ended_at.alias("ended_at")
    )


def awaited_signatures(spark: SparkSession, source: str) -> DataFrame:
    """Return whether each note is awaiting a signature; a null flag maps to 'No'."""
    awaits_signature = yes_no_flag(F.col("to_be_signed") == 1)
    return scan_table(spark, source, "notes").select(
        "note_id", awaits_signature.alias("awaits_signature")
    )


def visit_archive_types(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return each visit's archive type and the remapped type that its notes must have."""
    note_archive_type = F.col("archive_type")
    for sentinel, replacement in config.archive_remap.items():
        note_archive_type = replace_sentinel(
            note_archive_type, sentinel, F.lit(replacement)
        )
    visits = scan_table(spark, source, "visits")
    return visits.select(
        "visit_id", "archive_type", note_archive_type.alias("note_archive_type")
    )


def changes_seen_by_run(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return each change with the run time and a flag for whether it was written by then."""
    run_time = run_clock(config.run_time)
    return scan_table(spark, source, "note_history").select(
        "note_id",
        "created_at",
        run_time.alias("run_time"),
        (F.col("created_at") <= run_time).alias("already_written"),
    )


def account_grace_ends(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return each provider's roster cutoff: account expiry plus grace period; null if no expiry."""
    ends_at = shift_time("account_expires_at", timedelta(days=config.expiry_grace_days))
    providers = scan_table(spark, source, "providers")
    return providers.select(
        "provider_id", "account_expires_at", ends_at.alias("grace_ends_at")
    )


def change_writing_delays(spark: SparkSession, source: str) -> DataFrame:
    """Return the delay in calendar days between each change's event time and write time."""
    delay = day_diff("history_at", "created_at")
    history = scan_table(spark, source, "note_history")
    return history.select(
        "note_id", "history_at", "created_at", delay.alias("delay_days")
    )


def change_days(spark: SparkSession, source: str) -> DataFrame:
    """Truncate each change's event time to the start of its report day."""
    history = scan_table(spark, source, "note_history")
    return history.select(
        "note_id", "history_at", day_floor("history_at").alias("day_start")
    )


def windows_when_written(spark: SparkSession, source: str) -> DataFrame:
    """Return the report window that a run at each change's write time would have covered."""
    start, end = previous_day_window("created_at")
    return scan_table(spark, source, "note_history").select(
        "note_id", "created_at", start.alias("window_start"), end.alias("window_end")
    )


def service_times(spark: SparkSession, source: str) -> DataFrame:
    """Return each note's service time and day as TIMESTAMP_NTZ, without converting from UTC."""
    return scan_table(spark, source, "notes").select(
        "note_id",
        to_datetime("service_at_utc").alias("service_at"),
        to_datetime(day_of("service_at_utc")).alias("service_day"),
    )


def note_name_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return each note's name and the normalized key used for comparison and sorting."""
    notes = scan_table(spark, source, "notes")
    return notes.select(
        "note_id", "note_name", normalize_text("note_name").alias("name_key")
    )
