"""Eligibility filters that determine which notes are in scope for the report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.text import text_equals
from chartcue.operators.filters import (
    filter_equals,
    filter_in_list,
    filter_lookback,
    filter_open_or_recent,
)
from chartcue.operators.joins import join_left_lookup, join_remapped_key
from chartcue.plans.clock import RunClock, build_single_run_clock
from chartcue.sources.tables import Tables, read_tables

SCOPE_TABLES = ("visits", "notes", "note_templates", "review_categories")
VISIT_KEYS = ("visit_id", "patient_id", "chart_id")

ELIGIBLE_COLUMNS = (
    "note_id",
    "patient_id",
    "chart_id",
    "visit_id",
    "archive_type",
    "author_id",
    "template_id",
    "visit_number",
    "mrn",
    "patient_name",
    "authored_at",
    "service_at",
    "note_type",
    "note_name",
)


def eligible_notes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return every in-scope note with its visit details and note type.

    A note is in scope if it is codable, was authored within the lookback period from a known
    template, and belongs to a visit that is open or ended within the lookback period.
    """
    tables = read_tables(spark, source, *SCOPE_TABLES)
    return build_eligible_notes(tables, config).drop("to_be_signed")


def codable_notes(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return the notes used for coding: free text or structured, and not cancelled."""
    active = filter_equals(tables["notes"], is_canceled=0)
    return filter_in_list(active, "entry_type", config.entry_types)


def is_open_visit(config: ReportConfig) -> Column:
    """Whether a visit is open, meaning the patient is still admitted."""
    return text_equals("visit_status", config.open_visit_status)


def filter_current_visits(
    visits: DataFrame, config: ReportConfig, run_time: Column
) -> DataFrame:
    """Filter to visits that are open, or were discharged or closed within the lookback period."""
    end_time_columns = ["discharged_at", "closed_at"]
    return filter_open_or_recent(
        visits, is_open_visit(config), end_time_columns, run_time, config.lookback_days
    )


def get_template_types(tables: Tables) -> DataFrame:
    """Return each template's most specific category name, or null without an active category."""
    with_category = join_left_lookup(
        tables["note_templates"],
        tables["review_categories"],
        ["category_id"],
        F.col("active") == 1,
    )
    return with_category.select(
        "template_id", F.coalesce("sub_category", "master_category").alias("category")
    )


def keep_in_scope(
    notes: DataFrame, tables: Tables, config: ReportConfig, clock: RunClock
) -> DataFrame:
    """Filter codable notes to those in scope, and add their visit details and note type.

    `notes` may already be joined to a day's changes, so that only that day's notes are shuffled
    for the join with visits.
    """
    recent = filter_lookback(
        notes, "authored_at", clock.first_run_time, config.lookback_days
    )
    visits = filter_current_visits(tables["visits"], config, clock.first_run_time)
    in_scope = join_remapped_key(
        recent, visits, VISIT_KEYS, "archive_type", config.archive_remap
    )
    if clock.varies:
        in_scope = filter_lookback(
            in_scope, "authored_at", clock.run_time, config.lookback_days
        )
        in_scope = filter_current_visits(in_scope, config, clock.run_time)
    return in_scope.join(get_template_types(tables), "template_id").withColumns(
        {
            "note_type": F.coalesce("category", "note_name"),
            "service_at": F.col("service_at_utc"),
        }
    )


def build_eligible_notes(tables: Tables, config: ReportConfig) -> DataFrame:
    """Build the `eligible_notes` rows, plus the `to_be_signed` flag for the finalized report."""
    notes = keep_in_scope(
        codable_notes(tables, config), tables, config, build_single_run_clock(config)
    )
    return notes.select(*ELIGIBLE_COLUMNS, "to_be_signed")
