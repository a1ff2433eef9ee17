"""Note activity, the first result set: changes to in-scope notes within the report window."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.codes import replace_sentinel, yes_no_flag
from chartcue.functions.text import text_equals
from chartcue.operators.filters import filter_between, filter_equals
from chartcue.operators.hot_keys import task_count
from chartcue.operators.joins import (
    group_max,
    join_by_first_key,
    join_role,
    join_skew_aware,
    join_time_window,
    prefilter_by_keys,
)
from chartcue.operators.pruning import fits_broadcast, apply_bloom_filter
from chartcue.operators.ranking import keep_max_per_key, latest_per_key
from chartcue.plans.clock import RunClock, build_single_run_clock
from chartcue.plans.inputs import read_for_run
from chartcue.plans.roster import (
    ROSTER_TABLES,
    build_roster,
    build_roster_periods,
    roster_in_force,
)
from chartcue.plans.scope import SCOPE_TABLES, codable_notes, keep_in_scope
from chartcue.plans.signing import is_finalizing, status_label
from chartcue.sources.schemas import ACTIVITY_SCHEMA, NOTE_KEYS
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import Tables

ACTIVITY_TABLES = (*ROSTER_TABLES, *SCOPE_TABLES, "note_history")
HISTORY_KEYS = ("note_id", "patient_id", "archive_type")


def note_activity(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return in-window changes to billable providers' notes, with author, attending and status.

    Rows are not deduplicated: a duplicate history row, or a provider with two primary codes,
    produces two rows.
    """
    return build_activity(read_for_run(spark, source, config, ACTIVITY_TABLES), config)


def latest_note_status(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return each note's latest change in the window by `signed_at`, keeping all ties."""
    return build_latest_changes(
        read_for_run(spark, source, config, ACTIVITY_TABLES), config
    )


def filter_reportable_history(history: DataFrame, config: ReportConfig) -> DataFrame:
    """Filter to finalizing changes if `config.finalized_only` is set; otherwise keep all rows."""
    return history.filter(is_finalizing()) if config.finalized_only else history


def with_window_changes(
    notes: DataFrame, history: DataFrame, clock: RunClock
) -> DataFrame:
    """Join notes to their changes within the report window."""
    return join_time_window(
        notes, history, HISTORY_KEYS, "history_at", clock.window_start, clock.window_end
    )


def get_latest_window_changes(
    history: DataFrame, config: ReportConfig, clock: RunClock
) -> DataFrame:
    """Return each note's latest in-window changes by `created_at`, with the columns reports use.

    Notes join the change log on all of `HISTORY_KEYS`, and every downstream filter keeps or drops
    a note's changes together. The latest changes can therefore be selected here, on narrow rows
    and before any join.
    """
    keys = [*HISTORY_KEYS, *clock.keys]
    in_window = filter_between(
        history, "history_at", clock.window_start, clock.window_end
    )
    latest_per_editor = group_max(
        filter_reportable_history(in_window, config),
        [*keys, "user_id", "status_code"],
        "created_at",
    )
    return keep_max_per_key(latest_per_editor, keys, "created_at")


def enrich_changes(
    changes: DataFrame,
    roster: DataFrame,
    config: ReportConfig,
    extra_columns: Sequence[str] = (),
    roster_condition: Callable[[str], Column] = lambda role: F.lit(True),
) -> DataFrame:
    """Build activity rows from reportable changes already joined to their in-scope notes.

    The attending of a change is the user who made it, if that user is an attending. Otherwise the
    code and name fall back to the author's, but the division stays null.

    Args:
        extra_columns: Columns of `changes` to append after the activity columns.
        roster_condition: Maps a role to a join condition that checks whether the roster row
            joined in that role applies to the change.
    """
    with_author = _join_author(changes, roster, roster_condition("author"))
    with_attending = _join_attending(
        with_author, roster, config, roster_condition("editor")
    )
    return _select_activity_columns(with_attending, config, extra_columns)


def _join_author(
    notes: DataFrame, roster: DataFrame, condition: Column | None = None
) -> DataFrame:
    return join_role(
        notes, roster, "author_id", "provider_id", "author", "inner", condition
    )


def _join_attending(
    changes: DataFrame,
    roster: DataFrame,
    config: ReportConfig,
    condition: Column | bool = True,
) -> DataFrame:
    is_attending = text_equals("editor_occupation", config.attending_role) & condition
    return join_role(
        changes, roster, "user_id", "provider_id", "editor", "left", is_attending
    )


def _select_activity_columns(
    df: DataFrame, config: ReportConfig, extra_columns: Sequence[str]
) -> DataFrame:
    """Project changes joined to their note, author and attending onto the activity schema."""
    label = status_label(config)
    if config.finalized_only:
        df = filter_equals(df, to_be_signed=0)
        label = F.lit(config.finalized_label)

    is_resident_author = text_equals("author_occupation", config.resident_role)
    derived_columns = {
        "signed_at": F.col("created_at"),
        "author_code": F.col("author_id_code"),
        "author_name": F.col("author_display_name"),
        "attending_code": F.coalesce("editor_id_code", "author_id_code"),
        "attending_name": F.coalesce("editor_display_name", "author_display_name"),
        "resident_involvement": yes_no_flag(is_resident_author),
        "status_label": label,
        "division": replace_sentinel(
            F.col("editor_division"), config.no_division_label, F.col("author_division")
        ),
    }
    return df.withColumns(derived_columns).select(
        *ACTIVITY_SCHEMA.names, *extra_columns
    )


def _keep_in_scope_pruned(
    notes: DataFrame, tables: Tables, config: ReportConfig, clock: RunClock
) -> DataFrame:
    """Apply `keep_in_scope`, pruning visits with a Bloom filter if too large to broadcast."""
    if not fits_broadcast(tables["visits"]):
        notes = materialize(notes)
        tables = {
            **tables,
            "visits": apply_bloom_filter(tables["visits"], notes, "visit_id"),
        }
    return keep_in_scope(notes, tables, config, clock)


def _enrich_changes_by_note(
    changes: DataFrame, tables: Tables, config: ReportConfig, clock: RunClock
) -> DataFrame:
    """Build activity rows from the materialized latest changes of windows that share a run time.

    Each note is joined to its visit and author once, however many days it appears on. Changes stay
    narrow until the final join, which leaves the wide rows partitioned by note for downstream
    steps. There is no skew on `note_id`, since only each day's tied latest changes remain.
    """
    roster = materialize(build_roster(tables, config))
    notes = prefilter_by_keys(codable_notes(tables, config), changes, "note_id")
    with_author = _join_author(
        _keep_in_scope_pruned(notes, tables, config, clock), roster
    )
    with_attending = _join_attending(changes, roster, config).repartition(
        task_count(changes), "note_id"
    )
    return _select_activity_columns(
        join_by_first_key(with_attending, with_author, HISTORY_KEYS), config, clock.keys
    )


def _enrich_materialized_changes(
    changes: DataFrame,
    tables: Tables,
    config: ReportConfig,
    clock: RunClock,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Build activity rows from materialized changes, shuffling only their notes and visits."""
    notes = apply_bloom_filter(codable_notes(tables, config), changes, "note_id")
    changes = _keep_in_scope_pruned(
        join_skew_aware(changes, notes, HISTORY_KEYS), tables, config, clock
    )
    extra_columns = [*clock.keys, *{"history_at"}.intersection(changes.columns)]
    if clock.varies:
        roster_periods = build_roster_periods(tables, config, clock)
        roster_condition = partial(roster_in_force, config=config, clock=clock)
        return enrich_changes(
            changes, roster_periods, config, extra_columns, roster_condition
        )
    roster = build_roster(tables, config) if roster is None else roster
    return enrich_changes(changes, roster, config, extra_columns)


def build_timestamped_activity(
    history: DataFrame,
    tables: Tables,
    config: ReportConfig,
    clock: RunClock,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Build activity rows for all of `history`, including `clock.keys` and `history_at`.

    The changes are materialized first, so Spark has accurate size statistics and can broadcast
    them on a low-volume day.
    """
    columns = [
        *HISTORY_KEYS,
        *clock.keys,
        "user_id",
        "status_code",
        "created_at",
        "history_at",
    ]
    changes = materialize(filter_reportable_history(history, config).select(*columns))
    return _enrich_materialized_changes(changes, tables, config, clock, roster)


def build_activity(
    tables: Tables,
    config: ReportConfig,
    roster: DataFrame | None = None,
    clock: RunClock | None = None,
) -> DataFrame:
    """Build the `note_activity` rows for each run in `clock`, reusing `roster` if provided."""
    clock = clock or build_single_run_clock(config)
    window = clock.window_start, clock.window_end
    in_window = filter_between(tables["note_history"], "history_at", *window)
    return build_timestamped_activity(in_window, tables, config, clock, roster).drop(
        "history_at"
    )


def get_latest_activity(
    activity: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Derive the `latest_note_status` rows from an existing activity DataFrame."""
    return latest_per_key(activity, [*NOTE_KEYS, *extra_keys], "signed_at")


def enrich_latest_changes(
    changes: DataFrame, tables: Tables, config: ReportConfig, clock: RunClock
) -> DataFrame:
    """Build `latest_note_status` rows per run from materialized `get_latest_window_changes`."""
    # Deduplicate codes early: duplicates would fan out in each role join, only to be dropped later.
    tables = {**tables, "provider_ids": tables["provider_ids"].distinct()}
    if clock.shares_run_time:
        return _enrich_changes_by_note(changes, tables, config, clock).distinct()
    enriched = _enrich_materialized_changes(changes, tables, config, clock)
    # Only ties remain per note, so one shuffle serves both the deduplication and the next join.
    return enriched.repartition(*NOTE_KEYS, *clock.keys).distinct()


def build_latest_changes(tables: Tables, config: ReportConfig) -> DataFrame:
    """Build the `latest_note_status` rows without computing the full activity."""
    clock = build_single_run_clock(config)
    changes = materialize(
        get_latest_window_changes(tables["note_history"], config, clock)
    )
    return enrich_latest_changes(changes, tables, config, clock)
