"""Note editing and signing activity by user."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.codes import is_true
from chartcue.operators.filters import filter_not_null
from chartcue.operators.joins import join_back_max, join_left_lookup, join_role
from chartcue.operators.sequences import aggregate_sessions
from chartcue.operators.spans import count_cooccurrences, count_in_span
from chartcue.plans.roster import get_primary_codes
from chartcue.plans.signing import is_full_signature
from chartcue.sources.tables import read_tables, scan_table


def last_change_per_user(spark: SparkSession, source: str) -> DataFrame:
    """Return each note's history rows whose `created_at` matches any user's latest change to it.

    Other users' rows with the same timestamp are included. Exact duplicates are removed.
    """
    history = scan_table(spark, source, "note_history").distinct()
    return join_back_max(history, ["note_id", "user_id"], ["note_id"], "created_at")


def history_with_roles(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Enrich the change log with author and editor details, keeping each row exactly once."""
    tables = read_tables(
        spark, source, "providers", "provider_ids", "notes", "note_history"
    )
    providers = tables["providers"].select(
        "provider_id", F.col("display_name").alias("name"), "occupation"
    )
    code_flags = get_primary_codes(tables, config).select(
        "provider_id", F.lit(True).alias("coded")
    )
    # Use a full outer join because a code may reference an id missing from the providers table.
    editors = providers.join(code_flags.distinct(), "provider_id", "full")
    notes = tables["notes"].select("note_id", "author_id")
    note_authors = join_role(notes, providers, "author_id", "provider_id", "author")

    changes = join_left_lookup(tables["note_history"], note_authors, ["note_id"])
    return join_role(changes, editors, "user_id", "provider_id", "editor").select(
        "note_id",
        "user_id",
        "history_at",
        "author_id",
        "author_occupation",
        "editor_name",
        "editor_occupation",
        is_true(F.col("user_id") == F.col("author_id")).alias("by_author"),
        is_true(F.col("editor_coded")).alias("editor_has_primary_id"),
    )


def user_work_sessions(
    spark: SparkSession, source: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's changes, starting a new session when inactivity exceeds `gap`."""
    history = filter_not_null(
        scan_table(spark, source, "note_history"), "user_id", "history_at"
    )
    return aggregate_sessions(
        history,
        ["user_id"],
        "history_at",
        gap,
        F.count("*").alias("change_count"),
        F.count_distinct("note_id").alias("note_count"),
        F.count_if(is_full_signature()).alias("signature_count"),
        spread_by="note_id",
    )


def bulk_signing_peaks(
    spark: SparkSession, source: str, window_duration: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return each user's peak signature count in a sliding window, to detect notes signed unread.

    `peak_at` is the timestamp of the signature that ends the earliest peak window.
    """
    history = filter_not_null(
        scan_table(spark, source, "note_history"), "user_id", "history_at"
    )
    signatures = (
        history.filter(is_full_signature())
        .select("user_id", "note_id", "history_at")
        .distinct()
    )
    timestamp_counts = signatures.groupBy("user_id", "history_at").count()
    rolling_counts = count_in_span(
        timestamp_counts,
        signatures,
        ["user_id"],
        "history_at",
        end=F.col("history_at"),
        width=window_duration,
        name="load",
        include_start=False,
    )
    return rolling_counts.groupBy("user_id").agg(
        F.sum("count").alias("signature_count"),
        F.max("load").alias("peak_count"),
        F.min_by("history_at", F.struct(-F.col("load"), "history_at")).alias("peak_at"),
    )


def concurrent_edits(
    spark: SparkSession, source: str, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find possible write conflicts: pairs of users who edited the same note within `max_gap`."""
    history = filter_not_null(
        scan_table(spark, source, "note_history"), "user_id", "history_at"
    )
    conflicts = count_cooccurrences(
        history, ["note_id"], "user_id", "history_at", max_gap
    )
    return conflicts.withColumnsRenamed(
        {"actor_a": "user_a", "actor_b": "user_b", "pair_count": "clash_count"}
    )
