"""Note status history and transitions over the full change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import (
    CANCELLED_STATUS,
    PINNED_RUN,
    UNFINISHED_STATUSES,
    ReportConfig,
)
from chartcue.functions.codes import is_true
from chartcue.functions.times import seconds_between
from chartcue.operators.joins import join_skew_aware
from chartcue.operators.ranking import keep_max_per_key
from chartcue.operators.sequences import collapse_runs, with_next
from chartcue.plans.signing import (
    get_finalization_times,
    get_latest_signatures,
    status_label,
)
from chartcue.sources.tables import scan_table

CHANGE_ORDER = ("created_at", "history_at", "status_code")


def _read_status_changes(spark: SparkSession, source: str) -> DataFrame:
    """Read change log rows with a non-null `created_at`.

    Rows that match on all selected columns represent the same change.
    """
    history = scan_table(spark, source, "note_history")
    changes = history.filter(F.col("created_at").isNotNull())
    return changes.select("note_id", *CHANGE_ORDER)


def current_note_status(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return each note's most recently written status, with one row per distinct status on ties."""
    history = scan_table(spark, source, "note_history")
    labelled = history.withColumn("status_label", status_label(config))
    return keep_max_per_key(
        get_latest_signatures(labelled, "status_label"), ["note_id"], "signed_at"
    )


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and mean duration of transitions between consecutive status codes."""
    changes = _read_status_changes(spark, source)
    transitions = with_next(
        changes, ["note_id"], CHANGE_ORDER, ["created_at", "status_code"]
    )
    total_seconds = F.sum(seconds_between("created_at", "next.created_at")).cast(
        "double"
    )
    return (
        transitions.filter(F.col("next").isNotNull())
        .groupBy(
            F.col("status_code").alias("from_status"),
            F.col("next.status_code").alias("to_status"),
        )
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("note_id").alias("note_count"),
            (total_seconds / F.count("*")).alias("mean_seconds"),
        )
    )


def status_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Build each note's status validity intervals (SCD Type 2) for point-in-time lookups.

    Each interval ends where the next one starts. A note's last interval has a null `valid_to`.
    """
    runs = collapse_runs(
        _read_status_changes(spark, source), ["note_id"], CHANGE_ORDER, "status_code"
    )
    return runs.select(
        "note_id",
        F.col("run_no").cast("int").alias("interval_no"),
        "status_code",
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("row_count").alias("change_count"),
    )


def changes_after_final(spark: SparkSession, source: str) -> DataFrame:
    """Find notes changed after they were first finalized, whose visits may need recoding."""
    history = scan_table(spark, source, "note_history")
    is_after_final = F.col("created_at") > F.col("final_at")
    status = F.col("status_code")
    return (
        join_skew_aware(
            history.distinct(),
            get_finalization_times(history),
            ["note_id"],
            where=is_after_final,
        )
        .groupBy("note_id", "final_at")
        .agg(
            F.count("*").alias("change_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.max("created_at").alias("last_change_at"),
            is_true(F.bool_or(status.isin(*UNFINISHED_STATUSES))).alias("reopened"),
            is_true(F.bool_or(status == CANCELLED_STATUS)).alias("cancelled"),
        )
    )
