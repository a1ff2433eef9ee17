"""Streaming views over the note change log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.times import hour_floor
from chartcue.operators.filters import filter_not_null
from chartcue.operators.sequences import merge_sessions, aggregate_slot_spans
from chartcue.plans.signing import is_full_signature, status_label
from chartcue.sources.schemas import COUNT, ID, TIME, build_schema
from chartcue.sources.scratch import materialize, scratch_folder
from chartcue.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    apply_batches,
    read_change_stream,
)
from chartcue.streaming.upserts import UpsertTable, build_note_upsert_table

BURST_SCHEMA = build_schema(
    note_id=ID, started_at=TIME, ended_at=TIME, change_count=COUNT
)


def stream_distinct_changes(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the change log into an append-only table, however late duplicates arrive.

    `dropDuplicates` would shuffle every copy of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    destination = destination or scratch_folder(spark, "distinct-changes")
    changes = read_change_stream(spark, source, pace)
    new_rows = (
        changes.withColumn("batch_time", F.current_timestamp())
        .groupBy(*changes.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    table = UpsertTable(spark, f"{destination}/changes", changes.schema)
    apply_batches(new_rows, table.upsert, destination, pace)
    return table.read()


def stream_current_status(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each note's latest change and change count, ignoring rows with a null `created_at`.

    Changes are ordered by `created_at`, with the other columns as tiebreakers, so a late-arriving
    older change is counted but never becomes current.
    """
    destination = destination or scratch_folder(spark, "current-status")
    change = F.struct(
        "created_at", "history_at", "status_code", "signature_status", "user_id"
    )
    statuses = (
        filter_not_null(read_change_stream(spark, source, pace), "created_at")
        .groupBy("note_id")
        .agg(F.max(change).alias("current"), F.count("*").alias("change_count"))
        .select(
            "note_id",
            F.col("current.created_at").alias("signed_at"),
            "current.status_code",
            "current.signature_status",
            "current.user_id",
            "change_count",
        )
    )
    table = UpsertTable(spark, f"{destination}/statuses", statuses.schema, ["note_id"])
    apply_batches(statuses, table.upsert, destination, pace)
    return table.read()


def stream_hourly_status_counts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    config: ReportConfig = PINNED_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain change and full signature counts per hour and status, including the current hour."""
    destination = destination or scratch_folder(spark, "hourly-counts")
    keys = {
        "hour_start": hour_floor("history_at"),
        "status_label": status_label(config),
    }
    counts = (
        filter_not_null(read_change_stream(spark, source, pace), "history_at")
        .withColumns(keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("change_count"),
            F.count_if(is_full_signature()).alias("signature_count"),
        )
    )
    table = UpsertTable(spark, f"{destination}/counts", counts.schema, list(keys))
    apply_batches(counts, table.upsert, destination, pace)
    return table.read()


def stream_note_edit_bursts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Sessionize each note's changes into bursts with gaps of at most `gap`, including open bursts.

    Spark's session windows need a watermark, which would drop late rows. Instead, each batch is
    merged with the stored bursts of its notes, so a late change can still merge two bursts.
    """
    destination = destination or scratch_folder(spark, "edit-bursts")
    bursts = build_note_upsert_table(spark, f"{destination}/bursts", BURST_SCHEMA)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        change_count = F.count("*").alias("change_count")
        spans = aggregate_slot_spans(
            changes, ["note_id"], "history_at", gap, change_count
        ).drop("slot")
        spans = materialize(spans)
        stored = bursts.read(matching=spans.select("note_id"), before=batch_id)
        total_count = F.sum("change_count").alias("change_count")
        bursts.upsert(
            merge_sessions(spans.unionByName(stored), ["note_id"], gap, total_count),
            batch_id,
        )

    timestamped_changes = filter_not_null(
        read_change_stream(spark, source, pace), "history_at"
    )
    apply_batches(
        timestamped_changes.select("note_id", "history_at"),
        process_batch,
        destination,
        pace,
    )
    return bursts.read()
