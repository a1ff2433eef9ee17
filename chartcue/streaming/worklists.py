"""Streaming worklists for ready visits, overdue notes and unattested signatures."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from chartcue.config import CANCELLED_STATUS, PINNED_RUN, ReportConfig
from chartcue.functions.codes import is_true
from chartcue.functions.times import run_clock, shift_time, time_bucket
from chartcue.operators.filters import filter_between, filter_not_null
from chartcue.operators.joins import join_anti, min_per_key, semi_join_pruned
from chartcue.operators.spans import min_in_span
from chartcue.plans.observations import is_attestation_item, get_active_observations
from chartcue.plans.scope import codable_notes, is_open_visit
from chartcue.plans.signing import is_finalizing, is_full_signature
from chartcue.sources.schemas import COUNT, ID, TIME, build_schema
from chartcue.sources.scratch import materialize, scratch_folder
from chartcue.sources.tables import read_tables, scan_table, stream_table
from chartcue.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    apply_batches,
    read_change_stream,
)
from chartcue.streaming.upserts import UpsertTable, build_note_upsert_table

READY_VISIT_SCHEMA = build_schema(
    visit_id=ID, note_count=COUNT, ready_at=TIME, ready=BooleanType()
)
ALERT_SCHEMA = build_schema(note_id=ID, opened_at=TIME, due_at=TIME, resolved_at=TIME)
MATCH_SCHEMA = build_schema(
    note_id=ID, patient_id=ID, history_at=TIME, attestation_id=ID
)

_MINUTE = timedelta(minutes=1)


def stream_ready_visits(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    config: ReportConfig = PINNED_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the coding worklist: ended visits whose codable notes are all final, with `ready_at`.

    Any change to a note re-evaluates its visit against the current visits and notes tables, so a
    new unsigned note removes its visit from the list. Other visits are not re-evaluated.
    """
    destination = destination or scratch_folder(spark, "ready-visits")
    final_at = F.min(F.when(is_finalizing(), F.col("created_at"))).alias("final_at")
    note_states = (
        read_change_stream(spark, source, pace).groupBy("note_id").agg(final_at)
    )
    final_times = build_note_upsert_table(
        spark, f"{destination}/final_notes", note_states.schema
    )
    worklist = UpsertTable(
        spark, f"{destination}/worklist", READY_VISIT_SCHEMA, ["visit_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        final_times.upsert(batch_df, batch_id)
        tables = read_tables(spark, source, "visits", "notes")
        changed_notes = semi_join_pruned(
            tables["notes"], final_times.written_by(batch_id), "note_id"
        )
        affected_visit_ids = materialize(
            filter_not_null(changed_notes, "visit_id").select("visit_id").distinct()
        )
        notes = semi_join_pruned(
            codable_notes(tables, config), affected_visit_ids, "visit_id"
        )
        notes = materialize(notes.select("note_id", "visit_id"))
        visit_stats = (
            notes.join(
                final_times.read(matching=notes.select("note_id")), "note_id", "left"
            )
            .groupBy("visit_id")
            .agg(
                F.count("*").alias("note_count"),
                F.max("final_at").alias("ready_at"),
                F.bool_and(F.isnotnull("final_at")).alias("all_final"),
            )
        )
        visits = semi_join_pruned(
            tables["visits"], affected_visit_ids, "visit_id"
        ).join(visit_stats, "visit_id", "left")
        is_ready = is_true(F.col("all_final")) & ~is_true(is_open_visit(config))
        worklist.upsert(visits.withColumn("ready", is_ready), batch_id)

    apply_batches(note_states, process_batch, destination, pace)
    return worklist.read().filter("ready").drop("ready")


def stream_overdue_alerts(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    allowed: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Maintain alerts for notes not finalized or cancelled within `allowed` of their first change.

    The current time is the maximum event time across all notes, so a note can become overdue
    without changing again. A late-arriving change can retract an alert.
    """
    destination = destination or scratch_folder(spark, "overdue-alerts")
    is_resolving = is_finalizing() | (F.col("status_code") == CANCELLED_STATUS)
    note_states = (
        filter_not_null(read_change_stream(spark, source, pace), "history_at")
        .groupBy("note_id")
        .agg(
            F.min("history_at").alias("opened_at"),
            shift_time(F.min("history_at"), allowed).alias("due_at"),
            F.min(F.when(is_resolving, F.col("history_at"))).alias("resolved_at"),
            F.max("history_at").alias("last_change_at"),
        )
    )
    alerts = build_note_upsert_table(
        spark, f"{destination}/alerts", build_schema(ALERT_SCHEMA, raised=BooleanType())
    )
    # Index of notes that may still become overdue, sorted by deadline.
    deadline_schema = build_schema(note_id=ID, due_minute=COUNT)
    deadlines = UpsertTable(
        spark, f"{destination}/due", deadline_schema, sorted_by="due_minute"
    )
    clock = UpsertTable(
        spark, f"{destination}/clock", build_schema(id=ID, now=TIME), ["id"]
    )

    def get_max_timestamp(df: DataFrame, time_col: str) -> datetime:
        return df.select(F.max(time_col)).first()[0] or datetime.min

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_notes = materialize(batch_df)
        previous_time = run_clock(get_max_timestamp(clock.read(before=batch_id), "now"))
        current_time = F.greatest(
            previous_time, run_clock(get_max_timestamp(changed_notes, "last_change_at"))
        )

        # An unchanged note only needs re-evaluating if event time has just passed its deadline.
        minute_range = time_bucket(previous_time, _MINUTE), time_bucket(
            current_time, _MINUTE
        )
        newly_due = filter_between(
            deadlines.read(before=batch_id), "due_minute", *minute_range
        )
        newly_due = materialize(
            join_anti(newly_due, changed_notes, ["note_id"]).select("note_id")
        )
        stored_alerts = alerts.read(matching=newly_due, before=batch_id)
        affected_notes = changed_notes.unionByName(
            stored_alerts, allowMissingColumns=True
        )
        is_at_risk = ~is_true(F.col("resolved_at") <= F.col("due_at"))
        alerts.upsert(
            affected_notes.withColumn(
                "raised", is_at_risk & (F.col("due_at") < current_time)
            ),
            batch_id,
        )

        pending = changed_notes.filter(is_at_risk & (F.col("due_at") >= current_time))
        deadlines.upsert(
            pending.withColumn("due_minute", time_bucket("due_at", _MINUTE)), batch_id
        )
        clock.upsert(
            spark.range(1, numPartitions=1).withColumn("now", current_time), batch_id
        )

    apply_batches(note_states, process_batch, destination, pace)
    return alerts.read().filter("raised").drop("raised")


def stream_attestation_match(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    config: ReportConfig = PINNED_RUN,
    pace: Pace = AVAILABLE_NOW,
    tolerance: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Match each full signature to the smallest attestation id recorded within `tolerance` of it.

    `attestation_id` stays null until a match arrives, and either side may arrive first. A
    stream-stream outer join needs a watermark and pairs every signature of a note with every
    attestation. Both sides are stored instead, and each batch recomputes the matches for its notes.
    """
    destination = destination or scratch_folder(spark, "attestation-match")
    keys = ["note_id", "patient_id"]
    observation_tables = {
        "observations": stream_table(spark, source, "observations", pace.batch_bytes),
        "observation_items": scan_table(spark, source, "observation_items"),
    }
    attestations = get_active_observations(
        observation_tables, is_attestation_item(config)
    ).select(*keys, "recorded_at", F.lit(False), "observation_id")
    signatures = read_change_stream(spark, source, pace).filter(is_full_signature())
    event_keys = [*keys, "at", "is_signature"]
    event_stream = attestations.union(
        signatures.select(*keys, "history_at", F.lit(True), F.lit(None))
    ).toDF(*event_keys, "attestation_id")
    events = build_note_upsert_table(
        spark, f"{destination}/events", event_stream.schema, event_keys
    )
    matches = UpsertTable(
        spark, f"{destination}/matches", MATCH_SCHEMA, [*keys, "history_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        stored = events.read(matching=batch_df.select(*keys), before=batch_id)
        merged = min_per_key(batch_df.unionByName(stored), event_keys, "attestation_id")
        events.upsert(merged, batch_id)

        note_events = events.written_by(batch_id)
        matched = min_in_span(
            note_events.filter("is_signature").select(
                *keys, F.col("at").alias("history_at")
            ),
            note_events.filter(~F.col("is_signature")),
            keys,
            "at",
            "attestation_id",
            end=shift_time("history_at", tolerance),
            width=2 * tolerance,
        )
        matches.upsert(matched, batch_id)

    apply_batches(
        filter_not_null(event_stream, "note_id", "at"), process_batch, destination, pace
    )
    return matches.read()
