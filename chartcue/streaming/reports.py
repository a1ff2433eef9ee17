"""The note activity and daily reports, updated incrementally from the change stream."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.times import day_of, day_window
from chartcue.operators.filters import filter_not_null
from chartcue.operators.ranking import latest_per_key
from chartcue.plans.activity import build_timestamped_activity
from chartcue.plans.clock import build_single_run_clock
from chartcue.plans.observations import SERVICE_TABLES
from chartcue.plans.report import build_report_from_history
from chartcue.plans.roster import ROSTER_TABLES
from chartcue.plans.scope import SCOPE_TABLES
from chartcue.sources.schemas import (
    ACTIVITY_SCHEMA,
    DATED_REPORT_SCHEMA,
    TIME,
    build_schema,
)
from chartcue.sources.scratch import materialize, scratch_folder
from chartcue.sources.tables import read_tables
from chartcue.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    apply_batches,
    read_change_stream,
)
from chartcue.streaming.upserts import UpsertTable, build_note_upsert_table


def stream_note_activity(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    config: ReportConfig = PINNED_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append note activity rows with their `history_at` as changes arrive, regardless of date.

    Each batch looks up its notes in a fresh read of the other tables, so new notes are picked up.
    """
    destination = destination or scratch_folder(spark, "activity")
    schema = build_schema(ACTIVITY_SCHEMA, history_at=TIME)
    activity = UpsertTable(spark, f"{destination}/activity", schema)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        tables = read_tables(spark, source, *ROSTER_TABLES, *SCOPE_TABLES)
        activity.upsert(
            build_timestamped_activity(
                changes, tables, config, build_single_run_clock(config)
            ),
            batch_id,
        )

    timestamped_changes = filter_not_null(
        read_change_stream(spark, source, pace), "history_at"
    )
    apply_batches(timestamped_changes, process_batch, destination, pace)
    return activity.read()


def stream_daily_report(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    config: ReportConfig = PINNED_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a report per day, applying late changes to the report for their event date.

    A change with a later `signed_at` replaces its note's rows for that day, and ties are kept.
    Roster, scope, attestations and services are evaluated as of `config`'s run time for all days.
    Each batch looks up its notes in a fresh read of the other tables, so new notes are picked up.
    """
    destination = destination or scratch_folder(spark, "reports")
    start, end = day_window("report_date")
    daily_clock = replace(
        build_single_run_clock(config),
        window_start=start,
        window_end=end,
        keys=("report_date",),
    )
    keys = ["report_date", "note_id"]
    reports = build_note_upsert_table(
        spark, f"{destination}/reports", DATED_REPORT_SCHEMA, keys, sort_per_file=True
    )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        tables = read_tables(
            spark, source, *ROSTER_TABLES, *SCOPE_TABLES, *SERVICE_TABLES
        )
        tables["note_history"] = changes
        candidates = build_report_from_history(tables, config, daily_clock)
        if reports.batch_ids(before=batch_id):
            incoming = materialize(candidates)
            stored = reports.read(matching=incoming.select(*keys), before=batch_id)
            # Only tied rows remain per note and day, so the shuffle needs no pre-aggregation.
            candidates = incoming.unionByName(stored).repartition("note_id")
        reports.upsert(latest_per_key(candidates, keys, "signed_at"), batch_id)

    dated_changes = read_change_stream(spark, source, pace).withColumn(
        "report_date", day_of("history_at")
    )
    apply_batches(dated_changes, process_batch, destination, pace)
    return reports.read()
