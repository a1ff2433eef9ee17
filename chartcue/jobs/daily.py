"""Daily job that computes the activity and report result sets and publishes them to storage."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import ReportConfig
from chartcue.operators.joins import diff_rows
from chartcue.operators.ranking import sort_rows
from chartcue.plans.activity import (
    build_activity,
    enrich_changes,
    get_latest_activity,
    filter_reportable_history,
    with_window_changes,
)
from chartcue.plans.clock import build_single_run_clock
from chartcue.plans.inputs import read_for_run
from chartcue.plans.report import REPORT_ORDER, build_report, build_report_from_activity
from chartcue.plans.roster import build_roster
from chartcue.plans.scope import build_eligible_notes
from chartcue.sources.published import PublishedTable
from chartcue.sources.schemas import DATED_ACTIVITY_SCHEMA, DATED_REPORT_SCHEMA
from chartcue.sources.scratch import scratch_scope, stage_result


@dataclass(frozen=True)
class DailyResults:
    """The two result sets of a run: the unordered note activity and the sorted report."""

    report_date: date
    activity: DataFrame
    report: DataFrame


@contextmanager
def daily_run(
    spark: SparkSession,
    source: str,
    config: ReportConfig | None = None,
    history: DataFrame | None = None,
) -> Iterator[DailyResults]:
    """Run the daily job, using the local clock by default, and yield both result sets.

    The activity is computed once and cached for both. Any stale cache from an interrupted run is
    cleared first. The cache and the run's scratch tables are released when the context exits.

    Args:
        history: A change log that overrides the source's, such as a single landed day.

    Raises:
        SchemaError: If a source column is missing or has the wrong type. Checked before processing.
        ValueError: If the source was extracted for a different window.
    """
    config = config or ReportConfig()
    tables = read_for_run(spark, source, config, history=history)
    with scratch_scope(), stage_result(
        build_activity(tables, config), "note_activity"
    ) as activity:
        # Materialize the cache first so the planner has accurate size statistics.
        activity.count()
        report = build_report_from_activity(
            activity, tables, config, build_single_run_clock(config)
        )
        yield DailyResults(
            config.report_date, activity, sort_rows(report, REPORT_ORDER)
        )


def stored_activity(spark: SparkSession, destination: str) -> PublishedTable:
    """Return the note activity table in `destination`, partitioned by report date."""
    return PublishedTable(
        spark, f"{destination}/activity", DATED_ACTIVITY_SCHEMA, "report_date"
    )


def stored_reports(spark: SparkSession, destination: str) -> PublishedTable:
    """Return the daily report table in `destination`, partitioned by report date."""
    return PublishedTable(
        spark, f"{destination}/report", DATED_REPORT_SCHEMA, "report_date"
    )


def export_extract(
    spark: SparkSession,
    source: str,
    destination: str,
    config: ReportConfig | None = None,
    history: DataFrame | None = None,
) -> None:
    """Execute `daily_run` and publish each result set to its report date partition.

    A rerun overwrites only its own partition, even if the new result is empty. The write is
    skipped if the rows are unchanged. The report is published last, so an interrupted first run
    does not mark the day as delivered.
    """
    if config and config.window:
        raise ValueError(
            "an extract is stored under one day, so it cannot have its own window"
        )
    with daily_run(spark, source, config, history) as run:
        _publish_if_changed(
            stored_activity(spark, destination), run.report_date, run.activity
        )
        _publish_if_changed(
            stored_reports(spark, destination), run.report_date, run.report
        )


def _publish_if_changed(table: PublishedTable, day: date, df: DataFrame) -> None:
    existing_df = table.read([day]).drop("report_date")
    if str(day) not in table.partitions or not diff_rows(existing_df, df).isEmpty():
        table.replace_partition(day, df)


def read_extract(spark: SparkSession, destination: str) -> DataFrame:
    """Return the union of both published result sets, filling missing columns with nulls."""
    activity = stored_activity(spark, destination).read()
    report = stored_reports(spark, destination).read()
    return activity.select(F.lit("activity").alias("result_set"), "*").unionByName(
        report.withColumn("result_set", F.lit("report")), allowMissingColumns=True
    )


@contextmanager
def report_stages(
    spark: SparkSession, source: str, config: ReportConfig | None = None
) -> Iterator[dict[str, DataFrame]]:
    """Persist each report stage and expose it by name and as a SQL view for inspection.

    Each stage is built from the persisted upstream stages, and all are released when the context
    exits. This persists all eligible notes, not just the day's, so it costs more than `daily_run`.
    """
    config = config or ReportConfig()
    tables = read_for_run(spark, source, config)
    stages: dict[str, DataFrame] = {}
    with scratch_scope(), ExitStack() as stack:

        def persist_stage(name: str, df: DataFrame) -> DataFrame:
            stages[name] = stack.enter_context(stage_result(df, name))
            return stages[name]

        roster = persist_stage("provider_roster", build_roster(tables, config))
        notes = persist_stage("eligible_notes", build_eligible_notes(tables, config))
        history = filter_reportable_history(tables["note_history"], config)
        changes = with_window_changes(notes, history, build_single_run_clock(config))
        activity = persist_stage(
            "note_activity", enrich_changes(changes, roster, config)
        )
        latest = persist_stage("latest_note_status", get_latest_activity(activity))
        persist_stage("daily_notes_report", build_report(latest, tables, config))
        yield stages
