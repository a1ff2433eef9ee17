"""Dry runs that execute each job end to end against scratch storage and return its output.

Use them to preview a job's output for a source before writing to a real destination.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig, days_between
from chartcue.jobs.backfill import backfill_reports, recover_late_changes
from chartcue.jobs.daily import (
    export_extract,
    read_extract,
    report_stages,
    stored_reports,
)
from chartcue.jobs.handoff import hand_off_report, store_clustered_tables
from chartcue.jobs.landing import history_load_totals, load_history
from chartcue.jobs.merging import coder_table, merge_report
from chartcue.operators.joins import lookup_first
from chartcue.sources.scratch import scratch_folder

__all__ = [
    "clustered_activity_table",
    "daily_extract_export",
    "history_daily_load",
    "late_change_recovery",
    "report_backfill",
    "report_stage_counts",
    "report_table_upsert",
    "report_text_handoff",
]


def _get_lookback_range(config: ReportConfig, count: int) -> tuple[date, date]:
    return config.report_date - timedelta(days=count - 1), config.report_date


def daily_extract_export(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Export the previous day, the report date and a rerun, then return both stored result sets."""
    destination = scratch_folder(spark, "extract")
    previous_config = config.for_report_date(config.report_date - timedelta(days=1))
    for run_config in (previous_config, config, config):
        export_extract(spark, source, destination, run_config)
    return read_extract(spark, destination)


def report_backfill(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN, days: int = 30
) -> DataFrame:
    """Backfill the last `days` days and return the stored daily reports."""
    destination = scratch_folder(spark, "backfill")
    backfill_reports(
        spark, source, destination, *_get_lookback_range(config, days), config
    )
    return stored_reports(spark, destination).read()


def late_change_recovery(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN, days: int = 7
) -> DataFrame:
    """Return corrections from late-arriving changes to the last `days` days' original reports."""
    destination = scratch_folder(spark, "recovery")
    start_date, end_date = _get_lookback_range(config, days)
    backfill_reports(
        spark, source, destination, start_date, end_date, config, as_delivered=True
    )
    return recover_late_changes(
        spark, source, destination, start_date, end_date, config
    )


def report_table_upsert(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Upsert the last four reports, replay the second one, and return the coder table."""
    destination = scratch_folder(spark, "coder-table")
    start_date, end_date = _get_lookback_range(config, 4)
    backfill_reports(spark, source, destination, start_date, end_date, config)
    reports = stored_reports(spark, destination)
    table = coder_table(spark, destination)
    days = days_between(start_date, end_date)
    for day in [*days, days[1]]:
        merge_report(table, reports.read([day]), day)
    return table.read()


def report_text_handoff(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the daily report after a round trip through CSV files."""
    return hand_off_report(spark, source, scratch_folder(spark, "handoff"), config)


def history_daily_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the change log and return daily counts of loaded and quarantined rows and notes."""
    destination = scratch_folder(spark, "history")
    load_history(spark, source, destination)
    return history_load_totals(spark, destination)


def clustered_activity_table(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the clustered activity with each author's occupation from the clustered roster."""
    destination = scratch_folder(spark, "clustered")
    roster, activity = store_clustered_tables(
        spark, source, destination, config, "rehearsed_roster", "rehearsed_activity"
    )
    authors = roster.select(
        F.col("provider_id").alias("author_id"),
        F.col("occupation").alias("author_occupation"),
    )
    return lookup_first(activity, authors, ["author_id"], "author_occupation")


def report_stage_counts(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return control totals per report stage: row count and distinct provider or note count."""

    def count_stage(name: str, stage_df: DataFrame) -> DataFrame:
        entity_key = "note_id" if "note_id" in stage_df.columns else "provider_id"
        return stage_df.select(
            F.lit(name).alias("stage"),
            F.count("*").alias("row_count"),
            F.count_distinct(entity_key).alias("entity_count"),
        )

    destination = scratch_folder(spark, "stage-counts")
    with report_stages(spark, source, config) as stages:
        reduce(
            DataFrame.union, map(count_stage, stages, stages.values())
        ).write.parquet(destination)
    return spark.read.parquet(destination)
