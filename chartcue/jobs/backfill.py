"""Backfill missing daily reports and correct published ones for late-arriving data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import ReportConfig, days_between
from chartcue.jobs.daily import stored_activity, stored_reports
from chartcue.jobs.landing import landed_days
from chartcue.operators.joins import diff_rows
from chartcue.operators.ranking import sort_rows
from chartcue.plans.clock import build_daily_run_clock
from chartcue.plans.inputs import read_for_days
from chartcue.plans.report import (
    REPORT_ORDER,
    build_daily_activity,
    build_report_from_activity,
)
from chartcue.sources.published import PublishedTable
from chartcue.sources.schemas import COUNT, DATE, REPORT_SCHEMA, TEXT, build_schema
from chartcue.sources.scratch import materialize, scratch_scope
from chartcue.sources.tables import Tables

CORRECTION_SCHEMA = build_schema(
    build_schema(report_date=DATE, correction=TEXT),
    REPORT_SCHEMA,
    corrects_revision=COUNT,
)


def _read_source_tables(
    spark: SparkSession, source: str, days: Sequence[date], landed: str | None
) -> Tables:
    history = None if landed is None else landed_days(spark, landed, days)
    return read_for_days(spark, source, days, history=history)


def _publish_activity(
    table: PublishedTable, df: DataFrame, days: Sequence[date]
) -> None:
    # Like range partitioning, rebalancing writes a low-volume day to one file and splits a
    # high-volume day across many tasks.
    filtered_df = df.filter(F.col("report_date").isin(*days))
    table.replace(filtered_df.hint("rebalance", "report_date"), days)


def _publish_reports(
    table: PublishedTable, df: DataFrame, days: Sequence[date]
) -> None:
    filtered_df = df.filter(F.col("report_date").isin(*days))
    table.replace(sort_rows(filtered_df, ["report_date", *REPORT_ORDER]), days)


def _collect_report_dates(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select("report_date").distinct().collect()]


def backfill_reports(
    spark: SparkSession,
    source: str,
    destination: str,
    first_day: date,
    last_day: date,
    config: ReportConfig | None = None,
    days_per_pass: int = 31,
    as_delivered: bool = False,
    landed: str | None = None,
) -> list[date]:
    """Publish the activity and report for each day in a range that is missing from `destination`.

    Each day is computed as of its scheduled run on the following day. A day is complete once its
    report is published, even if empty, so a restart processes only the remaining days.

    Args:
        days_per_pass: Number of days batched into one pass over the tables. An interrupted batch
            must be recomputed.
        as_delivered: Reproduce the scheduled runs' output by excluding history written after them.
        landed: Output location of `load_history`, from which only the missing days are read.

    Returns:
        The days published by this call.

    Raises:
        ValueError: If history is unavailable for a missing day. Raised before processing starts.
    """
    config = config or ReportConfig()
    if last_day > config.report_date:
        raise ValueError(f"{last_day} has not ended, so its report would be incomplete")
    activity = stored_activity(spark, destination)
    reports = stored_reports(spark, destination)
    published_days = reports.partitions
    missing_days = [
        day
        for day in days_between(first_day, last_day)
        if str(day) not in published_days
    ]
    tables = (
        _read_source_tables(spark, source, missing_days, landed) if missing_days else {}
    )
    for start in range(0, len(missing_days), days_per_pass):
        days = missing_days[start : start + days_per_pass]
        with scratch_scope():
            df = build_daily_activity(tables, days, config, as_delivered)
            _publish_activity(activity, df, days)
            df = build_report_from_activity(
                activity.read(days), tables, config, build_daily_run_clock(days, config)
            )
            _publish_reports(reports, df, days)
    return missing_days


def stored_corrections(spark: SparkSession, destination: str) -> PublishedTable:
    """Return the corrections table in `destination`, partitioned by the revision they correct."""
    location = f"{destination}/corrections"
    return PublishedTable(spark, location, CORRECTION_SCHEMA, "corrects_revision")


@scratch_scope()
def recover_late_changes(
    spark: SparkSession,
    source: str,
    destination: str,
    first_day: date,
    last_day: date,
    config: ReportConfig | None = None,
    landed: str | None = None,
) -> DataFrame:
    """Reprocess the published days in a range to include late-arriving history.

    Corrections are written first, then only the activity and report partitions that changed are
    overwritten. Recovery is idempotent: a rerun finds no corrections and changes nothing. Days
    that were never published are left to `backfill_reports`.

    Args:
        landed: Output location of `load_history`, from which only these days are read.

    Returns:
        The report rows added or removed by this call.

    Raises:
        ValueError: If history is unavailable for a published day. Raised before processing starts.
    """
    config = config or ReportConfig()
    activity = stored_activity(spark, destination)
    reports = stored_reports(spark, destination)
    corrections_table = stored_corrections(spark, destination)
    revision = reports.revision
    published_days = reports.partitions
    days = [
        day for day in days_between(first_day, last_day) if str(day) in published_days
    ]
    if not days:
        return corrections_table.read([]).drop("corrects_revision")

    tables = _read_source_tables(spark, source, days, landed)
    rebuilt_activity = materialize(build_daily_activity(tables, days, config))
    rebuilt_reports = materialize(
        build_report_from_activity(
            rebuilt_activity, tables, config, build_daily_run_clock(days, config)
        )
    )
    correction_type = F.when(F.col("surplus") > 0, "added").otherwise("removed")
    diff_df = diff_rows(reports.read(days), rebuilt_reports).withColumn(
        "correction", correction_type
    )
    corrections_table.replace_partition(revision, diff_df)
    corrections = corrections_table.read([revision]).drop("corrects_revision")

    if stale_days := _collect_report_dates(
        diff_rows(activity.read(days), rebuilt_activity)
    ):
        _publish_activity(activity, rebuilt_activity, stale_days)
    if stale_days := _collect_report_dates(corrections):
        _publish_reports(reports, rebuilt_reports, stale_days)
    return corrections
