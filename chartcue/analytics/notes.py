"""Note-level listings and backlog metrics."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.codes import is_true
from chartcue.functions.text import text_equals, text_in
from chartcue.functions.times import day_diff, day_floor, day_of, run_clock, shift_time
from chartcue.operators.joins import group_max, join_skew_aware, min_per_key
from chartcue.operators.ranking import number_rows
from chartcue.plans.observations import (
    SERVICE_TABLES,
    VALUE_KEYS,
    get_active_values,
    get_active_observations,
)
from chartcue.plans.report import REPORT_ORDER
from chartcue.plans.scope import eligible_notes
from chartcue.plans.signing import notes_with_final_time
from chartcue.sources.schemas import NOTE_KEYS
from chartcue.sources.tables import read_tables, scan_table

# Maps each observation pivot column to its item name in the catalog.
PIVOT_ITEMS = {
    "service_topic": "service topic",
    "pain_level": "pain level",
    "mobility": "mobility",
    "discharge_plan": "discharge plan",
}


def note_day_gaps(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return each note's authored day, age, lag since service and lookback expiry time.

    Day differences count calendar day boundaries crossed.
    """
    lookback = timedelta(days=config.lookback_days)
    return scan_table(spark, source, "notes").select(
        "note_id",
        day_floor("authored_at").alias("authored_day"),
        day_diff("authored_at", run_clock(config.run_time)).alias("age_days"),
        day_diff("service_at_utc", "authored_at").alias("service_lag_days"),
        shift_time("authored_at", lookback).alias("leaves_lookback_at"),
    )


def patient_note_index(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Assign row numbers to all eligible notes in report order, for pagination."""
    notes = eligible_notes(spark, source, config).select(*REPORT_ORDER)
    return number_rows(notes, REPORT_ORDER, "line_no").select(
        "note_id", "line_no", "patient_name", "note_type", "service_at"
    )


def note_observation_pivot(
    spark: SparkSession, source: str, items: Mapping[str, str] = PIVOT_ITEMS
) -> DataFrame:
    """Pivot observations to one row per note with the latest recorded value of each of `items`.

    Null timestamps are treated as earliest, and ties are broken by the minimum value.
    """
    tables = read_tables(spark, source, *SERVICE_TABLES)
    obs = get_active_observations(tables, text_in("item_name", items.values()))
    obs = group_max(obs, [*NOTE_KEYS, "observation_doc_id", "item_name"], "recorded_at")
    values = min_per_key(get_active_values(tables), VALUE_KEYS, "item_value")
    # Order by age so that a single `min` selects the latest timestamp, then the minimum value.
    age = run_clock(datetime.max) - F.col("recorded_at")
    sort_key = F.struct(F.isnull("recorded_at"), age, "item_value")
    pivot_exprs = [
        F.min(F.when(text_equals("item_name", item), sort_key))["item_value"].alias(
            column
        )
        for column, item in items.items()
    ]
    pivoted = (
        join_skew_aware(obs, values, VALUE_KEYS).groupBy(*NOTE_KEYS).agg(*pivot_exprs)
    )
    return (
        tables["notes"].join(pivoted, list(NOTE_KEYS), "left").select("note_id", *items)
    )


def unsigned_note_aging(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Count each author's unfinalized notes as of the run time by age bucket, for reminders."""
    tables = read_tables(spark, source, "notes", "note_history")
    run_time = run_clock(config.run_time)
    age_days = day_diff("authored_at", run_time)
    return (
        notes_with_final_time(tables, config)
        .filter(
            (F.col("authored_at") <= run_time) & ~is_true(F.col("final_at") <= run_time)
        )
        .groupBy("author_id")
        .agg(
            F.count("*").alias("open_notes"),
            F.count_if(age_days <= 2).alias("days_0_2"),
            F.count_if(age_days.between(3, 7)).alias("days_3_7"),
            F.count_if(age_days.between(8, 30)).alias("days_8_30"),
            F.count_if(age_days > 30).alias("days_over_30"),
            F.min_by("note_id", F.struct("authored_at", "note_id")).alias(
                "oldest_note_id"
            ),
        )
    )


def daily_open_backlog(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Count notes opened, finalized and still open per day, including days with no activity."""
    tables = read_tables(spark, source, "notes", "note_history")
    open_date = day_of("authored_at")
    close_date = F.when(
        F.col("final_at").isNotNull(), F.greatest(day_of("final_at"), open_date)
    )
    daily_counts = (
        notes_with_final_time(tables, config)
        .filter(F.col("authored_at").isNotNull())
        .select(open_date.alias("opened"), close_date.alias("closed"))
        .unpivot([], ["opened", "closed"], "event", "day")
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if(F.col("event") == "opened").alias("opened"),
            F.count_if(F.col("event") == "closed").alias("closed"),
        )
    )
    # An unpartitioned window is safe because there is at most one row per calendar day.
    day_window = Window.orderBy("day")
    fill_end_date = F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day")
    has_activity = F.col("calendar_date") == F.col("day")
    return (
        daily_counts.withColumns(
            {
                "open_at_end": F.sum(F.col("opened") - F.col("closed")).over(
                    day_window
                ),
                "holds_until": fill_end_date,
            }
        )
        .withColumn("calendar_date", F.explode(F.sequence("day", "holds_until")))
        .select(
            "calendar_date",
            F.when(has_activity, F.col("opened")).otherwise(0).alias("opened_count"),
            F.when(has_activity, F.col("closed")).otherwise(0).alias("closed_count"),
            "open_at_end",
        )
    )
