"""Forecast the volume of notes that medical coders will receive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.times import day_of, to_datetime
from chartcue.plans.roster import DIVISION_TABLES, join_division
from chartcue.plans.scope import codable_notes
from chartcue.sources.tables import read_tables

_LEVEL_DAYS = 28
_SEASONALITY_DAYS = 56
# Above this many notes, a division's own weekly seasonality outweighs the hospital-wide prior.
_SEASONALITY_PRIOR_NOTES = 5000


def note_volume_forecast(
    spark: SparkSession,
    source: str,
    config: ReportConfig = PINNED_RUN,
    start: date | None = None,
    days: int = 14,
) -> DataFrame:
    """Forecast daily codable notes per division for `days` days from `start`, for coder staffing.

    `baseline_notes` is the division's daily mean over the previous four weeks. The forecast scales
    it by day-of-week seasonality from the previous eight weeks, shrunk toward the hospital-wide
    pattern for small divisions. `actual_notes` is included for comparison only. `start` defaults to
    two weeks before the report date so the forecast can be backtested.
    """
    start = start or config.weeks_before_report(2).date()
    tables = read_tables(spark, source, *DIVISION_TABLES, "notes")
    end = to_datetime(F.lit(start + timedelta(days=days)))
    notes = codable_notes(tables, config).filter(F.col("authored_at") < end)
    day_offset = F.datediff(day_of("authored_at"), F.lit(start))
    in_seasonality_window = day_offset.between(-_SEASONALITY_DAYS, -1)
    weekday_counts = [
        F.count_if(in_seasonality_window & (F.pmod(day_offset, 7) == weekday))
        for weekday in range(7)
    ]
    horizon_df = (
        join_division(notes, "author_id", tables, config)
        .groupBy("division")
        .agg(
            F.bool_or(day_offset < 0).alias("has_past"),
            (F.count_if(day_offset.between(-_LEVEL_DAYS, -1)) / _LEVEL_DAYS).alias(
                "baseline_notes"
            ),
            F.count_if(in_seasonality_window).alias("rhythm_notes"),
            F.array(weekday_counts).alias("by_weekday"),
            F.array([F.count_if(day_offset == offset) for offset in range(days)]).alias(
                "actuals"
            ),
        )
        .filter("has_past")
        .select("*", F.posexplode("actuals").alias("day_no", "actual_notes"))
    )

    # Each window partition has one row per division, bounded by the number of signature groups.
    day_window = Window.partitionBy("day_no")
    weekday_notes = F.col("by_weekday")[F.col("day_no") % 7]
    total_notes = F.col("rhythm_notes")
    prior_share = (F.sum(weekday_notes).over(day_window) + 1) / (
        F.sum(total_notes).over(day_window) + 7
    )
    smoothed_share = (weekday_notes + prior_share * _SEASONALITY_PRIOR_NOTES) / (
        total_notes + _SEASONALITY_PRIOR_NOTES
    )
    return horizon_df.select(
        "division",
        F.date_add(F.lit(start), "day_no").alias("forecast_date"),
        "actual_notes",
        "baseline_notes",
        (F.col("baseline_notes") * 7 * smoothed_share).alias("forecast_notes"),
    )
