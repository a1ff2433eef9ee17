"""Low-cost approximate aggregations over the full change log, using bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.times import (
    day_of,
    seconds_to_hours,
    month_of,
    non_negative_seconds_between,
)
from chartcue.operators.filters import filter_not_null
from chartcue.plans.roster import DIVISION_TABLES, join_division
from chartcue.plans.signing import notes_with_final_time
from chartcue.sources.scratch import scratch_folder
from chartcue.sources.tables import read_tables, scan_table

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2000


def _hll_sketch_agg(column: str) -> Column:
    return F.hll_sketch_agg(column, _SKETCH_BITS)


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself, since an unmerged sketch's estimate depends on row order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_patients_by_division(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Count changes and estimate the distinct patients and notes affected per division and month."""
    tables = read_tables(spark, source, *DIVISION_TABLES, "note_history")
    changes = filter_not_null(tables["note_history"], "history_at")
    return (
        join_division(changes, "user_id", tables, config)
        .groupBy("division", month_of("history_at").alias("change_month"))
        .agg(
            F.count("*").alias("change_count"),
            _estimate_distinct_count(_hll_sketch_agg("patient_id")).alias(
                "patient_estimate"
            ),
            _estimate_distinct_count(_hll_sketch_agg("note_id")).alias("note_estimate"),
        )
    )


def daily_patient_sketches(history: DataFrame) -> DataFrame:
    """Return the change count and a mergeable HyperLogLog sketch of patient ids for each day."""
    return (
        filter_not_null(history, "history_at")
        .groupBy(day_of("history_at").alias("change_date"))
        .agg(
            F.count("*").alias("change_count"),
            _hll_sketch_agg("patient_id").alias("patients"),
        )
    )


def rolling_patients(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct patients over a rolling window of `days` days.

    Merges the output of `daily_patient_sketches`, so the change log is not rescanned.
    """
    is_window_end = F.col("change_date") == F.col("span_end")
    window_end_dates = F.sequence("change_date", F.date_add("change_date", days - 1))
    return (
        sketches.withColumn("day_patients", _estimate_distinct_count(F.col("patients")))
        .withColumn("span_end", F.explode(window_end_dates))
        .groupBy("span_end")
        .agg(
            F.max(F.when(is_window_end, F.col("change_count"))).alias("change_count"),
            F.max(F.when(is_window_end, F.col("day_patients"))).alias("day_patients"),
            _estimate_distinct_count(F.hll_union_agg("patients")).alias(
                "rolling_patients"
            ),
        )
        .filter(F.col("change_count").isNotNull())
        .withColumnRenamed("span_end", "change_date")
    )


def approx_rolling_patients(
    spark: SparkSession, source: str, days: int = 30, destination: str | None = None
) -> DataFrame:
    """Estimate distinct patients with note changes, per day and over the trailing `days` days.

    The daily sketches are written to `destination` and read back to compute the result.
    `destination` must not already exist, and defaults to a scratch directory.
    """
    sketches = daily_patient_sketches(scan_table(spark, source, "note_history"))
    sketch_path = destination or scratch_folder(spark, "patient-sketches")
    sketches.write.parquet(sketch_path)
    return rolling_patients(
        spark.read.schema(sketches.schema).parquet(sketch_path), days
    )


def approx_signing_percentiles(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from authoring to final signature for each template."""
    tables = read_tables(spark, source, "notes", "note_history")
    notes = notes_with_final_time(tables, config)
    hours = seconds_to_hours(non_negative_seconds_between("authored_at", "final_at"))
    percentiles = F.percentile_approx(hours, [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY)
    return (
        filter_not_null(notes, "template_id", "authored_at", "final_at")
        .groupBy("template_id")
        .agg(
            F.count("*").alias("note_count"),
            percentiles[0].alias("p50_hours"),
            percentiles[1].alias("p90_hours"),
            percentiles[2].alias("p99_hours"),
        )
    )


def approx_heavy_users(
    spark: SparkSession, source: str, share_denominator: int = 500
) -> DataFrame:
    """Find heavy hitters, such as interface accounts, with at least 1/`share_denominator` of changes.

    Partial aggregation before the shuffle makes counting per user as cheap as a frequency sketch,
    so `change_estimate` is exact.
    """
    changes = filter_not_null(scan_table(spark, source, "note_history"), "user_id")
    return (
        changes.groupBy("user_id")
        .agg(F.count("*").alias("change_estimate"))
        .withColumn("total_changes", changes.select(F.count("*")).scalar())
        .filter(F.col("change_estimate") * share_denominator >= F.col("total_changes"))
    )
