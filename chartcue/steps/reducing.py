"""The report's deduplication, aggregation and sorting, each applied in isolation to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.operators.filters import filter_not_null
from chartcue.operators.joins import group_max, join_back_max
from chartcue.operators.ranking import latest_per_key, sort_rows, top_one_per_key
from chartcue.plans.activity import HISTORY_KEYS
from chartcue.sources.tables import scan_table


def distinct_changes(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the change log to remove redelivered rows."""
    return scan_table(spark, source, "note_history").distinct()


def last_written_times(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest write time per note, patient and archive type in the change log."""
    return group_max(
        scan_table(spark, source, "note_history"), HISTORY_KEYS, "created_at"
    )


def last_written_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the changes written at any of their note's `last_written_times`, with duplicates."""
    history = scan_table(spark, source, "note_history")
    return join_back_max(history, HISTORY_KEYS, ["note_id"], "created_at")


def latest_distinct_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return each note's most recently written changes, keeping ties but dropping duplicates."""
    return latest_per_key(
        scan_table(spark, source, "note_history"), ["note_id"], "created_at"
    )


def first_observations(spark: SparkSession, source: str) -> DataFrame:
    """Return each note's earliest observation; ties go to the lowest observation ID, then item ID."""
    observations = filter_not_null(scan_table(spark, source, "observations"), "note_id")
    sort_columns = ["recorded_at", "observation_id", "item_id"]
    order_by = [F.asc_nulls_last(column) for column in sort_columns]
    return top_one_per_key(
        observations.select("note_id", *sort_columns), ["note_id"], order_by
    )


def visits_by_patient_name(spark: SparkSession, source: str) -> DataFrame:
    """Return all visits, sorted in the report's patient order."""
    visits = scan_table(spark, source, "visits")
    return sort_rows(
        visits, ["patient_name", "visit_status", "discharged_at", "visit_id"]
    )
