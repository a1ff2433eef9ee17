"""Ingest source data into a partitioned landing table for efficient daily reads."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartcue.functions.times import day_of
from chartcue.operators.filters import is_on_days
from chartcue.operators.joins import join_left_lookup
from chartcue.sources.coverage import read_coverage, require_days
from chartcue.sources.published import PublishedTable
from chartcue.sources.schemas import DATE, SOURCE_SCHEMAS, TEXT, build_schema
from chartcue.sources.tables import read_tables

DATED_HISTORY_SCHEMA = build_schema(SOURCE_SCHEMAS["note_history"], history_date=DATE)
QUARANTINE_SCHEMA = build_schema(DATED_HISTORY_SCHEMA, outcome=TEXT)

_REJECTION_REASONS = {"no_time", "unknown_note", "wrong_patient"}
# Partition valid rows by date and rejected rows by reason, so a single write stores both.
_PARTITION_COLUMN = "outcome_or_history_date"


@dataclass(frozen=True)
class LandedRows:
    """A view of either the valid or the rejected partitions of a landed change log."""

    table: PublishedTable
    partitions: set[str]
    schema: StructType

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        requested = self.partitions if partitions is None else set(map(str, partitions))
        df = self.table.read(requested & self.partitions)
        derived_cols = {
            "history_date": day_of("history_at"),
            "outcome": F.col(_PARTITION_COLUMN),
        }
        return df.withColumns(derived_cols).select(*self.schema.names)


def _get_landed_table(spark: SparkSession, destination: str) -> PublishedTable:
    schema = build_schema(SOURCE_SCHEMAS["note_history"], **{_PARTITION_COLUMN: TEXT})
    return PublishedTable(
        spark, f"{destination}/landed_history", schema, _PARTITION_COLUMN
    )


def history_table(spark: SparkSession, destination: str) -> LandedRows:
    """Return the valid change log rows, partitioned by change date."""
    table = _get_landed_table(spark, destination)
    return LandedRows(
        table, table.partitions - _REJECTION_REASONS, DATED_HISTORY_SCHEMA
    )


def history_quarantine(spark: SparkSession, destination: str) -> LandedRows:
    """Return the quarantined change log rows, partitioned by rejection reason."""
    table = _get_landed_table(spark, destination)
    return LandedRows(table, table.partitions & _REJECTION_REASONS, QUARANTINE_SCHEMA)


def landed_days(
    spark: SparkSession, destination: str, days: Sequence[date]
) -> DataFrame:
    """The usable rows of some days. Raises ValueError if one of them has not been loaded."""
    history = history_table(spark, destination)
    if missing_days := [day for day in days if str(day) not in history.partitions]:
        raise ValueError(f"{missing_days[0]} has not been loaded into {destination}")
    return history.read(days)


def load_history(
    spark: SparkSession,
    source: str,
    destination: str,
    days: Sequence[date] | None = None,
) -> None:
    """Load the change log into daily partitions that can be read independently.

    Rows with a null timestamp, an unknown note, or a patient that does not match the note's are
    quarantined. Loads are idempotent: a reload overwrites existing data without duplicating it. A
    source extracted for specific days overwrites only those days.

    Args:
        days: Load only these days and rows with a null timestamp. Other stored days are preserved.
    """
    coverage = read_coverage(spark, source)
    if coverage:
        days = (coverage.days or [coverage.start.date()]) if days is None else days
        require_days(spark, source, days)
    missing_time = F.isnull("history_at")
    in_scope = F.lit(True)
    if days is not None:
        in_scope = F.when(missing_time, coverage is None).otherwise(
            is_on_days("history_at", days)
        )

    tables = read_tables(spark, source, "notes", "note_history")
    note_patients = tables["notes"].select(
        "note_id", F.col("patient_id").alias("owner")
    )
    partition_value = (
        F.when(missing_time, "no_time")
        .when(F.isnull("owner"), "unknown_note")
        .when(F.col("owner") != F.col("patient_id"), "wrong_patient")
        .otherwise(day_of("history_at").cast("string"))
    )
    joined_df = join_left_lookup(
        tables["note_history"].filter(in_scope), note_patients, ["note_id"]
    )
    table = _get_landed_table(spark, destination)
    df = joined_df.withColumn(_PARTITION_COLUMN, partition_value).drop("owner")
    df = df.unionByName(table.read(_REJECTION_REASONS).filter(~in_scope))
    # Rebalance so small partitions produce one file and skewed ones are split across tasks.
    table.replace(
        df.hint("rebalance", _PARTITION_COLUMN),
        None if days is None else [*days, *_REJECTION_REASONS],
    )


def history_load_totals(spark: SparkSession, destination: str) -> DataFrame:
    """Count stored rows and distinct notes per day and outcome for source reconciliation."""
    loaded_df = (
        history_table(spark, destination).read().withColumn("outcome", F.lit("loaded"))
    )
    return (
        loaded_df.unionByName(history_quarantine(spark, destination).read())
        .groupBy("history_date", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("note_id").alias("note_count"),
        )
    )
