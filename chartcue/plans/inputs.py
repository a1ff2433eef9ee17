"""Read the input tables after validating that the source covers the requested dates."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartcue.config import ReportConfig
from chartcue.sources.coverage import require_days, require_window
from chartcue.sources.schemas import SOURCE_SCHEMAS
from chartcue.sources.tables import Tables, enforce_schema, read_tables


def read_for_days(
    spark: SparkSession,
    source: str,
    days: Sequence[date],
    table_names: Iterable[str] = SOURCE_SCHEMAS,
    history: DataFrame | None = None,
) -> Tables:
    """Read the named tables for `days`. If provided, `history` overrides the source's change log.

    Raises:
        ValueError: If the source extract does not cover `days`, which would yield empty reports.
    """
    if history is None:
        require_days(spark, source, days)
        return read_tables(spark, source, *table_names, days=days)
    other_names = [name for name in table_names if name != "note_history"]
    return read_tables(spark, source, *other_names) | {
        "note_history": enforce_schema(history, "note_history")
    }


def read_for_run(
    spark: SparkSession,
    source: str,
    config: ReportConfig,
    table_names: Iterable[str] = SOURCE_SCHEMAS,
    history: DataFrame | None = None,
) -> Tables:
    """Read the named tables for a single run's report window. See `read_for_days`."""
    if config.window is None or history is not None:
        return read_for_days(spark, source, [config.report_date], table_names, history)
    require_window(spark, source, *config.window)
    return read_tables(
        spark, source, *table_names, days=[bound.date() for bound in config.window]
    )
