"""Export a run's results for external systems and downstream steps."""

from pyspark.sql import DataFrame, SparkSession

from chartcue.config import ReportConfig
from chartcue.plans.activity import ACTIVITY_TABLES, build_activity
from chartcue.plans.inputs import read_for_run
from chartcue.plans.report import daily_notes_report
from chartcue.plans.roster import build_roster
from chartcue.sources.clustered import write_clustered
from chartcue.sources.delimited import read_delimited, write_delimited
from chartcue.sources.schemas import REPORT_SCHEMA
from chartcue.sources.scratch import scratch_scope

ACTIVITY_CLUSTER_KEYS = ("patient_id", "chart_id", "visit_id", "note_id")


@scratch_scope()
def hand_off_report(
    spark: SparkSession,
    source: str,
    destination: str,
    config: ReportConfig | None = None,
) -> DataFrame:
    """Write the sorted report as CSV files to the new directory `destination`.

    Returns:
        The report read back from those files, as a consumer would load it.
    """
    write_delimited(
        daily_notes_report(spark, source, config or ReportConfig()), destination
    )
    return read_delimited(spark, destination, REPORT_SCHEMA)


@scratch_scope()
def store_clustered_tables(
    spark: SparkSession,
    source: str,
    destination: str,
    config: ReportConfig | None = None,
    roster_table: str = "clustered_roster",
    activity_table: str = "clustered_activity",
) -> tuple[DataFrame, DataFrame]:
    """Store the roster and the run's activity as catalog tables bucketed by their join keys.

    Returns:
        The stored roster and activity. Existing tables with the same names are overwritten.
    """
    config = config or ReportConfig()
    tables = read_for_run(spark, source, config, ACTIVITY_TABLES)
    roster = build_roster(tables, config)
    roster = write_clustered(roster, roster_table, destination, ["provider_id"])
    activity = build_activity(tables, config, roster)
    return roster, write_clustered(
        activity,
        activity_table,
        destination,
        ACTIVITY_CLUSTER_KEYS,
        then_by=["signed_at"],
    )
