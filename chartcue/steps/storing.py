"""The report's read, staging and write steps."""

from pyspark.sql import DataFrame, SparkSession

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.jobs.daily import export_extract, read_extract
from chartcue.plans.roster import provider_roster
from chartcue.sources.clustered import write_clustered
from chartcue.sources.scratch import materialize, scratch_folder, stage_result
from chartcue.sources.tables import scan_table


def declared_notes(spark: SparkSession, source: str) -> DataFrame:
    """Read the notes as every job does: validate the schema and select the declared columns."""
    return scan_table(spark, source, "notes")


def staged_roster_sizes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Count roster rows and distinct providers per division, using SQL on a cached temp view."""
    with stage_result(provider_roster(spark, source, config), "staged_roster"):
        division_counts = spark.sql(
            "SELECT division, count(*) AS row_count, count(DISTINCT provider_id) AS provider_count"
            " FROM staged_roster GROUP BY division"
        )
        return materialize(division_counts)


def bucketed_roster(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Write the roster to a scratch table bucketed by provider and read it back."""
    roster = provider_roster(spark, source, config)
    path = scratch_folder(spark, "roster")
    return write_clustered(
        roster, "bucketed_roster", path, ["provider_id"], then_by=["id_code"]
    )


def exported_day(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Export both result sets of a single run to a scratch directory and read them back."""
    destination = scratch_folder(spark, "extract")
    export_extract(spark, source, destination, config)
    return read_extract(spark, destination)
