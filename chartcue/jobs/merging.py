"""Maintain the coder table, which holds the most recently reported rows for each note."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.operators.joins import join_anti, join_semi
from chartcue.sources.published import PublishedTable
from chartcue.sources.schemas import DATED_REPORT_SCHEMA


def coder_table(spark: SparkSession, destination: str) -> PublishedTable:
    """Return the coder table in `destination`, partitioned by each note's latest report date."""
    return PublishedTable(
        spark, f"{destination}/coder_table", DATED_REPORT_SCHEMA, "report_date"
    )


def merge_report(table: PublishedTable, report: DataFrame, day: date) -> None:
    """Upsert one day's report by `note_id`, skipping notes stored with a later report date.

    Only partitions containing replaced notes are rewritten, and they are published atomically with
    the new partition. An interrupted merge therefore leaves the table unchanged. Merges are
    idempotent and can be applied in any order.

    Args:
        report: The rows to upsert. Should be stored or cached, as they are read several times.
    """
    matched_df = join_semi(table.read(), report, ["note_id"])
    # Collects at most one row per stored report date.
    matched_days = {
        stored_day
        for (stored_day,) in matched_df.select("report_date").distinct().collect()
    }
    later_days = {stored_day for stored_day in matched_days if stored_day > day}
    days_to_rewrite = (matched_days - later_days) | {day}

    incoming_df = join_anti(report, table.read(later_days), ["note_id"])
    unchanged_df = join_anti(table.read(days_to_rewrite), report, ["note_id"])
    merged_df = unchanged_df.unionByName(
        incoming_df.withColumn("report_date", F.lit(day))
    )
    table.replace(merged_df.hint("rebalance", "report_date"), days_to_rewrite)
