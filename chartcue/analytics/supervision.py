"""Attending co-signature and attestation metrics for resident notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.times import (
    seconds_to_hours,
    month_of,
    non_negative_seconds_between,
)
from chartcue.operators.joins import join_anti, mark_membership
from chartcue.operators.percentiles import exact_percentiles
from chartcue.plans.observations import ATTESTATION_TABLES, get_ever_attested_notes
from chartcue.plans.roster import DIVISION_TABLES, join_division
from chartcue.plans.signing import get_cosignatures, resident_notes
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import read_tables


def resident_attestation_rates(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Compute the attestation rate of co-signed resident notes per attending and month."""
    tables = read_tables(
        spark, source, "providers", "note_history", *ATTESTATION_TABLES
    )
    cosigned = resident_notes(tables, config).join(
        get_cosignatures(tables, config), "note_id"
    )
    return (
        mark_membership(
            cosigned, "note_id", get_ever_attested_notes(tables, config), "attested"
        )
        .groupBy("attending_id", month_of("cosigned_at").alias("signed_month"))
        .agg(
            F.count("*").alias("note_count"),
            F.count_if("attested").alias("attested_count"),
        )
        .withColumn("attested_share", F.col("attested_count") / F.col("note_count"))
    )


def unattested_cosignatures(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return co-signed resident notes that lack an attestation, with the co-signing attending."""
    tables = read_tables(
        spark, source, "providers", "note_history", *ATTESTATION_TABLES
    )
    notes = resident_notes(tables, config).select("note_id", "visit_id", "author_id")
    unattested = join_anti(notes, get_ever_attested_notes(tables, config), ["note_id"])
    return unattested.join(get_cosignatures(tables, config), "note_id")


def cosign_turnaround(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Summarize hours from authoring to an attending's full signature, by resident division."""
    tables = read_tables(spark, source, *DIVISION_TABLES, "notes", "note_history")
    notes = resident_notes(tables, config).filter(F.col("authored_at").isNotNull())
    wait_times = materialize(
        join_division(notes, "author_id", tables, config)
        .join(get_cosignatures(tables, config), "note_id", "left")
        .select(
            "division",
            non_negative_seconds_between("authored_at", "cosigned_at").alias("wait"),
        )
    )
    totals = wait_times.groupBy("division").agg(
        F.count("*").alias("note_count"),
        F.count("wait").alias("cosigned_count"),
        F.try_divide(seconds_to_hours(F.sum("wait")), F.count("wait")).alias(
            "mean_hours"
        ),
    )
    hours = wait_times.withColumn("hours", seconds_to_hours("wait"))
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9}
    return totals.join(
        exact_percentiles(hours, ["division"], "hours", quantiles), "division", "left"
    )
