"""Note volume metrics by division and author."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.codes import decode_code
from chartcue.functions.text import normalize_text_or_null, normalize_text
from chartcue.functions.times import month_of
from chartcue.operators.ranking import rank_by_count, top_per_key
from chartcue.plans.observations import SERVICE_TABLES, with_service
from chartcue.plans.roster import DIVISION_TABLES, join_division
from chartcue.plans.scope import SCOPE_TABLES, build_eligible_notes, codable_notes
from chartcue.sources.tables import read_tables


def division_service_totals(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Count eligible notes, visits and patients by author division and service, with all subtotals.

    `total_level` distinguishes subtotal rows from groups with a null division or service.
    """
    tables = read_tables(
        spark, source, *DIVISION_TABLES, *SCOPE_TABLES, *SERVICE_TABLES
    )
    notes = with_service(build_eligible_notes(tables, config), tables, config)
    total_level = decode_code(
        F.grouping_id(), {0: "both", 1: "division", 2: "service"}, "all"
    )
    return (
        join_division(notes, "author_id", tables, config, "left")
        # Pre-aggregate by visit, since the cube replicates each row for every grouping set.
        .groupBy(
            "division",
            normalize_text("service").alias("service"),
            "patient_id",
            "visit_id",
        )
        .count()
        .cube("division", "service")
        .agg(
            total_level.alias("total_level"),
            F.sum("count").alias("note_count"),
            F.count_distinct("visit_id").alias("visit_count"),
            F.count_distinct("patient_id").alias("patient_count"),
        )
        .select(
            "total_level",
            "division",
            "service",
            "note_count",
            "visit_count",
            "patient_count",
        )
    )


def top_note_types_by_division(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` most frequent note types per division, with their share of its notes.

    Only eligible notes that have a note type are counted.
    """
    tables = read_tables(spark, source, *DIVISION_TABLES, *SCOPE_TABLES)
    typed_notes = (
        build_eligible_notes(tables, config)
        .select("author_id", normalize_text_or_null("note_type").alias("note_type"))
        .filter(F.col("note_type").isNotNull())
    )
    counts = (
        join_division(typed_notes, "author_id", tables, config)
        .groupBy("division", "note_type")
        .agg(F.count("*").alias("note_count"))
    )
    totals = counts.groupBy("division").agg(F.sum("note_count").alias("total"))
    sort_order = [F.desc("note_count"), "note_type"]
    return (
        top_per_key(counts, ["division"], sort_order, top_n, "type_rank")
        .join(totals, "division")
        .withColumn("note_share", F.col("note_count") / F.col("total"))
        .select("division", "type_rank", "note_type", "note_count", "note_share")
    )


def provider_monthly_output(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Count notes and patients per author and month, with month-over-month change and division rank.

    Months without notes are omitted and treated as zero when computing the next month's change.
    """
    tables = read_tables(spark, source, *DIVISION_TABLES, "notes")
    monthly_counts = (
        codable_notes(tables, config)
        .filter(F.col("authored_at").isNotNull())
        .groupBy("author_id", month_of("authored_at").alias("note_month"))
        .agg(
            F.count("*").alias("note_count"),
            F.count_distinct("patient_id").alias("patient_count"),
        )
    )
    ranked = rank_by_count(
        join_division(monthly_counts, "author_id", tables, config),
        ["division", "note_month"],
        "note_count",
        "division_rank",
    )
    # Each author has at most one row per calendar month at this point.
    month_index = F.year("note_month") * 12 + F.month("note_month")
    prev_month_window = (
        Window.partitionBy("author_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    note_change = F.col("note_count") - F.zeroifnull(
        F.sum("note_count").over(prev_month_window)
    )
    return ranked.select(
        "author_id",
        "note_month",
        "division",
        "note_count",
        "patient_count",
        note_change.alias("note_change"),
        "division_rank",
    )
