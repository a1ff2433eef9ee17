"""Visit-level coding readiness and documentation metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.text import normalize_text_or_null
from chartcue.functions.times import (
    day_of,
    seconds_to_hours,
    month_of,
    non_negative_seconds_between,
)
from chartcue.operators.filters import filter_not_null
from chartcue.operators.joins import join_skew_aware, mark_membership, semi_join_pruned
from chartcue.operators.percentiles import exact_percentiles
from chartcue.operators.ranking import top_one_per_key
from chartcue.operators.sequences import collapse_runs
from chartcue.operators.throttling import throttle
from chartcue.plans.activity import ACTIVITY_TABLES, build_latest_changes
from chartcue.plans.observations import (
    ATTESTATION_TABLES,
    SERVICE_TABLES,
    get_ever_attested_notes,
    with_service,
)
from chartcue.plans.roster import get_providers_by_occupation
from chartcue.plans.scope import codable_notes, is_open_visit
from chartcue.plans.signing import get_attending_signatures, notes_with_final_time
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import Tables, read_tables, scan_table


def visit_coding_readiness(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Label each visit as ready for coding or with its first blocking reason.

    Blocking reasons are checked in order: the patient is in house, there are no codable notes, a
    codable note is not final, or a resident's note lacks an attestation.
    """
    tables = read_tables(
        spark, source, "providers", "visits", "note_history", *ATTESTATION_TABLES
    )
    return _compute_visit_readiness(tables, config)


def reported_visit_worklist(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the visits in the daily report with their coding readiness.

    The report lists only changed notes. Readiness is evaluated on all of a visit's notes, as in
    `visit_coding_readiness`, so coders do not have to check each chart.
    """
    tables = read_tables(spark, source, *ACTIVITY_TABLES, *ATTESTATION_TABLES)
    reported_visits = materialize(
        build_latest_changes(tables, config)
        .groupBy("visit_id", "visit_number", "mrn", "patient_name")
        .agg(
            F.count_distinct("note_id").alias("reported_notes"),
            F.max("signed_at").alias("last_signed_at"),
        )
    )
    notes = semi_join_pruned(codable_notes(tables, config), reported_visits, "visit_id")
    notes = materialize(
        notes.select("note_id", "visit_id", "author_id", "is_canceled", "entry_type")
    )
    pruned_tables = {
        "visits": semi_join_pruned(tables["visits"], reported_visits, "visit_id"),
        "notes": notes,
        "note_history": semi_join_pruned(tables["note_history"], notes, "note_id"),
        "observations": semi_join_pruned(tables["observations"], notes, "note_id"),
    }
    return reported_visits.join(
        _compute_visit_readiness(tables | pruned_tables, config), "visit_id"
    )


def _compute_visit_readiness(tables: Tables, config: ReportConfig) -> DataFrame:
    attested = (
        get_ever_attested_notes(tables, config)
        .distinct()
        .withColumn("attested", F.lit(True))
    )
    notes = notes_with_final_time(tables, config).join(attested, "note_id", "left")
    residents = get_providers_by_occupation(tables, config.resident_role, "author_id")
    counts = (
        mark_membership(notes, "author_id", residents, "by_resident")
        .groupBy("visit_id")
        .agg(
            F.count("*").alias("note_count"),
            F.count_if(F.isnull("final_at")).alias("open_notes"),
            F.count_if(F.col("by_resident") & F.isnull("attested")).alias(
                "unattested_notes"
            ),
        )
    )
    readiness = (
        F.when(is_open_visit(config), "in_house")
        .when(F.col("note_count") == 0, "no_notes")
        .when(F.col("open_notes") > 0, "unsigned")
        .when(F.col("unattested_notes") > 0, "unattested")
        .otherwise("ready")
    )
    return (
        tables["visits"]
        .join(counts, "visit_id", "left")
        .fillna(0, ["note_count", "open_notes", "unattested_notes"])
        .select(*counts.columns, readiness.alias("readiness"))
    )


def discharge_to_ready_lag(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Count visits with all notes final per discharge month, with median and p90 lag in hours."""
    tables = read_tables(spark, source, "visits", "notes", "note_history")
    all_final = F.count("final_at") == F.count("*")
    ready_times = (
        notes_with_final_time(tables, config)
        .groupBy("visit_id")
        .agg(F.when(all_final, F.max("final_at")).alias("ready_at"))
    )
    lags = materialize(
        tables["visits"]
        .filter(F.col("discharged_at").isNotNull())
        .join(ready_times, "visit_id")
        .select(
            month_of("discharged_at").alias("discharge_month"),
            seconds_to_hours(
                non_negative_seconds_between("discharged_at", "ready_at")
            ).alias("lag"),
        )
    )
    counts = lags.groupBy("discharge_month").agg(
        F.count("*").alias("visit_count"), F.count("lag").alias("ready_count")
    )
    quantiles = {"median_hours": 0.5, "p90_hours": 0.9}
    lag_percentiles = exact_percentiles(lags, ["discharge_month"], "lag", quantiles)
    return counts.join(lag_percentiles, "discharge_month", "left")


def status_at_discharge(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return each codable note's status as of discharge, or null if it had no status yet.

    Ties on `created_at` are broken by the latest `history_at`, then the highest status code.
    """
    tables = read_tables(spark, source, "visits", "notes", "note_history")
    discharges = tables["visits"].filter(F.col("discharged_at").isNotNull())
    notes = join_skew_aware(
        codable_notes(tables, config).select("note_id", "visit_id"),
        discharges.select("visit_id", "discharged_at"),
        ["visit_id"],
    )
    as_of_filter = F.col("created_at") <= F.col("discharged_at")
    changes = join_skew_aware(
        tables["note_history"], notes, ["note_id"], where=as_of_filter
    ).select(
        *notes.columns,
        F.struct("created_at", "history_at", "status_code").alias("change")
    )
    # Union to keep notes with no changes, since an outer join could not split a skewed `note_id`.
    latest = F.max("change")
    return (
        changes.unionByName(notes, allowMissingColumns=True)
        .groupBy(*notes.columns)
        .agg(
            latest["status_code"].alias("status_code"),
            latest["created_at"].alias("signed_at"),
        )
    )


def visit_documentation_gaps(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Find gaps of one or more days between each visit's documented service dates."""
    notes = codable_notes(read_tables(spark, source, "notes"), config)
    days = (
        notes.select("visit_id", day_of("service_at_utc").alias("day"))
        .dropna()
        .distinct()
    )
    # Each visit has at most one row per calendar day at this point.
    next_day = F.lead("day").over(Window.partitionBy("visit_id").orderBy("day"))
    return days.select(
        "visit_id",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub(next_day, 1).alias("gap_end"),
        (F.datediff(next_day, "day") - 1).alias("gap_days"),
    ).filter(F.col("gap_days") > 0)


def visit_service_episodes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Group each visit's consecutive notes from the same service into episodes to show handovers."""
    tables = read_tables(spark, source, *SERVICE_TABLES)
    notes_with_service = with_service(
        codable_notes(tables, config), tables, config
    ).select(
        "visit_id",
        "authored_at",
        "note_id",
        normalize_text_or_null("service").alias("service"),
    )
    notes = materialize(
        filter_not_null(notes_with_service, *notes_with_service.columns)
    )
    return collapse_runs(
        notes, ["visit_id"], ["authored_at", "note_id"], "service"
    ).select(
        "visit_id",
        F.col("run_no").cast("int").alias("episode_no"),
        "service",
        "first_at",
        "last_at",
        F.col("row_count").alias("note_count"),
    )


def visit_main_attending(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the attending who fully signed the most notes per visit, breaking ties by lowest id."""
    tables = read_tables(spark, source, "providers", "notes", "note_history")
    signatures = (
        get_attending_signatures(tables, config).select("note_id", "user_id").distinct()
    )
    notes = codable_notes(tables, config).filter(F.col("visit_id").isNotNull())
    sort_key = F.struct(-F.col("count"), "user_id")
    return (
        join_skew_aware(signatures, notes, ["note_id"])
        .groupBy("visit_id", "user_id")
        .count()
        .groupBy("visit_id")
        .agg(
            F.min_by("user_id", sort_key).alias("attending_id"),
            F.max("count").alias("signed_notes"),
            F.count("*").alias("attending_count"),
        )
    )


def latest_note_per_visit(spark: SparkSession, source: str) -> DataFrame:
    """Return each visit's most recently authored non-cancelled note, breaking ties by highest id."""
    notes = scan_table(spark, source, "notes")
    candidates = notes.filter(
        (F.col("is_canceled") == 0) & F.col("visit_id").isNotNull()
    ).select(
        "visit_id",
        "note_id",
        "patient_id",
        "author_id",
        "template_id",
        "note_name",
        "authored_at",
        "service_at_utc",
    )
    sort_order = [F.desc_nulls_last("authored_at"), F.desc("note_id")]
    return top_one_per_key(candidates, ["visit_id"], sort_order)


def visit_review_triggers(
    spark: SparkSession,
    source: str,
    config: ReportConfig = PINNED_RUN,
    cooldown: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Return coder review triggers for changed visits, throttled to one per visit per `cooldown`."""
    tables = read_tables(spark, source, "notes", "note_history")
    notes = codable_notes(tables, config).select("note_id", "visit_id")
    changes = tables["note_history"].select("note_id", "history_at").distinct()
    return throttle(
        join_skew_aware(changes, notes, ["note_id"]), "visit_id", "history_at", cooldown
    )
