"""Coverage audits for the daily report: excluded notes, missed changes and ambiguous lookups."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.codes import is_true
from chartcue.functions.text import normalize_text
from chartcue.functions.times import (
    day_window,
    seconds_to_hours,
    run_clock,
    non_negative_seconds_between,
)
from chartcue.operators.filters import filter_between, filter_not_null, is_recent
from chartcue.operators.joins import join_left_lookup, join_skew_aware, mark_membership
from chartcue.plans.activity import ACTIVITY_TABLES, HISTORY_KEYS
from chartcue.plans.clock import scheduled_run_time, build_single_run_clock
from chartcue.plans.observations import (
    SERVICE_TABLES,
    VALUE_KEYS,
    get_active_values,
    is_service_item,
    get_recent_observations,
)
from chartcue.plans.roster import ROSTER_TABLES, build_roster, get_division_memberships
from chartcue.plans.scope import keep_in_scope
from chartcue.sources.schemas import NOTE_KEYS
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import read_tables, scan_table


def report_exclusion_reasons(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """For each note changed in the window, return the first rule that excludes it from the report.

    The reason is 'reported' for exactly the notes that the report lists when it covers all
    statuses.
    """
    tables = read_tables(spark, source, *ACTIVITY_TABLES)
    clock = build_single_run_clock(config)
    changes = (
        filter_between(
            tables["note_history"], "history_at", clock.window_start, clock.window_end
        )
        .groupBy(*HISTORY_KEYS)
        .agg(F.count("*").alias("changes"), F.count("created_at").alias("written"))
        .withColumnsRenamed(
            {"patient_id": "logged_patient", "archive_type": "logged_archive"}
        )
    )
    same_patient = F.col("logged_patient") == F.col("patient_id")
    keys_match = same_patient & (F.col("logged_archive") == F.col("archive_type"))
    notes = materialize(
        join_left_lookup(
            changes, tables["notes"].withColumn("known", F.lit(True)), ["note_id"]
        )
        .groupBy(*tables["notes"].columns, "known")
        .agg(
            F.sum("changes").alias("change_count"),
            F.bool_or(keys_match).alias("keys_agree"),
            F.bool_or(keys_match & (F.col("written") > 0)).alias("has_signed_time"),
        )
    )
    in_scope_ids = keep_in_scope(notes, tables, config, clock).select("note_id")
    templates = tables["note_templates"].select("template_id")
    roster = build_roster(tables, config).select("provider_id")
    notes = mark_membership(notes, "note_id", in_scope_ids, "in_scope")
    notes = mark_membership(notes, "template_id", templates, "has_template")
    notes = mark_membership(notes, "author_id", roster, "billable")

    rules = {
        "unknown_note": F.col("known"),
        "cancelled": F.col("is_canceled") == 0,
        "entry_type": F.col("entry_type").isin(*config.entry_types),
        "too_old": is_recent("authored_at", clock.run_time, config.lookback_days),
        "no_template": F.col("has_template"),
        "visit": F.col("in_scope"),
        "author": F.col("billable"),
        "history_keys": F.col("keys_agree"),
        "no_signed_time": F.col("has_signed_time"),
    }
    violations = [
        F.when(~is_true(condition), reason) for reason, condition in rules.items()
    ]
    reason = F.coalesce(*violations, F.lit("reported"))
    return notes.select("note_id", "change_count", reason.alias("reason"))


def missed_changes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the changes that no scheduled run picks up.

    They have a null timestamp, fall after 23:59:59.000 in a day's last second, or arrived after
    the run for their day had started.
    """
    _, window_end = day_window("history_at")
    reason = (
        F.when(F.isnull("history_at"), "no_time")
        .when(F.col("history_at") > window_end, "last_second")
        .when(F.col("created_at") > scheduled_run_time("history_at", config), "late")
    )
    return (
        scan_table(spark, source, "note_history")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "note_id", "user_id", "history_at", "created_at", "status_code", "reason"
        )
    )


def history_arrival_delays(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Count changes by arrival delay, measured in daily runs, to help size the recovery window.

    `runs_missed` is 0 for a change picked up by the run for its own day, and null for one in a
    day's last second, which no run covers. `share_caught` is the cumulative share of timestamped
    changes that are reported if each run is followed by a recovery of that many earlier days.
    """
    history = filter_not_null(
        scan_table(spark, source, "note_history"), "history_at", "created_at"
    )
    delay_seconds = non_negative_seconds_between(
        scheduled_run_time("history_at", config), "created_at"
    )
    is_reportable = F.col("history_at") <= day_window("history_at")[1]
    runs_missed = F.when(
        is_reportable, F.ceil(seconds_to_hours(delay_seconds) / 24).cast("int")
    )
    # There is only one row per day of delay, so an unpartitioned window is safe.
    delay_window = Window.orderBy(F.asc_nulls_last("runs_missed"))
    reportable_count = F.when(
        F.isnotnull("runs_missed"), F.col("change_count")
    ).otherwise(0)
    running_total = F.sum(reportable_count).over(delay_window)
    return (
        history.groupBy(runs_missed.alias("runs_missed"))
        .agg(F.count("*").alias("change_count"))
        .withColumn(
            "share_caught",
            running_total / F.sum("change_count").over(Window.partitionBy()),
        )
    )


def ambiguous_lookups(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Providers with several primary codes or divisions, and notes with several services.

    Several codes multiply a provider's report rows; of several divisions or services the report
    shows the least. Mere respellings are no choice.
    """
    tables = read_tables(spark, source, *ROSTER_TABLES, *SERVICE_TABLES)
    memberships = get_division_memberships(tables, config, run_clock(config.run_time))
    divisions = join_skew_aware(
        memberships, tables["providers"], ["provider_id"], "left_semi"
    )
    topics = get_recent_observations(tables, config, is_service_item(config))
    topics = topics.select(*NOTE_KEYS, "observation_doc_id").distinct()
    topics = join_skew_aware(topics, tables["notes"], NOTE_KEYS, "left_semi")
    services = join_skew_aware(topics, get_active_values(tables).distinct(), VALUE_KEYS)
    candidate_dfs = [
        build_roster(tables, config).select(
            F.lit("primary_id"), "provider_id", "id_code"
        ),
        divisions.select(F.lit("division"), "provider_id", "division"),
        services.select(F.lit("service"), "note_id", "item_value"),
    ]
    return (
        reduce(DataFrame.union, candidate_dfs)
        .toDF("lookup_kind", "entity_id", "choice")
        .groupBy("lookup_kind", "entity_id")
        .agg(
            F.count_distinct(normalize_text("choice")).alias("choice_count"),
            F.min("choice").alias("least_choice"),
            F.max("choice").alias("greatest_choice"),
        )
        .filter(F.col("choice_count") > 1)
    )
