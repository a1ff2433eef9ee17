"""Derive each note's attestation and clinical service from its observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.codes import yes_no_flag
from chartcue.functions.text import prefix_pattern, text_equals
from chartcue.functions.times import run_clock
from chartcue.operators.filters import (
    filter_equals,
    filter_lookback,
    filter_not_null,
    is_recent,
)
from chartcue.operators.joins import (
    join_left_lookup,
    join_skew_aware,
    min_per_key,
    lookup_first,
    lookup_via_bridge,
    prefilter_by_keys,
)
from chartcue.plans.clock import RunClock
from chartcue.sources.schemas import NOTE_KEYS
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import Tables, read_tables

ATTESTATION_TABLES = ("notes", "observation_items", "observations")
SERVICE_TABLES = (*ATTESTATION_TABLES, "observation_values")
VALUE_KEYS = ("observation_doc_id", "patient_id")


def note_attestation(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return whether each note has an active attestation, and the lowest such attestation id."""
    tables = read_tables(spark, source, *ATTESTATION_TABLES)
    attestations = get_recent_observations(tables, config, is_attestation_item(config))
    notes = lookup_first(
        tables["notes"], attestations, NOTE_KEYS, "observation_id", unique=True
    )
    return notes.select(
        "note_id",
        F.col("observation_id").alias("attestation_id"),
        yes_no_flag(F.col("observation_id").isNotNull()).alias("attestation_present"),
    )


def note_service(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return each note's clinical service: the minimum active value of its service observations."""
    tables = read_tables(spark, source, *SERVICE_TABLES)
    return with_service(tables["notes"], tables, config).select("note_id", "service")


def is_attestation_item(config: ReportConfig) -> Column:
    """Whether a catalog item is one of the attestation statements."""
    return F.col("item_name").ilike(prefix_pattern(config.attestation_prefix))


def is_service_item(config: ReportConfig) -> Column:
    """Whether a catalog item records the clinical service."""
    return text_equals("item_name", config.service_item)


def get_active_observations(tables: Tables, item_filter: Column) -> DataFrame:
    """Return non-cancelled observations of items matching `item_filter`, with their `item_name`."""
    items = tables["observation_items"].filter(item_filter)
    return filter_equals(tables["observations"], is_canceled=0).join(items, "item_id")


def get_recent_observations(
    tables: Tables, config: ReportConfig, item_filter: Column
) -> DataFrame:
    """Return the active observations recorded within the lookback period."""
    active = get_active_observations(tables, item_filter)
    return filter_lookback(
        active, "recorded_at", run_clock(config.run_time), config.lookback_days
    )


def get_active_values(tables: Tables) -> DataFrame:
    """Return the active, non-null pick-list values."""
    active = filter_equals(tables["observation_values"], active=1)
    return active.filter(F.col("item_value").isNotNull()).drop("active")


def get_ever_attested_notes(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return the `note_id` of every active attestation, regardless of age or chart."""
    return get_active_observations(tables, is_attestation_item(config)).select(
        "note_id"
    )


def with_service(notes: DataFrame, tables: Tables, config: ReportConfig) -> DataFrame:
    """Add a `service` column with each note's raw service value, or null if it has none."""
    service_observations = get_recent_observations(
        tables, config, is_service_item(config)
    )
    services = get_active_values(tables).withColumnRenamed("item_value", "service")
    return lookup_via_bridge(
        notes,
        service_observations,
        services,
        NOTE_KEYS,
        VALUE_KEYS,
        "service",
        unique=True,
    )


def build_observation_facts(
    tables: Tables, config: ReportConfig, clock: RunClock, target_notes: DataFrame
) -> DataFrame:
    """Compute `attested` and `service` per target note and run in a single scan.

    Before aggregation, observations are prefiltered to the target notes, and values to those
    observations, so shuffle size scales with daily volume rather than the full archive. The
    prefilter may let a few other notes through. Runs that share a run time produce one row per
    note, without the run keys.

    Args:
        target_notes: Materialized rows containing `note_id` and `clock.keys`.
    """
    is_attestation = is_attestation_item(config)
    is_service = is_service_item(config)
    observations = get_active_observations(tables, is_attestation | is_service)
    observations = filter_lookback(
        observations, "recorded_at", clock.first_run_time, config.lookback_days
    )
    observations = prefilter_by_keys(observations, target_notes, "note_id")
    run_keys = () if clock.shares_run_time else clock.keys
    if run_keys:
        note_runs = target_notes.select("note_id", *run_keys).distinct()
        observations = join_skew_aware(observations, note_runs, ["note_id"])
    observations = materialize(
        observations.groupBy(*NOTE_KEYS, *run_keys, "observation_doc_id").agg(
            F.max(F.when(is_attestation, F.col("recorded_at"))).alias("attested_at"),
            F.max(F.when(is_service, F.col("recorded_at"))).alias("service_named_at"),
        )
    )

    def is_in_lookback(time_column: str) -> Column:
        return is_recent(time_column, clock.run_time, config.lookback_days)

    service_doc_ids = filter_not_null(observations, "service_named_at").select(
        "observation_doc_id"
    )
    values = prefilter_by_keys(
        get_active_values(tables), service_doc_ids, "observation_doc_id"
    )
    values = min_per_key(values, VALUE_KEYS, "item_value")
    return (
        join_left_lookup(observations, values, VALUE_KEYS)
        .groupBy(*NOTE_KEYS, *run_keys)
        .agg(
            F.bool_or(is_in_lookback("attested_at")).alias("attested"),
            F.min(
                F.when(is_in_lookback("service_named_at"), F.col("item_value"))
            ).alias("service"),
        )
    )
