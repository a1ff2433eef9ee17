"""The report's row filters, each applied in isolation to a full table."""

from pyspark.sql import DataFrame, SparkSession

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.text import prefix_pattern
from chartcue.functions.times import run_clock
from chartcue.operators.filters import (
    filter_between,
    filter_equals,
    filter_in_list,
    filter_like,
    filter_lookback,
    filter_not_in_list,
    filter_not_like,
    filter_unexpired,
)
from chartcue.plans.clock import build_single_run_clock
from chartcue.plans.scope import filter_current_visits
from chartcue.sources.tables import read_tables, scan_table


def active_primary_codes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the active provider codes whose normalized `id_type` is the primary type."""
    codes = scan_table(spark, source, "provider_ids")
    return filter_equals(codes, active=1, id_type=config.id_type)


def in_house_codes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """The provider codes that are present and do not mark an outside referrer."""
    codes = scan_table(spark, source, "provider_ids")
    return filter_not_like(codes, "id_code", prefix_pattern(config.excluded_id_prefix))


def providers_who_may_bill(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the providers with a billable occupation, including inactive providers."""
    return filter_in_list(
        scan_table(spark, source, "providers"), "occupation", config.occupations
    )


def memberships_naming_divisions(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the memberships of named groups, excluding umbrella groups."""
    tables = read_tables(spark, source, "user_groups", "signature_groups")
    memberships = tables["user_groups"].join(tables["signature_groups"], "group_id")
    return filter_not_in_list(memberships, "description", config.excluded_groups)


def unexpired_memberships(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the group memberships that have not expired as of the run time."""
    memberships = scan_table(spark, source, "user_groups")
    return filter_unexpired(memberships, "expires_at", run_clock(config.run_time))


def attestation_observations(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """The observations whose item is an attestation statement, live or not."""
    tables = read_tables(spark, source, "observations", "observation_items")
    observations = tables["observations"].join(tables["observation_items"], "item_id")
    return filter_like(
        observations, "item_name", prefix_pattern(config.attestation_prefix)
    )


def window_changes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the change log rows within the run's report window."""
    history = scan_table(spark, source, "note_history")
    clock = build_single_run_clock(config)
    return filter_between(history, "history_at", clock.window_start, clock.window_end)


def notes_in_lookback(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the notes authored within the lookback period."""
    notes = scan_table(spark, source, "notes")
    return filter_lookback(
        notes, "authored_at", run_clock(config.run_time), config.lookback_days
    )


def open_or_recent_visits(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the visits that are open or ended recently enough to be reported."""
    return filter_current_visits(
        scan_table(spark, source, "visits"), config, run_clock(config.run_time)
    )
