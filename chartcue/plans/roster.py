"""The roster of billable providers, with their primary codes and divisions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.text import prefix_pattern
from chartcue.functions.times import run_clock, shift_time
from chartcue.operators.filters import (
    filter_equals,
    filter_in_list,
    filter_not_in_list,
    filter_not_like,
    filter_unexpired,
    is_unexpired,
)
from chartcue.operators.joins import join_skew_aware, lookup_first
from chartcue.plans.clock import RunClock, build_single_run_clock
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import Tables, read_tables

DIVISION_TABLES = ("providers", "user_groups", "signature_groups")
ROSTER_TABLES = (*DIVISION_TABLES, "provider_ids")


def provider_division(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return one current division per provider, including inactive providers.

    The division is the lexicographically first name among the provider's unexpired signature
    groups, ignoring `config.excluded_groups`. It defaults to the no-division label.
    """
    return build_divisions(read_tables(spark, source, *DIVISION_TABLES), config)


def provider_roster(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return active billable providers with their primary code, occupation and division.

    A provider has one row per active primary code, so the roster is not unique by provider.
    """
    return build_roster(read_tables(spark, source, *ROSTER_TABLES), config)


def get_division_memberships(
    tables: Tables, config: ReportConfig, as_of: Column
) -> DataFrame:
    """Return the division group memberships that are unexpired at `as_of`."""
    groups = filter_not_in_list(
        tables["signature_groups"], "description", config.excluded_groups
    )
    memberships = filter_unexpired(tables["user_groups"], "expires_at", as_of)
    return memberships.join(groups, "group_id").select(
        F.col("user_id").alias("provider_id"),
        F.col("description").alias("division"),
        "expires_at",
    )


def _with_division(
    providers: DataFrame, tables: Tables, config: ReportConfig
) -> DataFrame:
    """Add each provider's division as of the run time."""
    memberships = get_division_memberships(tables, config, run_clock(config.run_time))
    return lookup_first(
        providers,
        memberships,
        ["provider_id"],
        "division",
        config.no_division_label,
        unique=True,
    )


def build_divisions(tables: Tables, config: ReportConfig) -> DataFrame:
    """Build the `provider_division` rows."""
    return _with_division(tables["providers"].select("provider_id"), tables, config)


def join_division(
    df: DataFrame,
    provider_column: str,
    tables: Tables,
    config: ReportConfig,
    how: str = "inner",
) -> DataFrame:
    """Join provider divisions to `df` on the provider id in `provider_column`.

    The divisions are materialized first, so Spark has accurate size statistics and avoids
    shuffling `df` if they are small enough to broadcast.
    """
    divisions = materialize(build_divisions(tables, config))
    return join_skew_aware(df, divisions, {provider_column: "provider_id"}, how)


def get_primary_codes(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return the active provider codes of the primary id type."""
    codes = filter_equals(tables["provider_ids"], active=1, id_type=config.id_type)
    return codes.select("provider_id", "id_code")


def get_providers_by_occupation(
    tables: Tables, occupation: str, id_alias: str
) -> DataFrame:
    """Return the ids of all providers with `occupation`, active or not, aliased as `id_alias`."""
    providers = filter_equals(tables["providers"], occupation=occupation)
    return providers.select(F.col("provider_id").alias(id_alias))


def _get_billable_providers(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return billable providers and their codes, before any time-dependent filters."""
    active = filter_equals(tables["providers"], active=1, account_active=1)
    billable = filter_in_list(active, "occupation", config.occupations)
    codes = filter_not_like(
        get_primary_codes(tables, config),
        "id_code",
        prefix_pattern(config.excluded_id_prefix),
    )
    return join_skew_aware(billable, codes, ["provider_id"]).select(
        "provider_id", "display_name", "id_code", "occupation", "account_expires_at"
    )


def account_cutoff(config: ReportConfig, clock: RunClock) -> Column:
    """Return the account expiry cutoff: the later of the grace period start and window start."""
    grace_start = shift_time(clock.run_time, timedelta(days=-config.expiry_grace_days))
    return F.greatest(grace_start, clock.window_start)


def build_roster(tables: Tables, config: ReportConfig) -> DataFrame:
    """Build the `provider_roster` rows."""
    cutoff = account_cutoff(config, build_single_run_clock(config))
    unexpired = filter_unexpired(
        _get_billable_providers(tables, config), "account_expires_at", cutoff
    )
    return _with_division(unexpired.drop("account_expires_at"), tables, config)


def build_roster_periods(
    tables: Tables, config: ReportConfig, clock: RunClock
) -> DataFrame:
    """Build an effective-dated roster that serves multiple runs without a copy per run.

    A division takes effect once all divisions that sort before it have expired, and lasts until
    its own expiry. The no-division label sorts last and never expires. Use `roster_in_force` to
    select the rows for a run.
    """
    fallback = tables["providers"].select(
        "provider_id",
        F.lit(config.no_division_label).alias("division"),
        F.lit(True).alias("last"),
    )
    candidates = (
        get_division_memberships(tables, config, clock.first_run_time)
        .withColumn("last", F.lit(False))
        .unionByName(fallback, allowMissingColumns=True)
        .groupBy("provider_id", "last", "division")
        .agg(
            F.bool_or(F.isnull("expires_at")).alias("lasting"),
            F.max("expires_at").alias("end"),
        )
    )
    # A provider has at most one row per signature group here.
    preceding_window = (
        Window.partitionBy("provider_id")
        .orderBy("last", "division")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = candidates.select(
        "provider_id",
        "division",
        F.max("end").over(preceding_window).alias("division_from"),
        F.when(~F.col("lasting"), F.col("end")).alias("division_until"),
        (F.count_if("lasting").over(preceding_window) == 0).alias("reached"),
    )
    return join_skew_aware(
        _get_billable_providers(tables, config),
        periods.filter("reached").drop("reached"),
        ["provider_id"],
    )


def roster_in_force(role: str, config: ReportConfig, clock: RunClock) -> Column:
    """Whether a `build_roster_periods` row, joined as `role`, is in effect for the run."""
    return (
        is_unexpired(f"{role}_account_expires_at", account_cutoff(config, clock))
        & is_unexpired(f"{role}_division_until", clock.run_time)
        & F.coalesce(F.col(f"{role}_division_from") <= clock.run_time, F.lit(True))
    )
