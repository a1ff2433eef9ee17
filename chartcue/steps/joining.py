"""The report's joins and lookups, each applied in isolation to full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.text import text_equals
from chartcue.functions.times import run_clock
from chartcue.operators.filters import filter_equals, is_recent
from chartcue.operators.joins import (
    join_left_lookup,
    join_remapped_key,
    join_role,
    join_semi,
    join_skew_aware,
    lookup_first,
    lookup_via_bridge,
    mark_membership,
)
from chartcue.plans.activity import HISTORY_KEYS, with_window_changes
from chartcue.plans.clock import build_single_run_clock
from chartcue.plans.observations import is_service_item
from chartcue.plans.roster import (
    DIVISION_TABLES,
    ROSTER_TABLES,
    build_roster,
    get_primary_codes,
)
from chartcue.plans.scope import VISIT_KEYS, get_template_types
from chartcue.sources.tables import read_tables


def providers_with_codes(spark: SparkSession, source: str) -> DataFrame:
    """Join providers to their codes. This one-to-many join duplicates providers in the roster."""
    tables = read_tables(spark, source, "providers", "provider_ids")
    providers = tables["providers"].select("provider_id", "display_name")
    return join_skew_aware(providers, tables["provider_ids"], ["provider_id"])


def notes_on_their_visit(spark: SparkSession, source: str) -> DataFrame:
    """Return the notes that match their visit on patient and chart."""
    tables = read_tables(spark, source, "notes", "visits")
    joined_df = join_skew_aware(tables["notes"], tables["visits"], VISIT_KEYS)
    return joined_df.select("note_id", *VISIT_KEYS, "visit_number")


def notes_in_their_archive(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the notes that match their visit on patient, chart and remapped archive type."""
    tables = read_tables(spark, source, "notes", "visits")
    joined_df = join_remapped_key(
        tables["notes"],
        tables["visits"],
        VISIT_KEYS,
        "archive_type",
        config.archive_remap,
    )
    return joined_df.select("note_id", "visit_id", "archive_type", "visit_number")


def recent_templated_notes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the recent notes that are not canceled and have a matching template."""
    tables = read_tables(spark, source, "notes", "note_templates")
    in_lookback = is_recent(
        "authored_at", run_clock(config.run_time), config.lookback_days
    )
    is_eligible = in_lookback & (F.col("is_canceled") == 0)
    joined_df = join_skew_aware(
        tables["notes"], tables["note_templates"], ["template_id"], where=is_eligible
    )
    return joined_df.select("note_id", "template_id", "category_id", "authored_at")


def notes_with_window_changes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return the changes in the report window that match their note on patient and archive type."""
    tables = read_tables(spark, source, "notes", "note_history")
    notes = tables["notes"].select(*HISTORY_KEYS, "author_id", "note_name")
    return with_window_changes(
        notes, tables["note_history"], build_single_run_clock(config)
    )


def note_categories(spark: SparkSession, source: str) -> DataFrame:
    """Look up each note's template category name; null if the category is missing or inactive."""
    tables = read_tables(spark, source, "notes", "note_templates", "review_categories")
    notes = tables["notes"].select("note_id", "template_id")
    return join_left_lookup(notes, get_template_types(tables), ["template_id"])


def changes_with_attending(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Left join each change to its user's roster rows; nulls if the user is not an attending."""
    tables = read_tables(spark, source, *ROSTER_TABLES, "note_history")
    changes = tables["note_history"].select("note_id", "user_id", "history_at")
    is_attending = text_equals("attending_occupation", config.attending_role)
    roster = build_roster(tables, config)
    return join_role(
        changes, roster, "user_id", "provider_id", "attending", where=is_attending
    )


def topic_observations(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Semi join observations to the catalog items that record the clinical service."""
    tables = read_tables(spark, source, "observations", "observation_items")
    service_items = tables["observation_items"].filter(is_service_item(config))
    return join_semi(tables["observations"], service_items, ["item_id"])


def resident_authorship(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return one row per note, flagging whether its author is a resident on the roster."""
    tables = read_tables(spark, source, *ROSTER_TABLES, "notes")
    residents = filter_equals(
        build_roster(tables, config), occupation=config.resident_role
    )
    notes = tables["notes"].select("note_id", "author_id")
    return mark_membership(
        notes, "author_id", residents.select("provider_id"), "by_resident"
    )


def least_primary_codes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return one row per provider with their minimum active primary code, or null if none."""
    tables = read_tables(spark, source, "providers", "provider_ids")
    providers = tables["providers"].select("provider_id", "display_name")
    return lookup_first(
        providers, get_primary_codes(tables, config), ["provider_id"], "id_code"
    )


def least_group_names(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Look up each provider's division without excluding expired memberships or umbrella groups."""
    tables = read_tables(spark, source, *DIVISION_TABLES)
    return lookup_via_bridge(
        tables["providers"].select("provider_id"),
        tables["user_groups"].withColumnRenamed("user_id", "provider_id"),
        tables["signature_groups"],
        keys=["provider_id"],
        link=["group_id"],
        value="description",
        default=config.no_division_label,
    )
