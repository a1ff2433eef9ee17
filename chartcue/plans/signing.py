"""Signature predicates and aggregations over the change log, shared by reports and analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcue.config import FINAL_STATUSES, FULLY_SIGNED, ReportConfig
from chartcue.functions.codes import decode_code, is_true
from chartcue.operators.joins import join_skew_aware
from chartcue.plans.roster import get_providers_by_occupation
from chartcue.plans.scope import codable_notes
from chartcue.sources.tables import Tables


def status_label(config: ReportConfig) -> Column:
    """Map a change's status code to its label."""
    return decode_code(
        F.col("status_code"), config.status_labels, config.unknown_status_label
    )


def is_full_signature() -> Column:
    """Whether a change leaves its note fully signed."""
    return F.col("signature_status") == FULLY_SIGNED


def is_finalizing() -> Column:
    """Whether a change leaves its note fully signed, with a complete or final status."""
    return is_full_signature() & F.col("status_code").isin(*FINAL_STATUSES)


def get_finalization_times(history: DataFrame) -> DataFrame:
    """Return `final_at` per finalized note: the `created_at` of its first finalizing change."""
    finalizing_changes = history.filter(
        is_finalizing() & F.col("created_at").isNotNull()
    )
    return finalizing_changes.groupBy("note_id").agg(
        F.min("created_at").alias("final_at")
    )


def get_latest_signatures(history: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest signature state per note and `extra_keys`.

    `signed_at` is the latest `created_at`, and `signed_in_full` is whether any change at that time
    was a full signature.
    """
    latest_change_at = F.max("created_at")
    latest_signature_at = F.max(F.when(is_full_signature(), F.col("created_at")))
    return history.groupBy("note_id", *extra_keys).agg(
        latest_change_at.alias("signed_at"),
        is_true(latest_signature_at == latest_change_at).alias("signed_in_full"),
    )


def notes_with_final_time(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return the codable notes with `final_at`, which is null if a note was never finalized."""
    finalization_times = get_finalization_times(tables["note_history"])
    return codable_notes(tables, config).join(finalization_times, "note_id", "left")


def resident_notes(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return the codable notes authored by residents."""
    residents = get_providers_by_occupation(tables, config.resident_role, "author_id")
    return join_skew_aware(
        codable_notes(tables, config), residents, ["author_id"], "left_semi"
    )


def get_attending_signatures(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return the changes in which an attending fully signed a note."""
    attendings = get_providers_by_occupation(tables, config.attending_role, "user_id")
    signatures = tables["note_history"].filter(is_full_signature())
    return join_skew_aware(signatures, attendings, ["user_id"], "left_semi")


def get_cosignatures(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return `attending_id` and `cosigned_at` for each note's first full attending signature.

    Ties on the timestamp are broken by the lowest attending id.
    """
    first_signature = F.min(F.struct("created_at", "user_id"))
    return (
        get_attending_signatures(tables, config)
        .filter(F.col("created_at").isNotNull())
        .groupBy("note_id")
        .agg(
            first_signature["user_id"].alias("attending_id"),
            first_signature["created_at"].alias("cosigned_at"),
        )
    )
