"""Audit queries and samples for billing compliance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.codes import is_true
from chartcue.operators.filters import filter_equals, filter_not_null
from chartcue.operators.joins import join_skew_aware
from chartcue.operators.ranking import top_per_key
from chartcue.plans.scope import codable_notes
from chartcue.plans.signing import (
    is_full_signature,
    get_latest_signatures,
    notes_with_final_time,
)
from chartcue.sources.tables import read_tables

DUPLICATE_SERVICE_KEYS = ("visit_id", "author_id", "template_id", "service_at_utc")


def duplicate_notes(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Return duplicate notes that could be billed twice, each with the ID of its original.

    Notes are duplicates if they share visit, author, template and service time. The earliest
    authored note is the original; null timestamps sort last, and the lowest note ID breaks ties.
    """
    notes = codable_notes(read_tables(spark, source, "notes"), config)
    notes = filter_not_null(notes, *DUPLICATE_SERVICE_KEYS)
    earliest_first = F.struct(F.isnull("authored_at"), "authored_at", "note_id")
    duplicate_groups = (
        notes.groupBy(*DUPLICATE_SERVICE_KEYS)
        .agg(
            F.min_by("note_id", earliest_first).alias("original_note_id"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    is_duplicate = F.col("note_id") != F.col("original_note_id")
    return join_skew_aware(
        notes, duplicate_groups, DUPLICATE_SERVICE_KEYS, where=is_duplicate
    ).select("note_id", "visit_id", "original_note_id", "group_size")


def invalid_account_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count changes and signatures per user made under an unknown, inactive or expired account."""
    tables = read_tables(spark, source, "providers", "note_history")
    accounts = tables["providers"].select(
        "provider_id",
        "account_expires_at",
        is_true((F.col("active") == 1) & (F.col("account_active") == 1)).alias(
            "enabled"
        ),
    )
    reason = (
        F.when(F.isnull("enabled"), "unknown")
        .when(~F.col("enabled"), "inactive")
        .when(F.col("history_at") >= F.col("account_expires_at"), "expired")
    )
    history = filter_not_null(tables["note_history"], "user_id").distinct()
    return (
        join_skew_aware(history, accounts, {"user_id": "provider_id"}, "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("user_id", "reason")
        .agg(
            F.count("*").alias("change_count"),
            F.count_if(is_full_signature()).alias("signature_count"),
            F.min("history_at").alias("first_at"),
            F.max("history_at").alias("last_at"),
        )
    )


def signature_flag_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Return notes whose `to_be_signed` flag contradicts their latest history record.

    The finalized report requires both to agree, so it omits notes marked 'stale_flag'.
    """
    tables = read_tables(spark, source, "notes", "note_history")
    is_signed = is_true(F.col("signed_in_full"))
    mismatch = F.when((F.col("to_be_signed") == 1) & is_signed, "stale_flag").when(
        (F.col("to_be_signed") == 0) & ~is_signed, "missing_signature"
    )
    return (
        filter_equals(tables["notes"], is_canceled=0)
        .join(get_latest_signatures(tables["note_history"]), "note_id", "left")
        .select("note_id", "author_id", "signed_at", mismatch.alias("mismatch"))
        .filter(F.col("mismatch").isNotNull())
    )


def audit_note_sample(
    spark: SparkSession,
    source: str,
    config: ReportConfig = PINNED_RUN,
    notes_per_author: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Return a random sample of each author's finalized notes, with the population size.

    Notes are ranked by a seeded hash of their ID, so sampling is uniform and the same seed gives
    the same sample regardless of row order or partitioning.
    """
    tables = read_tables(spark, source, "notes", "note_history")
    final_notes = filter_not_null(
        notes_with_final_time(tables, config), "author_id", "final_at"
    )
    pool_sizes = final_notes.groupBy("author_id").agg(F.count("*").alias("pool_size"))
    hash_order = [F.xxhash64(F.lit(seed), "note_id")]
    sampled_notes = top_per_key(
        final_notes, ["author_id"], hash_order, notes_per_author, "draw"
    )
    return sampled_notes.join(pool_sizes, "author_id").select(
        "note_id", "author_id", "pool_size"
    )
