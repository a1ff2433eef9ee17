"""Graph analytics on providers and patient records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.text import normalize_text_or_null
from chartcue.operators.filters import filter_equals, filter_not_null
from chartcue.operators.graphs import page_rank, with_component
from chartcue.operators.joins import join_skew_aware
from chartcue.plans.signing import get_attending_signatures
from chartcue.sources.tables import Tables, read_tables, scan_table


def _get_authored_notes(tables: Tables) -> DataFrame:
    """Return the id and author of each non-cancelled note written by a known provider."""
    notes = filter_equals(tables["notes"], is_canceled=0).select("note_id", "author_id")
    return join_skew_aware(
        notes, tables["providers"], {"author_id": "provider_id"}, "left_semi"
    )


def cosigning_teams(
    spark: SparkSession, source: str, config: ReportConfig = PINNED_RUN
) -> DataFrame:
    """Group providers into teams: connected components of authors and their signing attendings.

    `team_id` is the minimum provider id in the team. An isolated provider is a team of one.
    """
    tables = read_tables(spark, source, "providers", "notes", "note_history")
    edges = join_skew_aware(
        get_attending_signatures(tables, config),
        _get_authored_notes(tables),
        ["note_id"],
    ).select("author_id", "user_id")
    members = with_component(
        tables["providers"].select("provider_id"), "provider_id", edges
    )
    teams = members.groupBy("component").agg(
        F.min("provider_id").alias("team_id"), F.count("*").alias("team_size")
    )
    return join_skew_aware(members, teams, ["component"]).drop("component")


def patient_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster patient records linked, directly or transitively, by medical record number (MRN).

    Each cluster uses its minimum patient id as `person_id`, so its visits can be coded together.
    """
    visits = scan_table(spark, source, "visits")
    mrns = visits.select("patient_id", normalize_text_or_null("mrn").alias("mrn"))
    mrns = filter_not_null(mrns, "mrn").distinct()
    # Link each patient to the minimum patient id for the MRN to avoid generating all pairs.
    min_patient_ids = mrns.groupBy("mrn").agg(F.min("patient_id").alias("first_holder"))
    edges = join_skew_aware(mrns, min_patient_ids, ["mrn"]).select(
        "patient_id", "first_holder"
    )

    records = with_component(visits.groupBy("patient_id").count(), "patient_id", edges)
    clusters = records.groupBy("component").agg(
        F.min("patient_id").alias("person_id"),
        F.count("*").alias("record_count"),
        F.sum("count").alias("visit_count"),
    )
    return join_skew_aware(records, clusters, ["component"]).drop("component", "count")


def provider_reliance_rank(
    spark: SparkSession, source: str, iterations: int = 10
) -> DataFrame:
    """Score each account by how much other providers' notes depend on it, directly or indirectly.

    Runs PageRank on edges from each author to the other providers who edited their notes, weighted
    by note count. A high score indicates a bottleneck.
    """
    tables = read_tables(spark, source, "providers", "notes", "note_history")
    providers = tables["providers"].select("provider_id")
    edits = filter_not_null(tables["note_history"], "user_id").select(
        "note_id", "user_id"
    )
    edge_weights = (
        join_skew_aware(edits.distinct(), _get_authored_notes(tables), ["note_id"])
        .filter(F.col("author_id") != F.col("user_id"))
        .groupBy("author_id", "user_id")
        .count()
    )
    edges = join_skew_aware(
        edge_weights, providers, {"user_id": "provider_id"}, "left_semi"
    )
    return page_rank(providers, edges, iterations)
