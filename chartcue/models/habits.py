"""Cluster authors by their documentation habits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import FREE_TEXT_ENTRY, PINNED_RUN, ReportConfig
from chartcue.models.lateness import is_late
from chartcue.operators.filters import filter_not_null
from chartcue.plans.signing import notes_with_final_time
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import read_tables


def author_habit_clusters(
    spark: SparkSession,
    source: str,
    config: ReportConfig = PINNED_RUN,
    num_clusters: int = 4,
    min_notes: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Cluster authors with k-means to help target staff training and reminders.

    The features are the fractions of an author's codable notes that were finalized late, are free
    text, and were written at night (before 07:00 or from 19:00). Authors with fewer than
    `min_notes` notes are excluded because their rates are too noisy.
    """
    tables = read_tables(spark, source, "notes", "note_history")
    feature_conditions = {
        "late_share": is_late(),
        "free_text_share": F.col("entry_type") == FREE_TEXT_ENTRY,
        "night_share": ~F.hour("authored_at").between(7, 18),
    }
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in feature_conditions.items()
    ]
    authors = materialize(
        filter_not_null(
            notes_with_final_time(tables, config), "author_id", "authored_at"
        )
        .groupBy("author_id")
        .agg(F.count("*").alias("notes"), *shares)
        .filter(F.col("notes") >= min_notes)
        .drop("notes")
    )
    if authors.isEmpty():
        return authors.withColumn("cluster_no", F.lit(0))

    features_df = authors.withColumn(
        "features", array_to_vector(F.array(*feature_conditions))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3, solver="row").fit(
        features_df
    )
    return model.transform(features_df).select(
        *authors.columns, F.col("prediction").alias("cluster_no")
    )
