"""Predict a note's service and co-signer so it can be routed to the right people sooner."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.codes import is_true
from chartcue.functions.text import normalize_text_or_null
from chartcue.functions.times import run_clock
from chartcue.models.decision_list import predict_by_best_rule
from chartcue.operators.filters import filter_not_null
from chartcue.plans.observations import SERVICE_TABLES, with_service
from chartcue.plans.scope import codable_notes
from chartcue.plans.signing import get_cosignatures, resident_notes
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import read_tables

# Features that are available as soon as a note is written.
NOTE_FEATURE_GROUPS = (
    ("author_id", "visit_id"),
    ("author_id", "template_id"),
    ("author_id",),
    ("visit_id",),
    ("template_id",),
)


def _predict(notes: DataFrame, label: Column, is_training_row: Column) -> DataFrame:
    """Return `note_id`, the `known` label and `prediction` for notes outside the training set."""
    labelled = materialize(
        notes.select(
            "note_id",
            "author_id",
            "visit_id",
            "template_id",
            label.alias("known"),
            is_true(is_training_row).alias("is_example"),
        )
    )
    train_df = labelled.filter("is_example")
    inference_df = labelled.filter(~F.col("is_example"))
    predictions = predict_by_best_rule(
        train_df, inference_df, "note_id", "known", NOTE_FEATURE_GROUPS
    )
    return predictions.select("note_id", "known", "prediction")


def missing_service_prediction(
    spark: SparkSession,
    source: str,
    config: ReportConfig = PINNED_RUN,
    learn_before: datetime | None = None,
) -> DataFrame:
    """Predict the service for codable notes from their author, visit and template.

    Trains on notes that have a service and were written before `learn_before`, then predicts all
    others. Newer notes with a `known_service` can be used to measure accuracy. The training cutoff
    defaults to two weeks before the report date.
    """
    learn_before = learn_before or config.weeks_before_report(2)
    tables = read_tables(spark, source, *SERVICE_TABLES)
    notes = with_service(codable_notes(tables, config), tables, config)
    service = normalize_text_or_null("service")
    is_training_row = service.isNotNull() & (
        F.col("authored_at") < run_clock(learn_before)
    )
    predictions = _predict(notes, service, is_training_row)
    return predictions.toDF("note_id", "known_service", "predicted_service")


def cosigner_prediction(
    spark: SparkSession,
    source: str,
    config: ReportConfig = PINNED_RUN,
    learn_before: datetime | None = None,
) -> DataFrame:
    """Predict which attending will co-sign each resident's note written since `learn_before`.

    Until a note is co-signed, the report can only name the resident. `actual_attending_id` is the
    first attending who signed in full, if any, and is not used for the prediction. The training
    cutoff defaults to two weeks before the report date.
    """
    learn_before = learn_before or config.weeks_before_report(2)
    tables = read_tables(spark, source, "providers", "notes", "note_history")
    notes = filter_not_null(resident_notes(tables, config), "authored_at")
    notes = notes.join(get_cosignatures(tables, config), "note_id", "left")
    is_training_row = F.col("authored_at") < run_clock(learn_before)
    predictions = _predict(notes, F.col("attending_id"), is_training_row)
    return predictions.toDF("note_id", "actual_attending_id", "predicted_attending_id")
