"""Estimate the risk that a new note will not be finalized within 24 hours."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.config import PINNED_RUN, ReportConfig
from chartcue.functions.codes import is_true
from chartcue.functions.text import normalize_text
from chartcue.functions.times import run_clock, shift_time
from chartcue.operators.joins import join_left_lookup, join_skew_aware
from chartcue.plans.signing import notes_with_final_time
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import read_tables

SIGNING_DEADLINE = timedelta(hours=24)

# Ordered from coarse to fine, so each group fits only the residuals of the previous groups.
_FEATURE_GROUPS = (("occupation", "weekday"), ("template_id",), ("author_id",))
# Ridge (L2) penalty on each effect, equivalent to a prior of about eight notes.
_REGULARIZATION_STRENGTH = 2.0


def is_late() -> Column:
    """Return whether a note was not finalized by the deadline. Requires a `final_at` column."""
    return ~is_true(F.col("final_at") <= shift_time("authored_at", SIGNING_DEADLINE))


def late_signature_risk(
    spark: SparkSession,
    source: str,
    config: ReportConfig = PINNED_RUN,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Predict the probability that each codable note written in `[start, end)` misses the deadline.

    The model is trained on notes whose deadline passed before `start`. It sums log-odds effects for
    the author's occupation and weekday, the template, and the author. Each set of effects is fitted
    with one regularized Newton step, which is a simple aggregation, so millions of authors cost no
    more than a join. Unseen values have no effect. `is_late` is the actual outcome and is not used
    to compute the returned risk. The period defaults to the four weeks before the report date.
    """
    end = end or config.weeks_before_report(0)
    start = start or end - timedelta(weeks=4)
    tables = read_tables(spark, source, "providers", "notes", "note_history")
    authors = tables["providers"].select(
        "provider_id", normalize_text("occupation").alias("occupation")
    )
    notes = notes_with_final_time(tables, config).filter(
        F.col("authored_at") < run_clock(end)
    )
    notes = materialize(
        join_skew_aware(notes, authors, {"author_id": "provider_id"}, "left").select(
            "note_id",
            "authored_at",
            "author_id",
            "template_id",
            "occupation",
            F.weekday("authored_at").alias("weekday"),
            is_late().alias("is_late"),
        )
    )
    is_training_row = F.col("authored_at") < run_clock(start - SIGNING_DEADLINE)
    late_count, total_count = (
        notes.filter(is_training_row)
        .select(F.count_if("is_late"), F.count("*"))
        .first()
    )
    scored = notes.withColumn(
        "log_odds", F.lit(math.log((late_count + 1) / (total_count - late_count + 1)))
    )

    risk = 1 / (1 + F.exp(-F.col("log_odds")))
    newton_step = F.sum(F.col("is_late").cast("double") - risk) / (
        F.sum(risk * (1 - risk)) + _REGULARIZATION_STRENGTH
    )
    for feature_group in _FEATURE_GROUPS:
        effects = materialize(
            scored.filter(is_training_row)
            .groupBy(*feature_group)
            .agg(newton_step.alias("effect"))
        )
        scored = (
            join_left_lookup(scored, effects, feature_group)
            .withColumn("log_odds", F.col("log_odds") + F.zeroifnull("effect"))
            .drop("effect")
        )
    inference_df = scored.filter(F.col("authored_at") >= run_clock(start))
    return inference_df.select("note_id", "is_late", risk.alias("risk"))
