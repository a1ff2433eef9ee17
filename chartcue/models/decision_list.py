"""Decision list classifier that predicts high-cardinality labels from categorical features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcue.operators.filters import filter_not_null
from chartcue.operators.joins import join_skew_aware

# Pseudocount added to each rule's total so a single example cannot outrank a well-supported rule.
_CONFIDENCE_SMOOTHING = 2


def _explode_features(
    df: DataFrame, passthrough_col: str, feature_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode rows into `passthrough_col`, group index and values, skipping groups with nulls."""
    values = F.array(
        [
            F.array([F.col(name).cast("long") for name in group])
            for group in feature_groups
        ]
    )
    exploded = df.select(
        passthrough_col, F.posexplode(values).alias("clue_no", "values")
    )
    return exploded.filter(~F.exists("values", F.isnull))


def _most_frequent_label(label_col: str) -> Column:
    return F.min_by(label_col, F.struct(-F.col("count"), label_col))


def predict_by_best_rule(
    train_df: DataFrame,
    inference_df: DataFrame,
    key_col: str,
    label_col: str,
    feature_groups: Sequence[Sequence[str]],
) -> DataFrame:
    """Add a `prediction` to each row of `inference_df` using the highest-confidence matching rule.

    Each distinct value of a feature group defines a decision list rule that predicts its most
    frequent label. A rule's confidence is its smoothed training accuracy. Rows with no matching
    rule fall back to the most frequent label overall, which is null only if there are no labelled
    training rows. The model is a table of counts, so it scales with the number of providers and
    visits and never has to fit in memory.

    Args:
        key_col: Unique key column of `inference_df`.
        label_col: Label column of `train_df`. Rows with a null label are ignored.
        feature_groups: Groups of integer columns present in both inputs. Earlier groups win ties.
    """
    train_df = filter_not_null(train_df, label_col)
    rules = (
        _explode_features(train_df, label_col, feature_groups)
        .groupBy("clue_no", "values", label_col)
        .count()
        .groupBy("clue_no", "values")
        .agg(
            _most_frequent_label(label_col).alias("prediction"),
            (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias(
                "reliability"
            ),
        )
    )
    best_prediction = F.max_by("prediction", F.struct("reliability", -F.col("clue_no")))
    rule_predictions = (
        join_skew_aware(
            _explode_features(inference_df, key_col, feature_groups),
            rules,
            ["clue_no", "values"],
        )
        .groupBy(key_col)
        .agg(best_prediction.alias("prediction"))
    )
    fallback = (
        train_df.groupBy(label_col)
        .count()
        .select(_most_frequent_label(label_col))
        .scalar()
    )
    predictions = inference_df.join(rule_predictions, key_col, "left")
    return predictions.withColumn("prediction", F.coalesce("prediction", fallback))
