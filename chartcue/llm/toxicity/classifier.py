"""Train the toxicity classifier on a bounded sample of labelled documents and score a corpus."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcue.llm.blocks import iter_slices
from chartcue.llm.runtime import (
    Batches,
    doc_id,
    temp_column_name,
    map_batches,
    materialize,
    text_or_empty,
    with_computed_columns,
)
from chartcue.llm.toxicity.features import FEATURES, present_features
from chartcue.llm.toxicity.ftrl import FtrlProximal

_INTERCEPT_INDEX = FEATURES
# Corresponds to a prior toxicity rate of about 5%.
_PRIOR_LOGIT = -3.0
# An example keeps driving updates until it is classified correctly by this margin. Otherwise the
# first few toxic words in a long text would saturate the prediction and the rest would get no weight.
_MARGIN = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model storing only nonzero weights: at most `FEATURES`, typically a few thousand."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def score_batches(self, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """Yield arrays of toxicity probabilities, one value per text."""
        dense_weights = np.zeros(FEATURES, np.float32)
        dense_weights[self.features] = self.weights
        nonzero_mask = dense_weights != 0
        for texts in batches:
            for chunk in (texts[row_slice] for row_slice in iter_slices(texts)):
                row_indices, features = present_features(chunk, nonzero_mask)
                logits = self.intercept + np.bincount(
                    row_indices, dense_weights[features], len(chunk)
                )
                yield np.exp(-np.logaddexp(0, -logits))


def _sample_class(
    labelled: DataFrame, label: int, max_rows: int, byte_budget: int
) -> list[tuple]:
    """Deterministically sample `(key, label)` pairs from a class within the row and byte limits."""
    candidates = labelled.filter(F.col("label") == label).orderBy("key").limit(max_rows)
    samples = []
    for key, text_bytes in candidates.select("key", "text_bytes").collect():
        if text_bytes <= byte_budget:
            samples.append((key, label))
            byte_budget -= text_bytes
    return samples


def _extract_features(batches: Iterator[pa.Array]) -> Iterator[dict]:
    for texts in batches:
        for chunk in (texts[row_slice] for row_slice in iter_slices(texts)):
            row_indices, features = present_features(chunk)
            offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            yield {
                "features": pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            }


def _build_training_examples(texts: DataFrame, samples: list[tuple]) -> DataFrame:
    """Return `features` and `label` for each sampled document, in one partition sorted by key."""
    keys, labels = np.array(samples, np.int64).reshape(-1, 2).T.copy()
    sample_labels = texts.sparkSession.createDataFrame(
        pa.table({"key": keys, "label": labels})
    )
    sample_texts = texts.join(F.broadcast(sample_labels), "key").dropDuplicates(["key"])
    examples = with_computed_columns(
        sample_texts, _extract_features, "features array<int>", "text"
    ).drop("text")
    return examples.repartition(1).sortWithinPartitions("key")


def _train_weights(offset: float, epochs: int, l1: float, batches: Batches) -> Batches:
    """Train and yield the nonzero weights. Updates are sequential, so this runs in one task."""
    examples = [
        (np.append(features.values.to_numpy(), np.int32(_INTERCEPT_INDEX)), is_toxic)
        for batch in batches
        for features, is_toxic in zip(batch["features"], batch["label"].to_pylist())
    ]
    optimizer = FtrlProximal(FEATURES + 1, alpha=1.0, beta=1.0, l1=l1 * epochs, l2=0.0)
    for _ in range(epochs):
        for features, is_toxic in examples:
            margin_offset = -_MARGIN if is_toxic else _MARGIN
            optimizer.learn(features.astype(np.intp), is_toxic, offset + margin_offset)
    features, weights = optimizer.weights(np.arange(FEATURES + 1, dtype=np.int32))
    yield pa.record_batch({"feature": features, "weight": weights})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    sample_bytes: int = 64 << 20,
    epochs: int = 4,
    l1: float = 2.5,
) -> ToxicityModel:
    """Fit a toxicity model on labelled documents. The result is independent of partitioning.

    Labels with a null or unknown id, or a null value, are ignored. Documents with conflicting
    labels are treated as toxic, and duplicates count once. Without labels, every text scores
    about 0.05.

    Args:
        labels: DataFrame with `doc_id` and `toxic` columns, where 0 marks a clean document.
        sample_rows: Maximum number of training documents, split evenly between the classes.
        sample_bytes: Maximum bytes of training text, split evenly between the classes.
        l1: L1 regularization strength per epoch.
    """
    texts = docs.select(doc_id(), text_or_empty()).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    label = F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("label")
    doc_labels = labels.groupBy(doc_id()).agg(label).filter(F.isnotnull("label"))
    doc_sizes = texts.select(
        "doc_id", "key", F.octet_length("text").alias("text_bytes")
    )
    labelled = materialize(doc_sizes.join(doc_labels, "doc_id").distinct())
    class_counts = dict(labelled.groupBy("label").count().collect())
    samples = [
        _sample_class(labelled, c, sample_rows // 2, sample_bytes // 2) for c in (0, 1)
    ]

    # Correct for the log-odds shift caused by sampling the classes at different rates.
    clean_rate, toxic_rate = (
        (len(samples[c]) + 1) / (class_counts.get(c, 0) + 1) for c in (0, 1)
    )
    offset = _PRIOR_LOGIT + math.log(toxic_rate / clean_rate)
    examples = _build_training_examples(texts, samples[0] + samples[1])
    train = partial(_train_weights, offset, epochs, l1)
    weight_table = map_batches(examples, train, "feature int, weight float").toArrow()
    features, weights = (column.to_numpy() for column in weight_table)
    is_text_feature = features != _INTERCEPT_INDEX
    intercept = _PRIOR_LOGIT + float(weights[~is_text_feature].sum())
    return ToxicityModel(intercept, features[is_text_feature], weights[is_text_feature])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability, from 0 to 1, that the full `text` is toxic.

    Only the text is used, so document ids may be null or duplicated. Text that is null or has no
    words gets the model's base rate. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.Array]) -> Iterator[dict]:
        return (
            {output_col: scores}
            for scores in broadcast_model.value.score_batches(batches)
        )

    return with_computed_columns(
        docs, score_partition, f"`{output_col}` double", text_or_empty()
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows that score below `threshold`, preserving the input schema."""
    score_col = temp_column_name("score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
