"""Tests for the toxicity classifier. All insults are synthetic test data."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartcue.llm.queries import toxicity_scores
from chartcue.llm.toxicity.classifier import fit_toxicity, score_toxicity
from chartcue.llm.toxicity.features import present_features
from chartcue.llm.toxicity.ftrl import FtrlProximal
from tests.llm.corpora import random_text, collect_and_check_extras

LABELS = "doc_id long, toxic int"


def test_recall_and_precision_on_held_out_documents(spark, large):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{large}/labels.parquet").to_pylist()
    }
    scored_rows = toxicity_scores(spark, large).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    pairs = [
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    ]
    tp, fn, fp = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.85 and tp / (tp + fp) > 0.9


def test_held_out_labels_do_not_affect_scores(spark, small, tmp_path):
    rows = pq.read_table(f"{small}/labels.parquet").to_pylist()
    for row in rows:
        row["toxic"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small}/documents.parquet"), tmp_path / "documents.parquet"
    )
    flipped, original = (
        toxicity_scores(spark, str(path)).collect() for path in (tmp_path, small)
    )
    assert flipped == original


def test_learns_skip_gram_and_scores_edge_case_rows(spark, corpus):
    """Both classes share a vocabulary and differ only in word order."""

    def make_text(n):
        phrase = f"you w{n} grump" if n % 2 else f"grump w{n} you"
        return f"{random_text(n, 6)} {phrase} {random_text(-n, 6)}"

    rows = [(n, make_text(n)) for n in range(200)] + [
        (1, make_text(1)),
        (None, make_text(1)),
        (200, None),
    ]
    labels = [(n, n % 2) for n in range(201)] + [(1, 0), (2, None), (None, 1), (999, 1)]
    model = fit_toxicity(
        corpus(rows), spark.createDataFrame(labels, LABELS), sample_rows=150
    )
    assert len(model.features) < 50

    long_text = random_text(0, 50_000)
    cases = [
        (1, "YOU, new GRUMP!"),
        (None, f"{long_text} you old grump"),
        (3, "grump and you"),
        (3, long_text),
    ]
    scored_df = score_toxicity(corpus([*cases, (5, None), (6, "")]), model)
    scores = [score for (score,) in collect_and_check_extras(scored_df, "score")]
    assert [score > 0.5 for score in scores] == [True, True, False, False, False, False]
    assert 0 < scores[-1] == scores[-2] < 0.3


def test_empty_corpus_and_labels(spark, corpus):
    model = fit_toxicity(corpus([]), spark.createDataFrame([], LABELS))
    assert score_toxicity(corpus([]), model).collect() == []
    assert score_toxicity(corpus([(1, "a")]), model).first().score == pytest.approx(
        0.05, abs=0.01
    )


def test_features_do_not_cross_document_boundaries():
    row_indices, batched = present_features(pa.array(["one two three", None, "four"]))
    unbatched = [
        present_features(pa.array([text]))[1] for text in ("one two three", "four")
    ]
    assert np.bincount(row_indices).tolist() == [3 + 3 + 2 + 1, 0, 2]
    assert np.array_equal(batched, np.concatenate(unbatched))


def test_ftrl_matches_published_update_rule():
    rng, (alpha, beta, l1, l2) = np.random.default_rng(0), (0.5, 1.0, 2.0, 0.1)
    learner = FtrlProximal(12, alpha, beta, l1, l2)
    z = [0.0] * 12
    n = [0.0] * 12

    def weight(i):
        soft_thresholded = math.copysign(max(abs(z[i]) - l1, 0), z[i])
        return -soft_thresholded / ((beta + math.sqrt(n[i])) / alpha + l2)

    for _ in range(300):
        features = rng.choice(12, 4, replace=False)
        label = int(0 in features)
        learner.learn(features, label)
        gradient = 1 / (1 + math.exp(-sum(map(weight, features)))) - label
        for i in features:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / alpha * weight(i)
            n[i] += gradient**2
    expected = {i: weight(i) for i in range(12) if weight(i)}
    assert dict(zip(*learner.weights(np.arange(12)))) == pytest.approx(
        expected, rel=1e-3
    )
