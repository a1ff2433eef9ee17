"""Tests for near-duplicate clustering against an all-pairs reference. All texts are synthetic."""

import random
from fractions import Fraction

import numpy as np
import pytest

from chartcue.llm.blocks import mix64
from chartcue.llm.near_dedup.circulant import (
    CirculantMinHash,
    compute_num_bands,
    permutation,
)
from chartcue.llm.near_dedup.components import find_connected_components
from chartcue.llm.near_dedup.groups import mark_near_duplicates
from chartcue.llm.near_dedup.verify import SimilarityCriterion
from tests.llm.brute_force import label_near_duplicates
from tests.llm.corpora import random_text, collect_and_check_extras
from tests.support.compare import assert_same_rows
from tests.support.work import measured_work

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_rows():
    """Build variants around the threshold, a chain, pairs sharing boilerplate, and edge cases."""
    base = random_text(1, 80)
    boilerplate = random_text(2, 60)
    words = [f"w{n}" for n in range(200)]
    rows = [(100 - n, apply_random_edits(base, n % 5, n)) for n in range(40)]
    rows += [(200 + n * 7 % 20, " ".join(words[4 * n : 4 * n + 60])) for n in range(20)]
    rows += [
        (300 + n, f"{boilerplate} {random_text(100 + n // 2, 14)} end{n}")
        for n in range(30)
    ]
    long_text = random_text(3, 20_000)
    return rows + [
        (400, " ".join(f"t{n}" for n in range(22))),
        (401, " ".join(f"t{n}" for n in range(19))),
        (402, " ".join(f"t{n}" for n in range(4, 22))),
        (410, long_text),
        (411, apply_random_edits(long_text, 100, 0)),
        (420, "Two  Words"),
        (421, "two\nwords"),
        (422, "Ärger"),
        (423, "ärger"),
        (430, None),
        (431, ""),
        (432, ""),
        (433, " \n"),
        (440, "repeated row"),
        (440, "repeated row"),
        (440, base),
        (None, base),
        (None, "no id"),
    ]


@pytest.mark.parametrize(
    ("size", "threshold", "block_weight"), [(3, 0.85, 100_000), (5, 0.8, 900)]
)
def test_components_match_brute_force(corpus, size, threshold, block_weight):
    rows = make_edge_case_rows()
    marked_df = mark_near_duplicates(
        corpus(rows), shingle_words=size, threshold=threshold, block_weight=block_weight
    )
    assert_same_rows(
        collect_and_check_extras(marked_df, *RESULT_COLUMNS),
        label_near_duplicates(rows, size, threshold),
    )


def test_large_cluster_avoids_quadratic_shuffle(spark, corpus):
    base = random_text(1, 120)
    with measured_work(spark) as metrics:
        marked_df = mark_near_duplicates(
            corpus((n, f"{base} {n}") for n in range(1500))
        )
        assert {row.component_id for row in marked_df.collect()} == {0}
    assert metrics.shuffled < 1500 * 1499 / 2 / 10


def test_shared_boilerplate_avoids_quadratic_shuffle(spark, corpus):
    boilerplate = random_text(-1, 100)
    rows = [(n, f"{boilerplate} {random_text(n // 2, 25)} end{n}") for n in range(1000)]
    with measured_work(spark) as metrics:
        marked_rows = mark_near_duplicates(corpus(rows), block_weight=3000).collect()
    assert all(row.component_id == row.doc_id // 2 * 2 for row in marked_rows)
    # Tiling just the 35 skewed buckets would shuffle over 300,000 rows, each carrying a text.
    assert metrics.shuffled < 250_000


def test_connected_components_span_edge_groups(spark):
    three_chains_df = spark.range(120).selectExpr("id AS a", "id + 3 AS b")
    actual = find_connected_components(three_chains_df, links_per_group=50).collect()
    assert sorted(row.node for row in actual) == list(range(123))
    assert len({row.component for row in actual}) == 3
    assert all(row.component % 3 == row.node % 3 for row in actual)


def test_empty_corpus(corpus):
    assert mark_near_duplicates(corpus([])).collect() == []


def test_signature_matches_circulant_minhash_definition():
    hashes, (initial_perm, shift_perm) = mix64(np.arange(1300, dtype=np.uint64)), map(
        permutation, (1, 2)
    )
    assert np.array_equal(np.sort(shift_perm), np.arange(len(shift_perm)))
    elements = initial_perm[hashes >> 44]
    expected = [
        shift_perm[(elements + shift) % len(shift_perm)].min() for shift in range(2000)
    ]
    assert CirculantMinHash(2000).signature(hashes).tolist() == expected


def test_signatures_estimate_jaccard_similarity():
    hashes = mix64(np.arange(1000, dtype=np.uint64))
    hasher = CirculantMinHash(2000)
    similarity = np.mean(
        hasher.signature(hashes[:800]) == hasher.signature(hashes[200:])
    )
    assert similarity == pytest.approx(0.6, abs=0.04)
    assert (1 - 0.85**5) ** compute_num_bands(0.85, 5, 1e-6) <= 1e-6


def test_tile_emits_only_spanning_forest_edges():
    texts = [f"{random_text(n % 2, 50)} {n}".encode() for n in range(40)]
    edges = list(SimilarityCriterion(5, Fraction(4, 5)).connect(list(range(40)), texts))
    assert len(edges) == 38 and all(a % 2 == b % 2 for a, b in edges)
