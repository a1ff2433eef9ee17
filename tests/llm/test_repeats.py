"""Tests for repeated passage removal against a brute-force reference. All texts are synthetic."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartcue.llm.queries import repeated_word_removal
from chartcue.llm.repeats import loser_tree
from chartcue.llm.repeats.alphabets import WordSymbols
from chartcue.llm.repeats.anchors import find_candidate_suffixes, find_anchors
from chartcue.llm.repeats.suffix_array import remove_repeated_bytes
from chartcue.llm.repeats.suffix_tree import (
    assign_subtrees,
    build_subtree,
    remove_repeated_words,
)
from chartcue.specs import load_sql_spec
from tests.llm.brute_force import strip_repeated_bytes, strip_repeated_words
from tests.llm.corpora import assert_matches_sql, random_text, collect_and_check_extras
from tests.support.compare import assert_same_rows

BYTE_COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes")
WORD_COLUMNS = ("doc_id", "n_words", "n_removed", "removed_spans", "kept_text")


def make_edge_case_rows():
    """Build overlapping excerpts of varied length, a hot passage, periodic text, and edge cases."""
    rng = random.Random(1)
    shared_text = random_text(1, 150)
    hot_passage = random_text(2, 20)

    def sample_excerpt():
        start = rng.randrange(len(shared_text))
        return shared_text[start : start + rng.choice([48, 49, 50, 51, 75, 120, 200])]

    rows = [
        (3 * n - 40, " ".join([sample_excerpt(), random_text(n, 3), sample_excerpt()]))
        for n in range(60)
    ]
    rows += [
        (200 + n, f"{random_text(n, n % 4)} {hot_passage}\n{random_text(-n, n % 3)}")
        for n in range(40)
    ]
    rows += [(300 + n, " ".join(rng.choices("a\0", [9, 1], k=60))) for n in range(8)]
    long_text = random_text(3, 9000)
    return rows + [
        (400, long_text),
        (401, long_text[30_000:40_000].replace(" ", "\t \n", 5)),
        (402, None),
        (403, ""),
        (404, random_text(4, 30) * 2),
        (404, random_text(4, 30) * 2),
        (404, hot_passage),
        (None, shared_text),
        (None, random_text(5, 30)),
        (405, random_text(5, 30)),
        (-(2**63), hot_passage[:60]),
        (2**63 - 1, hot_passage),
    ]


def as_tuples(df, columns):
    return [
        (*row[:3], list(map(tuple, row[3])), row[4])
        for row in collect_and_check_extras(df, *columns)
    ]


@pytest.mark.parametrize(
    "group_size", [200_000, 300], ids=["no hot anchors", "hot anchors"]
)
def test_repeated_byte_removal_matches_brute_force(corpus, group_size):
    rows = make_edge_case_rows()
    actual_df = remove_repeated_bytes(corpus(rows), group_size=group_size)
    assert_same_rows(as_tuples(actual_df, BYTE_COLUMNS), strip_repeated_bytes(rows, 50))


@pytest.mark.parametrize(("length", "group_size"), [(13, 300), (6, 4)])
def test_repeated_word_removal_matches_brute_force(corpus, length, group_size):
    rows = make_edge_case_rows()
    actual_df = remove_repeated_words(corpus(rows), length, group_size)
    assert_same_rows(
        as_tuples(actual_df, WORD_COLUMNS), strip_repeated_words(rows, length)
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_corpus(corpus, remove):
    assert remove(corpus([])).collect() == []


def test_word_query_matches_sql_spec(spark, small):
    assert_matches_sql(
        repeated_word_removal(spark, small),
        small,
        load_sql_spec("repeated_word_removal"),
    )


def test_hot_passage_does_not_skew_subtrees(corpus):
    docs_df = corpus(
        (n, f"{random_text(n, 2)} {random_text(-1, 15)} {random_text(n, 4)}")
        for n in range(1500)
    )
    subtrees_df = assign_subtrees(
        find_candidate_suffixes(docs_df, WordSymbols, 13, 100), 13, 100
    )
    sizes = [size for _, size in subtrees_df.groupBy("subtree").count().collect()]
    assert sum(sizes) > 3 * 1500 and max(sizes) < 150


def test_every_window_within_a_text_has_exactly_one_anchor():
    values = np.random.default_rng(0).integers(0, 3, 100_000, np.uint8)
    offsets = np.array([0, 0, 49, 99, 150, 32_790, 100_000])
    windows = [
        (row, start)
        for anchors in find_anchors(values, offsets, 50)
        for row, first, stop in zip(anchors.rows, anchors.firsts, anchors.stops)
        for start in range(first, stop - 49)
    ]
    assert windows == [
        (row, start)
        for row in range(6)
        for start in range(offsets[row], offsets[row + 1] - 49)
    ]


def compute_lcps(strings):
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def front_coding_round_trip(run):
    suffixes = b"".join(string[lcp:] for string, lcp in zip(run, compute_lcps(run)))
    return loser_tree.decode_front_coded(compute_lcps(run), map(len, run), suffixes)


sorted_runs = st.lists(st.text("ab\0", max_size=5).map(str.encode), min_size=1).map(
    sorted
)


@settings(deadline=None, database=None)
@given(st.lists(sorted_runs, min_size=1))
def test_loser_tree_merges_runs_and_computes_lcps(runs):
    run_indices, lcps = loser_tree.merge_runs(
        [front_coding_round_trip(run) for run in runs]
    )
    iterators = [iter(run) for run in runs]
    merged = [next(iterators[run_idx]) for run_idx in run_indices]
    assert merged == sorted(sum(runs, [])) and lcps == compute_lcps(merged)


def test_loser_tree_comparisons_skip_known_common_prefix(monkeypatch):
    starts, compare = [], loser_tree._compare_from
    monkeypatch.setattr(
        loser_tree, "_compare_from", lambda *a: starts.append(a[0]) or compare(*a)
    )
    runs = [
        [b"p" * 40 + b"%03d" % n for n in range(first, 400, 4)] for first in range(4)
    ]
    loser_tree.merge_runs([front_coding_round_trip(run) for run in runs])
    assert starts[:3] == [0, 0, 0] and min(starts[3:]) >= 40


def test_subtree_branches_where_suffixes_diverge():
    suffixes = [b"a b c d", b"a b c e", b"a b", b"a b f g", b"a b f g"]
    root = build_subtree(
        [(text.split(), n, 0, 0, b"") for n, text in enumerate(suffixes)]
    )
    children = [
        (node.depth, [leaf[1] for leaf in node.leaves]) for node in root.children
    ]
    assert root.depth == 2 and children == [(3, [0, 1]), (4, [3, 4])]
