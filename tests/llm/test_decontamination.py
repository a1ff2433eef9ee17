"""Tests for benchmark decontamination. All benchmark items and texts are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartcue.llm.decontamination.leaks import drop_contaminated, mark_contaminated
from chartcue.llm.decontamination.matcher import (
    ItemMatcher,
    weighted_shingles,
    weighted_similarity,
    window_size,
)
from chartcue.llm.decontamination.simhash import (
    MAX_WEIGHT,
    MAX_WINDOW,
    HammingIndex,
    SlidingSimHash,
)
from chartcue.llm.queries import benchmark_contamination
from tests.llm.corpora import random_text, collect_and_check_extras
from tests.support.compare import assert_same_rows

ITEMS = "item_id long, text string"


@pytest.mark.parametrize("size", [1, 2, 37, MAX_WINDOW])
def test_sliding_simhash_matches_per_window_simhash(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, size + 50, np.uint64) | 1
    weights = rng.integers(MAX_WEIGHT - 1, MAX_WEIGHT + 1, len(hashes))
    votes = np.where(
        hashes >> np.arange(64, dtype=np.uint64)[:, None] & 1, weights, -weights
    )
    expected = [
        sum(
            1 << int(bit)
            for bit in np.flatnonzero(votes[:, i : i + size].sum(axis=1) > 0)
        )
        for i in range(51)
    ]
    assert SlidingSimHash(hashes, weights).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.repeat(rng.integers(0, 2**64, 50, np.uint64), 2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 13, replace=False))
        for n in range(3000)
    ]
    queries = np.resize(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


def test_window_size_is_close_to_item_length():
    assert all(
        0.8 * n_words < window_size(n_words) <= n_words for n_words in range(1, 3000, 7)
    )


def test_edited_items_have_high_recall_against_brute_force():
    items = [random_text(n, 30 + n % 50) for n in range(100)]
    texts = []
    for n, item in enumerate(items):
        words = item.split()
        words[n % len(words)] = "altered"
        texts.append(
            f"{random_text(-n, n % 9)} {' '.join(words)} {random_text(1000 + n, n % 5)}"
        )

    def max_similarity(item, text):
        target = item.encode().split()
        words = text.encode().split()
        windows = (
            words[i : i + len(target)] for i in range(len(words) - len(target) + 1)
        )
        return max(
            weighted_similarity(*(weighted_shingles(seq, 5) for seq in (target, w)))
            for w in windows
        )

    expected = {n for n in range(100) if max_similarity(items[n], texts[n]) >= 0.8}
    leaks = list(ItemMatcher(pa.array(items), 7, 5, 0.8).leaks(pa.array(texts)))
    assert all(leak.text == leak.item and leak.text in expected for leak in leaks)
    assert len(leaks) >= 0.95 * len(expected) > 70


def brute_force_max_similarity(item, text, shingle_words):
    """Return the maximum similarity over all item-length windows, clipped to the text bounds."""
    target = item.encode().split()
    words = text.encode().split()
    size = min(shingle_words, len(target))
    shingles = weighted_shingles(target, size)
    windows = (
        words[max(i, 0) : i + len(target)] for i in range(1 - len(target), len(words))
    )
    return max(
        weighted_similarity(shingles, weighted_shingles(w, size)) for w in windows
    )


def assert_matches_brute_force(items, texts, shingle_words, threshold):
    expected = {
        (text_idx, item_idx): similarity
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (similarity := brute_force_max_similarity(item, text, shingle_words))
        >= threshold
    }
    leaks = ItemMatcher(pa.array(items), 7, shingle_words, threshold).leaks(
        pa.array(texts)
    )
    assert sorted((leak[:2], leak.similarity) for leak in leaks) == sorted(
        expected.items()
    )
    return list(expected.values())


@pytest.mark.parametrize("length", [27, 33, 41, 51, 63, 120])
def test_detects_trimmed_and_edited_quotes_down_to_threshold(length):
    rng = np.random.default_rng(length)
    item, texts = random_text(length, length), []
    # Deliberately corrupt the synthetic quotes: trim them, then replace, insert or delete words.
    for n in range(120):
        trim_start, trim_end = rng.integers(0, length // 7 + 1, 2)
        words = item.split()[trim_start : length - trim_end]
        for i in rng.integers(0, len(words), n % 4):
            words[i : i + rng.integers(2)] = ["altered"] * rng.integers(2)
        texts.append(
            " ".join(
                [
                    random_text(1000 + n, n % 3 * 20),
                    *words,
                    random_text(2000 + n, n % 5 * 9),
                ]
            )
        )
    similarities = assert_matches_brute_force([item], texts, 5, 0.8)
    assert min(similarities) < 0.82 and 30 < len(similarities) < len(texts)


@pytest.mark.parametrize(
    "shingle_words, threshold", [(1, 0.9), (2, 0.8), (3, 0.5), (5, 0.8), (9, 1)]
)
def test_repetitive_and_short_texts_match_brute_force(shingle_words, threshold):
    rng = np.random.default_rng(shingle_words)
    items, texts = (
        [
            " ".join(rng.choice(["a", "of", "lengthiest"], n))
            for n in range(1, length_limit)
        ]
        for length_limit in (16, 50)
    )
    assert assert_matches_brute_force(items, texts, shingle_words, threshold)


def test_marks_and_drops_long_documents_with_trimmed_quotes(spark, corpus):
    items = [(n, random_text(n, 51)) for n in range(12)]
    quotes = [" ".join(text.split()[3:48]) for _, text in items]
    rows = [
        (n, f"{random_text(100, 8170)} {quote} {random_text(101, 40)}")
        for n, quote in enumerate(quotes)
    ]
    docs_df = corpus([*rows, (99, " ".join(quotes[0].split()[:25]))])
    benchmark_df = spark.createDataFrame(items, ITEMS)
    actual = collect_and_check_extras(
        mark_contaminated(docs_df, benchmark_df), "doc_id", "item_id"
    )
    assert_same_rows(actual, [*((n, n) for n in range(12)), (99, None)])
    assert [
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ] == [99]


def test_edge_case_documents_and_items_across_multiple_blocks(spark, corpus):
    first = random_text(1, 28)
    second = random_text(2, 60)
    short = "Is it so?"
    items = [
        (1, first),
        (9, first),
        (2, second),
        (None, short),
        (4, None),
        (5, "?!"),
        (2, second),
    ]
    halves = first.split()[:14], first.split()[14:]
    # Each case is an input row with its expected n_items, best-match item_id and contaminated flag.
    cases = [
        ((1, f"{random_text(3, 8180)} {first} {random_text(4, 30_000)}"), 2, 1, True),
        ((2, f"«{second.upper().replace(' ', ',  ')}» {first}"), 3, 1, True),
        ((3, second.rsplit(" ", 3)[0]), 1, 2, True),
        ((4, " ".join(halves[0])), 0, None, False),
        ((5, " ".join(halves[1])), 0, None, False),
        ((6, " ".join(reversed(second.split()))), 0, None, False),
        ((7, "well, is it so"), 0, None, True),
        ((8, None), 0, None, False),
        ((9, ""), 0, None, False),
        ((10, second), 1, 2, True),
        ((10, second), 1, 2, True),
        ((10, "clean"), 0, None, False),
        ((None, second), 1, 2, True),
        ((None, "clean"), 0, None, False),
    ]
    docs_df = corpus(case[0] for case in cases)
    benchmark_df = spark.createDataFrame(items, ITEMS)
    marked_df = mark_contaminated(docs_df, benchmark_df, block_characters=700)
    actual = collect_and_check_extras(
        marked_df, "doc_id", "n_items", "item_id", "contaminated"
    )
    assert_same_rows(actual, [(row[0], *expected) for row, *expected in cases])
    clean_rows = collect_and_check_extras(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "text"
    )
    assert_same_rows(clean_rows, [case[0] for case in cases if not case[-1]])


def test_empty_corpus_or_benchmark(spark, corpus):
    assert (
        mark_contaminated(
            corpus([]), spark.createDataFrame([(1, "a")], ITEMS)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(corpus([(1, "a")]), spark.createDataFrame([], ITEMS)).count()
        == 1
    )


def test_query_marks_exactly_the_documents_containing_an_item(spark, medium):
    def read_normalized_texts(name):
        rows = pq.read_table(f"{medium}/{name}.parquet").to_pylist()
        return [
            (row.get("doc_id"), " ".join(row["text"].lower().split())) for row in rows
        ]

    items = [text for _, text in read_normalized_texts("benchmark")]
    expected = {
        doc_id
        for doc_id, text in read_normalized_texts("documents")
        if any(item in text for item in items)
    }
    actual = benchmark_contamination(spark, medium).filter("contaminated").collect()
    assert {row.doc_id for row in actual} == expected != set()
