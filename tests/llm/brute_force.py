"""Brute-force reference implementations of the deduplication operators."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def flag_repeated_symbols(sequences, window_size):
    """Yield a mask per (id, sequence), flagging symbols in windows shared with a smaller id."""
    min_id_by_window = {}
    for doc_id, symbols in sorted(
        (row for row in sequences if row[0] is not None), reverse=True
    ):
        min_id_by_window.update(
            (symbols[start : start + window_size], doc_id)
            for start in range(len(symbols) - window_size + 1)
        )
    for doc_id, symbols in sequences:
        mask = [False] * len(symbols)
        for start in range(len(symbols) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[symbols[start : start + window_size]] < doc_id
            ):
                mask[start : start + window_size] = [True] * window_size
        yield mask


def find_flagged_ranges(flags):
    """Return the half-open ranges of consecutive true flags."""
    ranges, start = [], 0
    for flag, group in groupby(flags):
        size = len(list(group))
        ranges += [(start, start + size)] * flag
        start += size
    return ranges


def strip_repeated_bytes(rows, window_size):
    """Yield (id, byte count, removed byte count, removed ranges, remaining bytes) per row."""
    sequences = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for (doc_id, data), mask in zip(
        sequences, flag_repeated_symbols(sequences, window_size)
    ):
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )
        yield doc_id, len(data), sum(mask), find_flagged_ranges(mask), remaining_bytes


def strip_repeated_words(rows, window_size):
    """Yield (id, word count, removed word count, removed ranges, remaining text) per row."""
    sequences = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    for (doc_id, words), mask in zip(
        sequences, flag_repeated_symbols(sequences, window_size)
    ):
        remaining_text = " ".join(
            word for word, is_repeated in zip(words, mask) if not is_repeated
        )
        yield doc_id, len(words), sum(mask), find_flagged_ranges(mask), remaining_text


def build_shingles(text, size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def label_near_duplicates(rows, shingle_size, threshold):
    """Yield (id, shingle count, smallest id in its connected component, keep flag) per row."""
    shingle_sets = [build_shingles(text, shingle_size) for _, text in rows]
    labels, min_similarity = list(range(len(rows))), Fraction(str(threshold))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= min_similarity
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = defaultdict(set)
    for label, (doc_id, _) in zip(labels, rows):
        ids_by_label[label].add(doc_id)
    for label, (doc_id, _), shingles in zip(labels, rows, shingle_sets):
        component_id = min(ids_by_label[label] - {None}, default=None)
        yield doc_id, len(shingles), component_id, doc_id == component_id
