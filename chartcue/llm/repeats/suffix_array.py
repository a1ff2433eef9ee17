"""Deduplicate byte substrings using a suffix array built by a distributed merge sort.

See Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020). Each task sorts
its suffixes, range-partitions them on sampled splitters, and shuffles each slice as a front-coded
run. Each range's runs are merged with a loser tree, producing that range of the suffix array and
its longest-common-prefix (LCP) array. Equal windows then correspond to intervals of the LCP array.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcue.llm.blocks import Block, sizes_to_offsets, run_offsets, stable_argsort
from chartcue.llm.repeats.alphabets import ByteSymbols
from chartcue.llm.repeats.anchors import (
    Suffixes,
    anchor_length,
    find_candidate_suffixes,
)
from chartcue.llm.repeats.loser_tree import decode_front_coded, merge_runs
from chartcue.llm.repeats.packets import PACKET_SCHEMA, pack, unpack
from chartcue.llm.repeats.spans import (
    remove_spans,
    partition_spans,
    compute_num_span_shards,
)
from chartcue.llm.runtime import (
    Batches,
    compute_num_groups,
    iter_chunks,
    map_batches,
    map_groups,
)

# Size limit for the broadcast splitters. Once it is reached, the ranges get larger instead.
_SPLITTER_BYTES = 64 << 20
_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("position", "<u4"),
        ("lcp", "<u2"),
        ("size", "<u2"),
        ("before_size", "<u2"),
        ("follows_copy", "?"),
    ]
)
_RUN_SCHEMA = "range int, entries binary, tails binary, befores binary"


def _build_range_keys(suffixes: pa.RecordBatch, length: int) -> np.ndarray:
    """Build a byte matrix of range partitioning keys, with one row per suffix.

    A sparse suffix is keyed by its anchor alone, so no splitter separates it from a possible match.
    A dense suffix is keyed by its bytes, a marker and its document id, to spread out duplicates too.
    """
    is_dense = suffixes["dense"].to_numpy(zero_copy_only=False)
    keys = Block.of(suffixes["suffix"]).to_matrix(length + 9)
    keys[:, length] = 1
    unsigned_ids = suffixes["doc_id"].to_numpy().view(np.uint64) ^ (1 << 63)
    keys[:, length + 1 :] = unsigned_ids.astype(">u8").view(np.uint8).reshape(-1, 8)
    keys[~is_dense, anchor_length(length) :] = 0
    return keys


def _to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return matrix.view(f"S{matrix.shape[1]}").ravel()


def _choose_splitters(suffixes: Suffixes, length: int, group_size: int) -> np.ndarray:
    """Return sorted range keys spaced evenly across the sample, starting with a minimum sentinel."""
    max_splitters = _SPLITTER_BYTES // (length + 9)
    target_ranges = compute_num_groups(
        suffixes.rows.sparkSession, suffixes.count, group_size
    )
    stride = int(suffixes.count * suffixes.rate / min(target_ranges, max_splitters)) + 1
    sorted_sample = suffixes.sample.select("suffix", "doc_id", "dense").orderBy(
        "suffix", "doc_id"
    )
    selected = sorted_sample.withColumn("number", F.monotonically_increasing_id())
    selected = selected.filter(F.col("number") % stride == 0).toArrow().to_batches()
    min_key = np.zeros((1, length + 9), np.uint8)
    return np.unique(
        np.concatenate(
            [min_key, *(_build_range_keys(batch, length) for batch in selected)]
        ),
        axis=0,
    )


def _lcp_array(strings: Block) -> np.ndarray:
    """Return the length of each string's longest common prefix with the previous string."""
    sizes = strings.sizes
    matrix = strings.to_matrix(sizes.max() + 1)
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    return np.append(
        0, np.minimum.reduce([mismatches.argmax(axis=1), sizes[1:], sizes[:-1]])
    )


def _build_sorted_runs(
    splitters: Broadcast, length: int, group_size: int, batches: Batches
) -> Batches:
    """Sort suffixes in bounded chunks and split each chunk into one front-coded run per range."""
    for chunk in iter_chunks(filter(len, batches), len, group_size):
        suffixes = pa.concat_batches(chunk)
        keys = _build_range_keys(suffixes, length)
        range_ids = np.searchsorted(
            _to_byte_strings(splitters.value), _to_byte_strings(keys)
        )
        # Splitters are real suffixes, so an equal suffix in the next range has a larger doc_id.
        lower_bounds = splitters.value[np.maximum(range_ids - 1, 0), : length + 1]
        follows_copy = (keys[:, length] == 1) & (
            lower_bounds == keys[:, : length + 1]
        ).all(axis=1)

        order = pc.sort_indices(suffixes["suffix"]).to_numpy()
        order = order[stable_argsort(range_ids[order])]
        suffixes, range_ids = suffixes.take(order), range_ids[order]
        strings = Block.of(suffixes["suffix"])
        left_contexts = Block.of(suffixes["before"])
        run_bounds, lcps = run_offsets(range_ids), _lcp_array(strings)
        lcps[run_bounds[:-1]] = 0
        tails = strings.excerpts(strings.offsets[:-1] + lcps, strings.offsets[1:])

        location_fields = (
            suffixes[name].to_numpy() for name in ("doc_id", "version", "position")
        )
        fields = [
            *location_fields,
            lcps,
            strings.sizes,
            left_contexts.sizes,
            follows_copy[order],
        ]
        entries = np.asarray(np.rec.fromarrays(fields, _ENTRY_DTYPE))
        yield pa.record_batch(
            {
                "range": range_ids[run_bounds[:-1]].astype(np.int32),
                "entries": [
                    pack(entries[start:end]) for start, end in pairwise(run_bounds)
                ],
                "tails": Block(tails.data, tails.offsets[run_bounds]).to_arrow(),
                "befores": Block(
                    left_contexts.data, left_contexts.offsets[run_bounds]
                ).to_arrow(),
            }
        )


def _merge_range(runs: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
    """Merge one range's runs and return its suffix array entries, LCP array and left contexts."""
    parts = [unpack(packed, _ENTRY_DTYPE) for packed in runs["entries"].to_pylist()]
    decoders = [
        decode_front_coded(part["lcp"].tolist(), part["size"].tolist(), tails)
        for part, tails in zip(parts, runs["tails"].to_pylist())
    ]
    run_indices, lcps = merge_runs(decoders)
    entries = np.concatenate(parts)
    order = np.empty(len(entries), np.int64)
    order[stable_argsort(np.array(run_indices))] = np.arange(len(entries))
    context_bytes = np.frombuffer(b"".join(runs["befores"].to_pylist()), np.uint8)
    left_contexts = Block(
        context_bytes, sizes_to_offsets(entries["before_size"].astype(np.int64))
    ).to_arrow()
    return entries.take(order), np.array(lcps), left_contexts.take(order)


def _longest_match_lengths(lcps: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each sorted string shares with any other."""
    return np.maximum(lcps, np.append(lcps[1:], 0))


def _find_repeated_spans(length: int, shards: int, runs: pa.Table) -> pa.RecordBatch:
    """For each suffix in a range, find the span of its windows that occur in an earlier document.

    The windows starting `shift` bytes before two suffixes are equal if the suffixes share an LCP
    interval of depth `length - shift` and their reversed left contexts share one of depth `shift`.
    """
    entries, lcps, left_contexts = _merge_range(runs)
    reversed_contexts = pc.binary_reverse(left_contexts)
    context_order = pc.sort_indices(reversed_contexts).to_numpy()
    context_lcps = _lcp_array(Block.of(reversed_contexts.take(context_order)))
    context_rank = stable_argsort(context_order)
    max_right_lcps = _longest_match_lengths(lcps)
    max_left_lcps = _longest_match_lengths(context_lcps)[context_rank]

    doc_ids = entries["doc_id"].copy()
    is_repeated = entries["follows_copy"].copy()
    min_shift, max_shift = np.zeros((2, len(entries)), np.int64)
    for shift in range(max_left_lcps.max() + 1):
        candidates = np.flatnonzero(
            (max_right_lcps >= length - shift) & (max_left_lcps >= shift)
        )
        if not len(candidates):
            continue
        right_intervals = np.cumsum(lcps < length - shift)[candidates]
        window_keys = (
            right_intervals << 32
            | np.cumsum(context_lcps < shift)[context_rank[candidates]]
        )
        order = np.argsort(window_keys, kind="stable")
        candidates = candidates[order]
        group_offsets = run_offsets(window_keys[order])
        min_doc_ids = np.minimum.reduceat(doc_ids[candidates], group_offsets[:-1])
        duplicates = candidates[
            doc_ids[candidates] > np.repeat(min_doc_ids, np.diff(group_offsets))
        ]
        min_shift[duplicates[~is_repeated[duplicates]]] = shift
        max_shift[duplicates], is_repeated[duplicates] = shift, True

    positions = entries["position"][is_repeated]
    starts = positions - max_shift[is_repeated]
    ends = positions - min_shift[is_repeated] + length
    return partition_spans(
        shards, doc_ids[is_repeated], entries["version"][is_repeated], starts, ends
    )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, group_size: int = 200_000
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs under a smaller `doc_id`.

    Adds `n_bytes` (the UTF-8 size of the text), `n_removed`, the merged `removed_spans` as half-open
    byte offsets, and `kept_bytes`, which is binary because a span boundary can split a character.
    Substrings are matched against the original input and never span two documents.

    Null text is treated as empty. Repeats within one id are kept, so rows that share an id are not
    deduplicated against each other. Rows with a null id are left intact and never cause removals.

    Args:
        length: Substring length in bytes. Must be less than 65,536.
        group_size: Approximate number of suffixes a task sorts or merges at once. Does not affect
            the result.
    """
    if length >> 16:
        raise ValueError("the length must be less than 65,536")
    suffixes = find_candidate_suffixes(docs, ByteSymbols, length, group_size)
    splitters = _choose_splitters(suffixes, length, group_size)
    splitters_broadcast = docs.sparkSession.sparkContext.broadcast(splitters)
    build_runs = partial(_build_sorted_runs, splitters_broadcast, length, group_size)
    runs = map_batches(suffixes.rows, build_runs, _RUN_SCHEMA)
    num_shards = compute_num_span_shards(suffixes)
    spans = map_groups(
        runs, "range", partial(_find_repeated_spans, length, num_shards), PACKET_SCHEMA
    )
    return remove_spans(docs, ByteSymbols, spans, suffixes.copies, num_shards)
