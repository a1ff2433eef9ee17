"""Select the candidate suffixes that must be sorted to find every repeated window.

Materializing all suffixes would take many times the size of the corpus. Instead, each window is
assigned an anchor: its minimizer, the half-length substring with the smallest hash (Roberts et al.,
2004). The anchor depends only on the window's content, so equal windows have equal anchors at equal
offsets. It is therefore enough to sort the suffixes that start at anchors and extend their matches
to the left, as in a sparse suffix array (Khan et al., 2009).

A first pass counts anchor hashes. An anchor that occurs only once cannot start a match, so its
suffix is pruned too. The suffixes of a hot anchor would not fit in one task, so each of its windows
gets its own dense suffix. Hashes are only used to filter candidates; every match is verified by
comparing the text itself.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcue.llm.blocks import (
    Block,
    mix64,
    concat_ranges,
    run_offsets,
    iter_slices,
    stable_argsort,
    window_hashes,
)
from chartcue.llm.repeats.alphabets import Alphabet
from chartcue.llm.repeats.packets import (
    PACKET_SCHEMA,
    partition_records,
    unpack_packets,
    assign_shards,
)
from chartcue.llm.runtime import (
    Batches,
    doc_id,
    compute_num_groups,
    iter_chunks,
    map_batches,
    map_groups,
    materialize,
    text_or_empty,
)

_WINDOWS_PER_BATCH = 1 << 15
_ANCHORS_PER_BATCH = 1 << 20
_PASSAGE_CACHE_SIZE = 1 << 17
# Maximum size of the broadcast bitmap of hot anchors. Anchors that collide with a hot one are also
# treated as hot; these false positives cost time but do not affect the result.
_HOT_BITMAP_BYTES = 1 << 25

# `check` is an anchor's fingerprint: the low 32 bits of its hash.
_OCCURRENCE_DTYPE = np.dtype([("check", "<u4"), ("doc_id", "<i8"), ("count", "<u4")])
_REPEAT_DTYPE = np.dtype([("check", "<u4"), ("doc_id", "<i8"), ("is_hot", "?")])
_DOC_CHECKS_SCHEMA = "doc_id long, checks binary, hot_checks array<long>"
_SUFFIX_SCHEMA = (
    "doc_id long, version int, position long, before binary, suffix binary, dense boolean, "
    "copied long"
)


class Anchors(NamedTuple):
    """Each anchor's hash, text row and position, and the symbol range its windows cover."""

    hashes: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray


@dataclass(frozen=True)
class Suffixes:
    """Candidate suffixes that may start a match.

    Attributes:
        rows: One row per suffix, with the `doc_id` and `version` of its text, its `position`, the
            `suffix` up to the end of its last window, and the left context `before` from the start
            of its first window. A `dense` suffix is a single window and only needs comparing with
            identical ones. A sparse suffix must be co-located with all suffixes that share its
            first `anchor_length` symbols.
        count: The row count of `rows`.
        sample: A fraction `rate` of `rows`, used only for load balancing.
        copies: The `doc_id`, `version`, `start` and `end` of hot passages that were deduplicated
            map-side against an earlier document in the same task, and so need no suffixes.
    """

    rows: DataFrame
    count: int
    sample: DataFrame
    rate: float
    copies: DataFrame


def anchor_length(length: int) -> int:
    """Return the number of symbols in the anchor of a window of `length` symbols."""
    return max(1, length // 2)


def text_version_hash() -> Column:
    """Return a hash of the text, used to distinguish different texts with the same id."""
    return F.hash(text_or_empty()).alias("version")


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_anchors(
    values: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Anchors]:
    """Yield the anchors of all windows that lie within a single text, in bounded batches."""
    ngram_length = anchor_length(length)
    # A run of windows sharing an anchor also ends where windows start or stop spanning two texts.
    boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
    indices = np.arange(_WINDOWS_PER_BATCH + length, dtype=np.uint64)
    for base in range(0, len(values) - length + 1, _WINDOWS_PER_BATCH):
        ngram_hashes = window_hashes(
            values[base : base + _WINDOWS_PER_BATCH + length - 1], ngram_length
        )
        # Store the position in the low 32 bits so that ties resolve to the leftmost n-gram.
        keys = (ngram_hashes & 0xFFFFFFFF00000000) | indices[: len(ngram_hashes)]
        minimizers = _sliding_minimum(keys, length - ngram_length + 1)
        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(minimizers)]))
            ]
            - base
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, base + run_bounds[:-1], "right") - 1
        valid_runs = np.flatnonzero(
            base + run_bounds[:-1] + length <= offsets[rows + 1]
        )
        starts = run_bounds[valid_runs]
        ends = run_bounds[valid_runs + 1] + length - 1
        positions = minimizers[starts].view(np.int64) & 0xFFFFFFFF
        yield Anchors(
            mix64(ngram_hashes[positions]),
            rows[valid_runs],
            base + positions,
            base + starts,
            base + ends,
        )


def _partition_occurrences(
    alphabet: Alphabet, length: int, buckets: int, batches: Batches
) -> Batches:
    """Partition anchor fingerprints into buckets by the high 32 bits of the anchor hash."""

    def iter_occurrences() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                doc_ids = batch["doc_id"][rows].to_numpy()
                symbols = alphabet(batch["text"][rows])
                for anchors in find_anchors(symbols.values(), symbols.offsets, length):
                    yield anchors.hashes, doc_ids[anchors.rows]

    for chunk in iter_chunks(
        iter_occurrences(), lambda occurrences: len(occurrences[0]), _ANCHORS_PER_BATCH
    ):
        hashes, doc_ids = map(np.concatenate, zip(*chunk))
        fingerprints = hashes.astype(np.uint32)
        counts = np.zeros(len(hashes), np.uint32)
        order = stable_argsort(fingerprints)
        run_bounds = run_offsets(hashes[order])
        # Pre-aggregate each hash's count onto its first occurrence so that hot keys do not skew a
        # bucket. The remaining occurrences are known repeats, so any bucket can forward them.
        counts[order[run_bounds[:-1]]] = np.diff(run_bounds)
        hash_buckets = (hashes >> 32).view(np.int64) % buckets
        targets = np.where(counts > 0, hash_buckets, assign_shards(doc_ids, buckets))
        yield partition_records(
            _OCCURRENCE_DTYPE, [fingerprints, doc_ids, counts], targets
        )


def _partition_repeats(shards: int, hot_from: int, bucket: pa.Table) -> pa.RecordBatch:
    """Partition repeated fingerprints by document, flagging one occurrence of each hot one."""
    fingerprints, doc_ids, counts = unpack_packets(bucket, _OCCURRENCE_DTYPE)
    order = stable_argsort(fingerprints)
    run_bounds = run_offsets(fingerprints[order])
    totals = np.add.reduceat(counts[order], run_bounds[:-1], dtype=np.int64)
    is_repeated = counts == 0
    is_hot = np.zeros(len(fingerprints), bool)
    is_repeated[order[np.repeat(totals > 1, np.diff(run_bounds))]] = True
    is_hot[order[run_bounds[:-1][totals >= hot_from]]] = True
    fields = [values[is_repeated] for values in (fingerprints, doc_ids, is_hot)]
    return partition_records(
        _REPEAT_DTYPE, fields, assign_shards(doc_ids[is_repeated], shards)
    )


def _group_checks_by_document(shard: pa.Table) -> pa.RecordBatch:
    fields = unpack_packets(shard, _REPEAT_DTYPE)
    order = np.argsort(fields[1], kind="stable")
    fingerprints, doc_ids, is_hot = (values[order] for values in fields)
    doc_offsets = run_offsets(doc_ids)
    hot_indices = np.flatnonzero(is_hot)
    hot_offsets = np.searchsorted(hot_indices, doc_offsets).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_offsets[:-1]],
            "checks": Block(
                fingerprints.view(np.uint8), fingerprints.itemsize * doc_offsets
            ).to_arrow(),
            "hot_checks": pa.ListArray.from_arrays(
                hot_offsets, fingerprints[hot_indices].astype(np.int64)
            ),
        }
    )


def _build_hot_bitmap(doc_fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap with a bit set for each hot fingerprint, modulo the number of bits."""
    hot_fingerprints = doc_fingerprints.select(F.explode("hot_checks").alias("check"))
    num_bytes = min(128 * hot_fingerprints.count() + 1, _HOT_BITMAP_BYTES)
    bitmask = F.bit_or(F.expr("shiftleft(1, int(check & 7))"))
    byte_indices, values = (
        hot_fingerprints.groupBy(F.shiftright("check", 3) % num_bytes)
        .agg(bitmask)
        .toArrow()
    )
    bitmap = np.zeros(num_bytes, np.uint8)
    bitmap[byte_indices.to_numpy()] = values.to_numpy()
    return bitmap


class _Combiner:
    """Map-side combiner with a bounded cache of the smallest document id seen per passage."""

    def __init__(self) -> None:
        self._least_ids: dict[bytes, int] = {}

    def copies(self, passages: list[bytes], doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of passages that also occur with a smaller id, in this batch or the cache."""
        if len(self._least_ids) > _PASSAGE_CACHE_SIZE:
            self._least_ids.clear()
        for passage, current_id in zip(passages, doc_ids.tolist()):
            self._least_ids[passage] = min(
                self._least_ids.get(passage, current_id), current_id
            )
        return (
            np.array([self._least_ids[passage] for passage in passages], np.int64)
            < doc_ids
        )


def _extract_suffixes(
    alphabet: Alphabet,
    length: int,
    hot_bitmap: np.ndarray,
    combiner: _Combiner,
    texts: pa.RecordBatch,
) -> Batches:
    """Recompute the anchors for a batch of texts and extract the suffixes of the repeated ones."""
    repeated_fingerprints = np.sort(Block.of(texts["checks"]).data.view("<u4"))
    symbols = alphabet(texts["text"])
    doc_ids = texts["doc_id"].to_numpy()
    anchor_batches = find_anchors(symbols.values(), symbols.offsets, length)
    for chunk in iter_chunks(
        anchor_batches, lambda anchors: len(anchors.rows), _WINDOWS_PER_BATCH
    ):
        hashes, rows, positions, starts, ends = map(np.concatenate, zip(*chunk))
        fingerprints = hashes.astype(np.uint32)
        is_repeated = (
            repeated_fingerprints.take(
                np.searchsorted(repeated_fingerprints, fingerprints), mode="clip"
            )
            == fingerprints
        )
        is_hot = (
            hot_bitmap[(fingerprints >> 3) % len(hot_bitmap)] >> (fingerprints & 7)
        ) & 1 == 1
        sparse = np.flatnonzero(is_repeated & ~is_hot)
        hot = np.flatnonzero(is_repeated & is_hot)
        is_duplicate = combiner.copies(
            symbols.spell(starts[hot], ends[hot]).to_pylist(), doc_ids[rows[hot]]
        )
        duplicates = hot[is_duplicate]
        hot = hot[~is_duplicate]
        window_counts = ends[hot] - starts[hot] - length + 1
        window_starts = concat_ranges(starts[hot], window_counts)
        dup_starts = starts[duplicates]

        for anchor_indices, start, position, end, is_dense, dup_length in (
            (sparse, starts[sparse], positions[sparse], ends[sparse], False, 0),
            (
                np.repeat(hot, window_counts),
                window_starts,
                window_starts,
                window_starts + length,
                True,
                0,
            ),
            (
                duplicates,
                dup_starts,
                dup_starts,
                dup_starts,
                False,
                ends[duplicates] - dup_starts,
            ),
        ):
            if len(anchor_indices):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[rows[anchor_indices]],
                        "version": texts["version"].take(rows[anchor_indices]),
                        "position": position - symbols.offsets[rows[anchor_indices]],
                        "before": symbols.spell(start, position),
                        "suffix": symbols.spell(position, end),
                        "dense": np.full(len(anchor_indices), is_dense),
                        "copied": np.full(len(anchor_indices), dup_length),
                    }
                )


def _extract_partition_suffixes(
    alphabet: Alphabet, length: int, hot: Broadcast, batches: Batches
) -> Batches:
    combiner = _Combiner()
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            yield from _extract_suffixes(
                alphabet, length, hot.value, combiner, batch[rows]
            )


def find_candidate_suffixes(
    docs: DataFrame, alphabet: Alphabet, length: int, group_size: int
) -> Suffixes:
    """Return the suffixes needed to find all repeated windows of `length` symbols.

    Results are stored in scratch tables. An anchor is hot if its suffixes exceed 2% of `group_size`.
    """
    if length < 1 or group_size < 1:
        raise ValueError("the window length and the group size must be positive")
    spark = docs.sparkSession
    hot_threshold = group_size // 50 + 2
    texts = docs.select(doc_id(), text_version_hash(), text_or_empty()).filter(
        F.isnotnull("doc_id")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Minimizer density is 2 / (w + 1), where w is the number of candidate positions per window.
    estimated_anchors = (
        2 * total_bytes // alphabet.SYMBOL_BYTES // (length - anchor_length(length) + 2)
    )
    num_buckets = compute_num_groups(spark, estimated_anchors, 2 * _ANCHORS_PER_BATCH)

    partition_occurrences = partial(
        _partition_occurrences, alphabet, length, num_buckets
    )
    packets = map_batches(texts.drop("version"), partition_occurrences, PACKET_SCHEMA)
    partition_repeats = partial(_partition_repeats, num_buckets, hot_threshold)
    packets = map_groups(packets, "target", partition_repeats, PACKET_SCHEMA)
    doc_fingerprints = materialize(
        map_groups(packets, "target", _group_checks_by_document, _DOC_CHECKS_SCHEMA)
    )

    hot_broadcast = spark.sparkContext.broadcast(_build_hot_bitmap(doc_fingerprints))
    extract_suffixes = partial(
        _extract_partition_suffixes, alphabet, length, hot_broadcast
    )
    candidate_docs = texts.join(doc_fingerprints.drop("hot_checks"), "doc_id")
    extracted = materialize(
        map_batches(candidate_docs, extract_suffixes, _SUFFIX_SCHEMA)
    )
    rows = extracted.filter("copied = 0").drop("copied")
    sample_rate = min(1.0, 64 / hot_threshold)
    duplicate_spans = extracted.filter("copied > 0").selectExpr(
        "doc_id", "version", "position AS start", "position + copied AS end"
    )
    return Suffixes(
        rows,
        rows.count(),
        materialize(rows.sample(sample_rate, seed=0)),
        sample_rate,
        duplicate_spans,
    )
