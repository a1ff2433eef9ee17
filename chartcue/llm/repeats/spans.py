"""Remove detected duplicate spans from their documents."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcue.llm.blocks import run_offsets, iter_slices
from chartcue.llm.repeats.alphabets import Alphabet
from chartcue.llm.repeats.anchors import Suffixes, text_version_hash
from chartcue.llm.repeats.packets import (
    PACKET_SCHEMA,
    partition_records,
    unpack_packets,
    assign_shards,
)
from chartcue.llm.runtime import (
    Batches,
    left_join_lookup,
    composite_key,
    doc_id,
    compute_num_groups,
    temp_column_name,
    iter_chunks,
    map_batches,
    map_groups,
    materialize,
    text_or_empty,
    with_computed_columns,
)

SPANS_PER_BATCH = 1 << 18

_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("version", "<i4"), ("start", "<u4"), ("size", "<u4")]
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def compute_num_span_shards(suffixes: Suffixes) -> int:
    """Return the number of document shards needed to bound the number of spans per shard."""
    estimated_spans = suffixes.count + suffixes.copies.count()
    return compute_num_groups(
        suffixes.rows.sparkSession, estimated_spans, 4 * SPANS_PER_BATCH
    )


def partition_spans(
    shards: int,
    doc_ids: np.ndarray,
    versions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Partition half-open symbol spans into packets by document shard."""
    return partition_records(
        _SPAN_DTYPE,
        [doc_ids, versions, starts, ends - starts],
        assign_shards(doc_ids, shards),
    )


def _partition_duplicate_spans(shards: int, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, len, SPANS_PER_BATCH):
        yield partition_spans(
            shards, *(column.to_numpy() for column in pa.concat_batches(chunk))
        )


def _merge_spans(shard: pa.Table) -> pa.RecordBatch:
    """Merge each text's overlapping or adjacent spans into `edges`: alternating starts and ends."""
    doc_ids, versions, starts, sizes = fields = unpack_packets(shard, _SPAN_DTYPE)
    order = np.lexsort((versions.astype(np.int64) << 32 | starts, doc_ids))
    doc_ids, versions, starts, sizes = (values[order] for values in fields)
    text_indices = np.append(
        0, np.cumsum((doc_ids[1:] != doc_ids[:-1]) | (versions[1:] != versions[:-1]))
    )
    # Store the text index in the high 32 bits so that all texts can be processed in a single sweep.
    starts = text_indices << 32 | starts
    max_ends = np.maximum.accumulate(starts + sizes)
    is_gap = np.concatenate([[True], starts[1:] > max_ends[:-1], [True]])
    edges = np.stack([starts[is_gap[:-1]], max_ends[is_gap[1:]]], axis=1).ravel()
    first_rows = run_offsets(text_indices)[:-1]
    offsets = run_offsets(edges >> 32).astype(np.int32)
    edge_lists = pa.ListArray.from_arrays(offsets, edges & 0xFFFFFFFF)
    return pa.record_batch(
        {
            "doc_id": doc_ids[first_rows],
            "version": versions[first_rows],
            "edges": edge_lists,
        }
    )


def _remove_spans_from_batches(
    alphabet: Alphabet, batches: Iterator[tuple[pa.Array, pa.Array]]
) -> Iterator[dict]:
    for texts, edge_lists in batches:
        for rows in iter_slices(texts, 1 << 21):
            symbol_counts, removed_spans, kept_texts = [], [], []
            for text, span_edges in zip(
                texts[rows].to_pylist(), edge_lists[rows].to_pylist()
            ):
                symbols = alphabet.split(text)
                edges = [0, *(span_edges or ()), len(symbols)]
                kept_texts.append(
                    alphabet.join(
                        symbols[start:end]
                        for start, end in zip(edges[::2], edges[1::2])
                    )
                )
                removed_spans.append(list(zip(edges[1::2], edges[2::2])))
                symbol_counts.append(len(symbols))
            yield {
                alphabet.COUNT_COLUMN: symbol_counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in removed_spans
                ],
                "removed_spans": pa.array(removed_spans, _SPANS_ARROW_TYPE),
                alphabet.KEPT_COLUMN: kept_texts,
            }


def remove_spans(
    docs: DataFrame,
    alphabet: Alphabet,
    packets: DataFrame,
    duplicate_spans: DataFrame,
    shards: int,
) -> DataFrame:
    """Add each text's symbol count, `n_removed`, merged `removed_spans` and remaining content.

    Args:
        packets: Spans to remove, built by `partition_spans` with the same number of `shards`.
        duplicate_spans: Additional spans to remove, in the format of `Suffixes.copies`.
    """
    packets = packets.union(
        map_batches(
            duplicate_spans, partial(_partition_duplicate_spans, shards), PACKET_SCHEMA
        )
    )
    merged_spans = map_groups(
        packets, "target", _merge_spans, "doc_id long, version int, edges array<long>"
    )
    edges_col = temp_column_name("edges")
    merged_spans = materialize(merged_spans).select(
        composite_key("doc_id", "version"), F.col("edges").alias(edges_col)
    )
    schema = (
        f"{alphabet.COUNT_COLUMN} long, n_removed long, "
        f"removed_spans array<struct<start long, end long>>, {alphabet.KEPT_COLUMN} binary"
    )
    joined = left_join_lookup(
        docs, composite_key(doc_id(), text_version_hash()), merged_spans
    )
    text = text_or_empty().cast("binary")
    return with_computed_columns(
        joined, partial(_remove_spans_from_batches, alphabet), schema, text, edges_col
    ).drop(edges_col)
