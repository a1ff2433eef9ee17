"""Scan a corpus for leaked benchmark items, broadcasting the benchmark in size-limited chunks."""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcue.llm.blocks import iter_slices
from chartcue.llm.decontamination.matcher import ItemMatcher
from chartcue.llm.runtime import (
    Batches,
    left_join_lookup,
    rows_to_batches,
    composite_key,
    doc_id,
    temp_column_name,
    iter_chunks,
    map_batches,
    materialize,
    text_or_empty,
)

_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, first_word long, n_words long, similarity double"
_LEAK_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "text_hash", "item_id", "first_word", "n_words"], pa.int64()
    )
    | {"similarity": pa.float64()}
)


def _scan_for_leaks(items: Broadcast, options: tuple, batches: Batches) -> Batches:
    item_ids, item_texts = zip(*items.value)

    def iter_leak_rows() -> Iterator[tuple]:
        matcher = None
        for batch in batches:
            matcher = matcher or ItemMatcher(
                pa.array(item_texts, pa.string()), *options
            )
            for chunk in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
                for row, item_idx, *passage in matcher.leaks(chunk["text"]):
                    doc_key = (
                        chunk["doc_id"][row].as_py(),
                        chunk["text_hash"][row].as_py(),
                    )
                    yield *doc_key, item_ids[item_idx], *passage

    return rows_to_batches(iter_leak_rows(), _LEAK_ARROW_SCHEMA)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 7,
    block_characters: int = 4 << 20,
) -> DataFrame:
    """Return one row per matching document and benchmark item, materialized in a scratch table.

    Each row contains `doc_id`, `text_hash`, `item_id`, and the `first_word`, `n_words` and
    `similarity` of the best-matching passage. Matching ignores case, punctuation and whitespace.
    Null texts and texts without words never match. Null IDs are preserved, and duplicate input
    rows produce duplicate output rows.

    Args:
        benchmark: DataFrame with `item_id` and `text` columns.
        shingle_words: Number of words per shingle used to verify passages. Shingles are weighted
            by word length.
        threshold: Minimum weighted similarity between an item and a passage of the same length.
            All passages that meet it are detected, including those truncated at a text boundary.
        radius: Maximum Hamming distance between 64-bit fingerprints of item-sized windows for a
            passage to be checked first. Does not affect which items match or their similarity.
            With tens of thousands of items, a radius of 3 is much faster.
        block_characters: Approximate maximum number of benchmark characters to broadcast and index
            at once. Larger benchmarks require multiple scans of the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(
        doc_id(), F.xxhash64(text_or_empty()).alias("text_hash"), text_or_empty()
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty()
    ).toLocalIterator()
    results = []
    for chunk in iter_chunks(
        map(tuple, items), lambda item: len(item[1]) + 16, block_characters
    ):
        broadcast_items = spark.sparkContext.broadcast(chunk)
        scan = partial(
            _scan_for_leaks, broadcast_items, (radius, shingle_words, threshold)
        )
        results.append(materialize(map_batches(texts, scan, _LEAK_SCHEMA)))
        broadcast_items.destroy()
    return (
        reduce(DataFrame.union, results)
        if results
        else spark.createDataFrame([], _LEAK_SCHEMA)
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add the `contaminated`, `n_items`, `item_id` and `similarity` columns.

    `n_items` counts the distinct matching item IDs. `item_id` and `similarity` describe the best
    match, with ties broken by lowest ID; both are null for uncontaminated documents. Each row is
    evaluated on its own text, even if its ID is null or duplicated.

    Args:
        options: Keyword arguments passed to `find_leaks`.
    """
    best_match = F.min(F.struct(-F.col("similarity"), "item_id"))
    leaks = find_leaks(docs, benchmark, **options)
    leak_stats = leaks.groupBy(composite_key("doc_id", "text_hash").alias("key")).agg(
        F.count_distinct("item_id").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    joined = left_join_lookup(
        docs,
        composite_key(doc_id(), F.xxhash64(text_or_empty())),
        materialize(leak_stats),
    )
    return joined.withColumns(
        {"contaminated": F.isnotnull("similarity"), "n_items": F.zeroifnull("n_items")}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows in which `find_leaks` detects a benchmark item, preserving the input columns."""
    key_col = temp_column_name("key")
    leaks = find_leaks(docs, benchmark, **options)
    leak_keys = materialize(
        leaks.select(composite_key("doc_id", "text_hash").alias(key_col)).distinct()
    )
    keyed_docs = docs.withColumn(
        key_col, composite_key(doc_id(), F.xxhash64(text_or_empty()))
    )
    return keyed_docs.join(leak_keys, key_col, "left_anti").drop(key_col)
