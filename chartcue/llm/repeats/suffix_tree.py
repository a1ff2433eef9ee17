"""Deduplicate word sequences using prefix-partitioned suffix trees.

See Mansour et al., "ERA: efficient serial and parallel suffix tree construction for very long
strings" (2011). Suffixes are grouped by a prefix that is extended word by word until its group
fits in memory. Each group forms a subtree that is built and searched independently. An internal
node is a right-maximal repeat; extending it to the left makes it maximal.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcue.llm.repeats.alphabets import WordSymbols
from chartcue.llm.repeats.anchors import (
    Suffixes,
    anchor_length,
    find_candidate_suffixes,
)
from chartcue.llm.repeats.packets import PACKET_SCHEMA
from chartcue.llm.repeats.spans import (
    SPANS_PER_BATCH,
    remove_spans,
    partition_spans,
    compute_num_span_shards,
)
from chartcue.llm.runtime import (
    Batches,
    left_join_lookup,
    iter_chunks,
    map_batches,
    iter_rows,
    get_shuffle_partitions,
    materialize,
)

_NO_DOC_ID = (1 << 63) - 1

# (suffix words, doc_id, version, position, left context as text)
Leaf = tuple[list[bytes], int, int, int, bytes]


class Node(NamedTuple):
    """An internal node, with its depth in words, all descendant leaves and its internal children."""

    depth: int
    leaves: list[Leaf]
    children: list["Node"]


def build_subtree(leaves: list[Leaf], prefix_length: int = 0) -> Node:
    """Build the compressed trie of two or more suffixes sharing their first `prefix_length` words."""
    paths = [leaf[0] for leaf in leaves]
    min_path, max_path = min(paths), max(paths)
    if min_path == max_path:
        return Node(len(min_path), leaves, [])
    depth = prefix_length
    while depth < len(min_path) and min_path[depth] == max_path[depth]:
        depth += 1
    leaves_by_word = defaultdict(list)
    for path, leaf in zip(paths, leaves):
        if len(path) > depth:
            leaves_by_word[path[depth]].append(leaf)
    children = [
        build_subtree(group, depth + 1)
        for group in leaves_by_word.values()
        if len(group) > 1
    ]
    return Node(depth, leaves, children)


def find_maximal_repeats(
    root: Node, length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield spans of at least `length` words that also occur in a document with a smaller id.

    Leaves must be sorted by document id. Each span is a (doc_id, version, start, end) tuple.
    """
    min_depth, stack = anchor_length(length), [root]
    while stack:
        depth, leaves, children = stack.pop()
        first_id = leaves[0][1]
        if leaves[-1][1] == first_id:
            continue
        stack += children
        if depth < min_depth:
            continue
        # Map each sufficiently long left context to its smallest document id under this node.
        min_id_by_context: dict[bytes, int] = {}
        for _, doc_id, version, position, context in leaves:
            for extension in range(context.count(b" "), max(length - depth, 0) - 1, -1):
                if min_id_by_context.setdefault(context, doc_id) < doc_id:
                    yield doc_id, version, position - extension, position + depth
                    break
                context = context.partition(b" ")[2]


def _search_subtrees(length: int, shards: int, batches: Batches) -> Batches:
    """Build and search one subtree at a time. Rows must be sorted by subtree, witness and id."""

    def iter_spans() -> Iterator[tuple[int, int, int, int]]:
        for (_, witness_id), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            leaves = [(row[2].split(), *row[3:]) for row in rows]
            if witness_id < leaves[0][1]:
                distinct_paths = {tuple(leaf[0]) for leaf in leaves}
                leaves[:0] = [
                    (list(path), witness_id, 0, 0, b"") for path in distinct_paths
                ]
            if len(leaves) > 1:
                yield from find_maximal_repeats(build_subtree(leaves), length)

    for chunk in iter_chunks(iter_spans(), lambda _: 1, SPANS_PER_BATCH):
        yield partition_spans(shards, *np.array(chunk, np.int64).T.copy())


def _prefix_key(depth: Column) -> Column:
    """Return a suffix's first `depth` words, prefixed with a dense or sparse marker."""
    marker = F.when(F.col("dense"), "+").otherwise("-")
    return F.concat(marker, WordSymbols.prefix(F.col("suffix"), depth))


def assign_subtrees(suffixes: Suffixes, length: int, group_size: int) -> DataFrame:
    """Add `subtree`, a hash of the shortest prefix shared by at most about `group_size` suffixes.

    No prefix can separate identical windows. If there are too many, those after a known occurrence
    are salted, and each salted group carries that occurrence's document id as its `witness`.
    """
    max_depth = F.when(F.col("dense"), length).otherwise(anchor_length(length))
    prefixes = suffixes.sample.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), max_depth))
    )
    prefix_stats = prefixes.groupBy(_prefix_key(F.col("depth")).alias("prefix")).agg(
        F.ceil(F.count("*") / (suffixes.rate * group_size)).alias("salts"),
        F.min("doc_id").alias("witness"),
    )
    skewed_prefixes = materialize(
        prefix_stats.filter(F.col("salts") > 1).hint("rebalance")
    )

    # Every prefix of a skewed prefix is also skewed, so binary search finds each row's longest one.
    rows = suffixes.rows.withColumn("depth", F.lit(0))
    for bit in reversed(range((length - 1).bit_length())):
        candidate_depth = F.col("depth") + (1 << bit)
        rows = left_join_lookup(rows, _prefix_key(candidate_depth), skewed_prefixes)
        is_skewed = F.isnotnull("salts") & (candidate_depth < max_depth)
        rows = rows.withColumn(
            "depth", F.when(is_skewed, candidate_depth).otherwise(F.col("depth"))
        )
    rows = rows.withColumn("prefix", _prefix_key(F.col("depth") + 1))
    rows = left_join_lookup(rows, F.col("prefix"), skewed_prefixes)

    is_salted = (F.col("depth") + 1 == length) & (F.col("doc_id") > F.col("witness"))
    salt = F.when(is_salted, F.pmod(F.xxhash64("doc_id", "position"), "salts"))
    return rows.withColumns(
        {
            "subtree": F.xxhash64("prefix", salt),
            "witness": F.when(is_salted, F.col("witness")).otherwise(_NO_DOC_ID),
        }
    )


def remove_repeated_words(
    docs: DataFrame, length: int = 13, group_size: int = 100_000
) -> DataFrame:
    """Remove every sequence of `length` consecutive words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and not normalized. Adds `n_words`, `n_removed`, the merged
    `removed_spans` as half-open word indices, and `kept_text`, the remaining words joined by single
    spaces. Sequences are matched against the original input and never span two documents.

    Null text is treated as empty. Repeats within one id are kept, so rows that share an id are not
    deduplicated against each other. Rows with a null id are left intact and never cause removals.

    Args:
        group_size: Approximate maximum number of leaves per subtree. Does not affect the result.
    """
    suffixes = find_candidate_suffixes(docs, WordSymbols, length, group_size)
    # Aim for several subtrees per task to balance load, down to the size the sample can resolve.
    balanced_size = suffixes.count // (4 * get_shuffle_partitions(docs.sparkSession))
    subtree_size = min(group_size, max(balanced_size, round(8 / suffixes.rate)))
    leaves = (
        assign_subtrees(suffixes, length, subtree_size)
        .select(
            "subtree", "witness", "suffix", "doc_id", "version", "position", "before"
        )
        .repartition("subtree")
        .sortWithinPartitions("subtree", "witness", "doc_id")
    )
    num_shards = compute_num_span_shards(suffixes)
    spans = map_batches(
        leaves, partial(_search_subtrees, length, num_shards), PACKET_SCHEMA
    )
    deduplicated = remove_spans(docs, WordSymbols, spans, suffixes.copies, num_shards)
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))
