"""Cluster near-duplicates into connected components without enumerating all pairs in a bucket.

1. Deduplicate identical texts into one node, and assign it an LSH bucket for each signature band.
2. Compare each bucket member with the bucket's pivot, its minimum node. For true near-duplicate
   clusters of any size, these star graphs already connect almost all nodes.
3. Split buckets that still span several components into bounded blocks, and compare block pairs
   (tiles), skipping pairs within the largest component. No connection within a bucket is missed,
   and each tile emits only the edges that merge components.
4. Rebucket the members of oversized buckets by their rarest shingles (prefix filtering), which
   also misses no edges. This avoids excessive tiles when, for example, many texts share long
   boilerplate.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcue.llm.near_dedup.circulant import (
    band_texts,
    compute_num_bands,
    list_shingles,
)
from chartcue.llm.near_dedup.components import find_connected_components
from chartcue.llm.near_dedup.verify import EDGE_SCHEMA, SimilarityCriterion
from chartcue.llm.runtime import (
    left_join_lookup,
    composite_key,
    doc_id,
    filter_and_deduplicate,
    map_batches,
    materialize,
    text_or_empty,
    with_computed_columns,
)
from chartcue.operators.joins import join_semi, join_skew_aware

# Per-text overhead added to the shingle count, to limit rows per block even for very short texts.
_TEXT_WEIGHT = 200
_MAX_OUTER_BLOCKS = 8


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _build_text_nodes(
    docs: DataFrame, shingle_words: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Build a `node` per distinct text: `digest`, minimum `doc_id`, `n_shingles` and `buckets`."""
    compute_buckets = partial(band_texts, shingle_words, bands, rows_per_band)
    texts = docs.select(doc_id(), _text_digest(), text_or_empty())
    banded = with_computed_columns(
        texts, compute_buckets, "n_shingles long, buckets array<long>", "text"
    )
    first_aggs = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
    deduplicated = banded.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *first_aggs
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `node`, `bucket` and `pivot` for each member of a bucket with multiple nodes."""
    members = nodes.filter("n_shingles > 0").select(
        "node", F.explode("buckets").alias("bucket")
    )
    sizes = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return join_skew_aware(members, sizes.filter("size > 1").drop("size"), ["bucket"])


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the `text`, `doc_id` and `weight` of each `node` that shares a bucket."""
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        composite_key("doc_id", "digest").alias("key"),
        "node",
        "doc_id",
        (F.col("n_shingles") + _TEXT_WEIGHT).alias("weight"),
    )
    text = text_or_empty().cast("binary").alias("text")
    texts = docs.select(composite_key(doc_id(), _text_digest()).alias("key"), text)
    return texts.join(candidates, "key").dropDuplicates(["key"]).drop("key")


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, criterion: SimilarityCriterion
) -> DataFrame:
    """Return verified near-duplicate edges between bucket members and their pivots."""
    pairs = members.filter("node != pivot").select("node", "pivot").distinct()
    texts = texts.select("node", "text")
    pairs = join_skew_aware(pairs, texts, ["node"])
    pairs = join_skew_aware(pairs, texts.toDF("pivot", "pivot_text"), ["pivot"])
    return map_batches(pairs, criterion.confirm_pairs, EDGE_SCHEMA)


def _find_unresolved_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Return buckets that span multiple components, each with its `largest` component.

    `inner_blocks` is the block count for that component, and `outer_blocks` for all the others.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("node")).alias("roll")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max_by("component", "weight").alias("largest"),
        F.ceil(F.max("weight") / block_weight).alias("inner_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "outer_blocks"
        ),
        F.bit_xor("roll").alias("roll"),
    )
    # Many bands group the same texts, so deduplicate buckets by their membership hash (`roll`).
    return (
        buckets.filter("outer_blocks > 0")
        .dropDuplicates(["largest", "roll"])
        .drop("roll")
    )


def _build_prefix_filter_buckets(
    texts: DataFrame, criterion: SimilarityCriterion
) -> DataFrame:
    """Assign each `node` a `bucket` for each of its rarest shingles that another node also has.

    Two sets with Jaccard similarity at least t must share an element among the rarest 1 - t
    fraction of each (Chaudhuri, Ganti and Kaushik, 2006). Frequent shingles fall outside this prefix.
    """
    hash_shingles = partial(list_shingles, criterion.shingle_words)
    shingled = with_computed_columns(
        texts, hash_shingles, "shingles array<long>", F.col("text").cast("string")
    )
    shingles = shingled.select("node", "weight", F.explode("shingles").alias("bucket"))
    with_counts = join_skew_aware(
        shingles, shingles.groupBy("bucket").count(), ["bucket"]
    )
    rank = F.row_number().over(Window.partitionBy("node").orderBy("count", "bucket"))
    size = F.col("weight") - _TEXT_WEIGHT
    threshold = criterion.threshold
    in_prefix = (
        size - F.col("place") + 1
    ) * threshold.denominator >= size * threshold.numerator
    prefixes = with_counts.withColumn("place", rank).filter(
        in_prefix & (F.col("count") > 1)
    )
    return prefixes.select("node", "bucket")


def _find_block_pair_edges(
    members: DataFrame,
    buckets: DataFrame,
    texts: DataFrame,
    criterion: SimilarityCriterion,
) -> DataFrame:
    """Return edges that merge all components with near-duplicates in the same unresolved bucket."""
    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    block = F.when(in_largest, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    candidates = join_skew_aware(members, buckets, ["bucket"])
    candidates = join_skew_aware(candidates, texts.select("node", "text"), ["node"])
    tiles = candidates.withColumn("partner", F.explode(paired_blocks)).select(
        "bucket",
        F.least(block, "partner").alias("low"),
        F.greatest(block, "partner").alias("high"),
        "component",
        "text",
    )
    partition_cols = ("bucket", "low", "high")
    sorted_tiles = tiles.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols
    )
    return map_batches(sorted_tiles, criterion.connect_tiles, EDGE_SCHEMA)


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel rows so that components connected by `edges` share a single `component`."""
    merged = find_connected_components(materialize(edges)).toDF("component", "merged")
    labels = join_skew_aware(labels, merged, ["component"], "left")
    return materialize(
        labels.withColumn("component", F.coalesce("merged", "component")).drop("merged")
    )


def _assign_components(
    members: DataFrame,
    texts: DataFrame,
    criterion: SimilarityCriterion,
    block_weight: int,
) -> DataFrame:
    """Return the `component` and `doc_id` of each `node` that shares a bucket."""
    singletons = texts.drop("text").withColumn("component", F.col("node"))
    labels = _merge_components(singletons, _find_pivot_edges(members, texts, criterion))
    non_pivots = join_skew_aware(
        members.filter("node != pivot").drop("pivot"), labels, ["node"]
    )
    buckets = materialize(_find_unresolved_buckets(non_pivots, block_weight))
    (max_blocks,) = buckets.agg(F.max("outer_blocks")).first()
    if max_blocks is None:
        return labels
    if max_blocks > _MAX_OUTER_BLOCKS:
        is_oversized = F.col("outer_blocks") > _MAX_OUTER_BLOCKS
        members_to_rebucket = join_semi(
            members, buckets.filter(is_oversized), ["bucket"]
        )
        rebucketed = _build_prefix_filter_buckets(
            materialize(join_semi(texts, members_to_rebucket, ["node"])), criterion
        )
        rebucketed = materialize(join_skew_aware(rebucketed, labels, ["node"]))
        non_pivots = non_pivots.unionByName(rebucketed)
        buckets = materialize(
            buckets.filter(~is_oversized).union(
                _find_unresolved_buckets(rebucketed, block_weight)
            )
        )
    return _merge_components(
        labels, _find_block_pair_edges(non_pivots, buckets, texts, criterion)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    rows_per_band: int = 5,
    miss_rate: float = 1e-6,
    block_weight: int = 100_000,
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per distinct text.

    Each row has the text's SHA-256 `digest`, minimum `doc_id`, `n_shingles` and `component_id`.

    Args:
        shingle_words: Number of consecutive words per shingle. Texts are ASCII-lowercased, split
            on ASCII whitespace and compared as shingle sets. A shorter text is a single shingle.
        threshold: Minimum Jaccard similarity for an edge between two texts.
        rows_per_band: Number of signature coordinates per LSH band.
        miss_rate: Probability that two sets exactly at the threshold share no bucket. Determines
            the number of bands. Edges are always verified with exact similarity.
        block_weight: Approximate maximum number of shingles per block (half a tile). Does not
            affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    criterion = SimilarityCriterion(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    bands = compute_num_bands(threshold, rows_per_band, miss_rate)
    nodes = materialize(_build_text_nodes(docs, shingle_words, bands, rows_per_band))
    members = materialize(_find_shared_buckets(nodes))
    texts = materialize(_get_candidate_texts(docs, nodes, members))
    labels = _assign_components(members, texts, criterion, block_weight)

    min_ids = labels.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    clustered = join_skew_aware(labels, min_ids, ["component"]).select(
        "node", "least_id"
    )
    component_id = F.coalesce("least_id", "doc_id").alias("component_id")
    return nodes.join(clustered, "node", "left").select(
        "digest", "doc_id", "n_shingles", component_id
    )


def mark_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Add `n_shingles`, `component_id` (the cluster's minimum ID) and `kept` (true for that ID).

    Null texts and texts without words match nothing, not even identical texts. Clustering is by
    text, so duplicate rows get the same values and different texts sharing an ID are evaluated
    separately. A row with a null ID can connect other rows, but is kept only if all IDs in its
    cluster are null.

    Args:
        options: Passed to `cluster_near_duplicates`.
    """
    marked = left_join_lookup(
        docs, _text_digest(), cluster_near_duplicates(docs, **options).drop("doc_id")
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        doc_id()
    )
    return marked.withColumns(
        {"component_id": component_id, "kept": doc_id().eqNullSafe(component_id)}
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows kept by `mark_near_duplicates`, deduplicated and with the input schema."""
    key = composite_key(doc_id(), _text_digest())
    marked = mark_near_duplicates(
        docs.select(doc_id(), text_or_empty(), key.alias("key")), **options
    )
    return filter_and_deduplicate(docs, key, marked.filter("kept").select("key"))
